"""Entry point for ``python -m coldslate`` and ``spark-submit``."""

from coldslate.cli import main

if __name__ == "__main__":
    main()
