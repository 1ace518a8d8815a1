"""Measure the disk space that jobs use in the shared scratch folder."""

import os
from contextlib import suppress

from pyspark.sql import SparkSession

from coldslate import runtime


class ScratchMeter:
    """Track files added to the shared folder since this meter was created."""

    def __init__(self, spark: SparkSession):
        self._root = runtime.shared_folder(spark).removeprefix("file:")
        self._before = set(self._sizes())

    def bytes(self, prefix: str = "") -> int:
        """Return the total size of new files in folders whose names start with ``prefix``."""
        new_files = {
            path: size
            for path, size in self._sizes().items()
            if path not in self._before
        }
        return sum(
            size
            for path, size in new_files.items()
            if path.startswith(f"{self._root}/{prefix}")
        )

    def _sizes(self) -> dict[str, int]:
        sizes = {}
        for folder, _, filenames in os.walk(self._root):
            for filename in filenames:
                # Spark may delete an old checkpoint at any time.
                with suppress(FileNotFoundError):
                    sizes[f"{folder}/{filename}"] = os.path.getsize(
                        f"{folder}/{filename}"
                    )
        return sizes
