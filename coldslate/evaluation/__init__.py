"""Accuracy and diversity metrics. Each takes ``by``, so overall and per-bin results share code."""
