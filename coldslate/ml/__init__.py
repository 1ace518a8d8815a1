"""Encoders and rankers as ``pyspark.ml`` stages, for pipelines, tuning and persistence."""
