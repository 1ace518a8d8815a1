"""Structured Streaming versions of the batch jobs, for logs that arrive as files."""
