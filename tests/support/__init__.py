"""Shared test utilities: synthetic data, comparison helpers and reference implementations."""
