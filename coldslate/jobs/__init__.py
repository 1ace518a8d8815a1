"""Restartable batch jobs that share their outputs through a workspace folder."""
