"""Readers and writers: input tables, text files, Feather files and versioned outputs."""
