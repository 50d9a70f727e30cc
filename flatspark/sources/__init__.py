"""Readers and writers: landing tables, text files, fixed-width and CSV files."""
