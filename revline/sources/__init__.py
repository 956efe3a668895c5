"""Readers and writers: stored tables, drop-folder CSV feeds, report files."""
