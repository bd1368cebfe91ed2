"""Readers and writers: corpus files, export lines, CSV metadata, vector tables, NPY shards."""
