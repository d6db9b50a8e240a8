"""Readers and writers: fixed-schema CSV feeds, landed search pages, CSV export lines."""
