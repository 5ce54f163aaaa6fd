"""Readers and writers: landed tables, landing-area files and stored tables."""
