"""Readers: landed trip files, the lake, storage listings and Parquet footers."""
