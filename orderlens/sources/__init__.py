"""Readers and writers for Parquet directories, catalog tables, workbooks, CSV and relational databases."""
