"""Readers and writers at the edges: Parquet tables, JDBC day extracts and
semicolon-delimited export files."""
