"""Readers and writers for CSV, Parquet and databases. Paths may be any Hadoop URI."""
