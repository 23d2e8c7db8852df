"""Readers and writers: CSV exports, JSON responses, message topics, Parquet and JDBC tables."""
