"""Readers and writers for typed Parquet tables, raw text exports, quarantined lines and small files."""
