"""Readers and writers for the places event data lives: Parquet tables, export folders, JDBC."""
