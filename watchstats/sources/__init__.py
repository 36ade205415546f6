"""Readers and writers for Parquet tables, JSON call files, and stores with atomic commits."""
