"""Readers and writers: text files, Parquet tables, versioned tables and scratch space."""
