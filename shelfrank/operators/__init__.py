"""Operators that take and return DataFrames. They do not accept file paths."""
