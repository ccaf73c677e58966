"""Structured Streaming jobs that keep tables and the served model up to date."""
