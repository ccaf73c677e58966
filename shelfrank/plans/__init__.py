"""End-to-end batch jobs. Each takes a SparkSession, paths and settings, and writes its output."""
