"""Idempotent batch jobs that take DataFrames and output paths."""
