"""Brute-force, pure-Python reference implementations used to validate the Spark jobs."""
