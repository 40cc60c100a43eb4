"""Batch jobs, grouped by domain. Each takes a session and a feed source and returns a DataFrame."""
