"""Idempotent batch jobs that take DataFrames and folder paths and persist their results."""
