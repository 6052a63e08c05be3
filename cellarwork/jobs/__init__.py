"""Batch jobs for review data. They take input DataFrames and output paths."""
