"""Batch jobs: each is a function of (spark, folder of landed tables, ...) returning a DataFrame."""
