"""Batch jobs that run operators and models, persist the results and report on them."""
