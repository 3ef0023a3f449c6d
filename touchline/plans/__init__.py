"""Predefined queries, each a function of ``(spark, data_dir)`` that returns a DataFrame.

A plan reads its input tables from ``data_dir`` and writes intermediate outputs to a new scratch
directory. To keep those outputs, call the underlying job with your own store.
"""
