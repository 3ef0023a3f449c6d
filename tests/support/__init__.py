"""Shared test helpers: row builders, assertions and brute-force reference implementations of the jobs."""
