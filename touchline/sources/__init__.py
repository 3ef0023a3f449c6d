"""Readers and writers for input tables, downloaded files, exports, stored tables and SQL tables."""
