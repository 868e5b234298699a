"""Whole jobs (read, compute, write) and the queries that run them over a folder of tables."""
