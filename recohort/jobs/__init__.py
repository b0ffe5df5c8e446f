"""Batch jobs that write tables: loads, repairs, rewrites, merges and the full refresh."""
