"""Approximate aggregates with known error, from bounded-size sketches mergeable across tasks and days."""
