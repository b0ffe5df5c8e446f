"""Analyses built on the attribution results: cohorts, channels, returning users and spend."""
