"""Reinstall attribution and cohort revenue for mobile apps, on PySpark.

For each returning user, computes the inactivity period, the channel credited with the return, and
the revenue attributed to the return rather than to the original install.
"""
