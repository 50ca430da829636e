"""Continuous versions of the landing, cleaning and reporting jobs."""
