"""Reusable DataFrame transformations for reports, models and jobs."""
