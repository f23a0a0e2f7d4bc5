"""Reusable DataFrame transformations for the jobs and reports."""
