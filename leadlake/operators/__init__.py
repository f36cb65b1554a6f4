"""Reusable DataFrame -> DataFrame operators of the jobs."""
