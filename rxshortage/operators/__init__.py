"""Reusable DataFrame operators that the jobs compose."""
