"""Reusable DataFrame operators: key resolution, merges, marks, checks and sketches."""
