"""Reusable DataFrame building blocks for the jobs in ``palimpsest.plans``."""
