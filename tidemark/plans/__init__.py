"""Whole jobs: loads into an append-only history, and the named table jobs."""
