"""Reusable DataFrame operators used by several warehouse jobs."""
