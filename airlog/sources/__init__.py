"""Readers: stored tables, file manifests, tab-separated feed files and lookup CSVs."""
