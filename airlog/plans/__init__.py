"""Composite plans: the weekly job's stages, dashboard queries, audits and storage jobs."""
