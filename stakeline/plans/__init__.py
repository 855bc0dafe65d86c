"""Orchestration layer that composes operators into study tables, jobs and end-to-end runs."""
