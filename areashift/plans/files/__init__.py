"""Queries on incoming census files that have not been ingested yet."""
