"""Queries that build the per-area tables, from the auxiliary tables to the enriched gold table."""
