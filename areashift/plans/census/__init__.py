"""Queries that clean the census and track changes over time."""
