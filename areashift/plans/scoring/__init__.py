"""Queries that rank areas and evaluate and explain their scores using the supplied logistic model."""
