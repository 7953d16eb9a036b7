"""Queries for feature preparation and model training, evaluation and explanation."""
