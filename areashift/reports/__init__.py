"""Model-agnostic reports on scored areas, based on predicted probabilities."""
