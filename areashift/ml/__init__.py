"""Risk model training, evaluation and explainability. DataFrames here have an ``area_id`` and a 0/1 ``label``."""
