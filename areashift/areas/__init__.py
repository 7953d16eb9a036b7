"""Area-level transformations: codes, features, labels and prices.

Functions named ``with_...`` take a table with one row per ``area_id`` and add columns to it.
"""
