"""Generic DataFrame transformations with no census- or area-specific logic."""
