"""Readers and writers for raw tables, delimited files and the warehouse that stores job outputs."""
