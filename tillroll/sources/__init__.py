"""Readers of the raw tables and the parser of landed CSV files."""
