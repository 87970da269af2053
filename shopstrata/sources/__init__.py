"""Readers and writers for input datasets, landing CSV files and catalog tables."""
