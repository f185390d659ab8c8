"""Readers and writers for typed extracts, CSV files, stored tables and external databases."""
