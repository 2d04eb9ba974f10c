"""Readers and writers for input tables, files, stored tables and databases."""
