"""Readers for input tables, trip files and request files."""
