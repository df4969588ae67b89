"""Readers and writers for input tables, downloads, CSV and JSON cubes, and stored tables."""
