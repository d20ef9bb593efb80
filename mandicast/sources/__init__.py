"""Readers and writers for input tables, the landing volume, file formats and the warehouse layers."""
