"""Readers and writers for input data, tables and files."""
