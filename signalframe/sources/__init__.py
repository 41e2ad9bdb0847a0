"""Readers and writers for input tables and files."""
