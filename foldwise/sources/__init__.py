"""Readers, writers and parsers for the file and message formats."""
