"""Readers for the declared input tables, and parsers for landed API responses and CSV exports."""
