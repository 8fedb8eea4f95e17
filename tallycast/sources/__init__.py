"""Readers for tables and export files, and writers for results."""
