"""Readers for the extract tables and for raw yearly extract files."""
