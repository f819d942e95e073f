"""Readers for tables, drop folders, archives, workbooks and databases."""
