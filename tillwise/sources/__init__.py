"""Readers and writers for tables, CSV exports and the staging files passed between jobs."""
