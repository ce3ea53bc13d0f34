"""Readers and writers: CSV, JSON lines, catalog tables and views."""
