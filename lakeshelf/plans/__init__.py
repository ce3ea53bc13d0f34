"""Whole jobs: batch reports, versioned tables, file layout and pipelines."""
