"""Data quality checks for missing, late, duplicate or inconsistent snapshots."""
