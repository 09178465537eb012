"""Data quality checks and repairs for the stored tables."""
