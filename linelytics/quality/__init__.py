"""Data quality checks and repairs for the machine feed and stored tables."""
