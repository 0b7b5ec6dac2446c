"""Data quality checks for landed files and stored tables."""
