"""Data quality checks and monitors."""
