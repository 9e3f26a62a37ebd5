"""Data quality checks and employee exercise reports for the stored activities table."""
