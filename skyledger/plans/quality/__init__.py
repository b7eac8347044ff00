"""Data quality checks for invalid, missing and implausible data."""
