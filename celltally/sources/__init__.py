"""Data sources for records, messages and users."""
