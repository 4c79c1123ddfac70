"""Data sources and storage for tables and requests."""
