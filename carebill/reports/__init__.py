"""Read-only reports. Each takes the tables and returns a DataFrame."""
