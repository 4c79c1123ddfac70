"""Commands that modify the tables. Each takes a request batch and returns per-request outcomes."""
