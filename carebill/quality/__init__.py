"""Data quality: constraint audits, row validation, profiling and duplicate patient detection."""
