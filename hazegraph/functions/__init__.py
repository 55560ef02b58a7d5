"""Column expressions: JSON, time, geometry, text and measurement values."""
