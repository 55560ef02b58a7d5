"""Data sources: landing tables, text and CSV files, topics and geocoders."""
