"""Spark MLlib models trained on the readings."""
