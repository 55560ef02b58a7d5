"""Reverse geocode coordinates to cities, using a geocoding service or the gazetteer."""
