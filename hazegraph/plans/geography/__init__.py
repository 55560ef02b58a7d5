"""Pollution maps, station coverage and spatial clustering."""
