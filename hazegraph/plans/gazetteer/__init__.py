"""Load and refresh the city gazetteer, and match names against it."""
