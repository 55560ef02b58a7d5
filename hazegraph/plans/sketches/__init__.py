"""Approximate queries with documented error bounds."""
