"""Idempotent sinks that tolerate replayed batches and interrupted writes."""
