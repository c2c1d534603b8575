"""Structured Streaming jobs: landed quotes to a bar landing table, and silver kept current from it."""
