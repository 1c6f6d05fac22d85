"""Structured Streaming jobs: bike fan-out, dock state, relay and order events."""
