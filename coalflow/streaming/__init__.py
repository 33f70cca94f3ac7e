"""Structured Streaming jobs over the telemetry and event streams."""
