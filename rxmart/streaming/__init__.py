"""Structured Streaming jobs over the weekly feed and the customer change records."""
