"""Structured Streaming jobs for event-driven loading and monitoring."""
