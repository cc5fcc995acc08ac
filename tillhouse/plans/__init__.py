"""Idempotent batch jobs that update or publish tables."""
