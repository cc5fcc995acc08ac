"""Readers and writers for the lake, the archive, landing folders and scratch storage."""
