"""Structured Streaming jobs that incrementally update edge tables and triangle counts."""
