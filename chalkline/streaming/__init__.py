"""Structured Streaming jobs that can stop and restart without data loss or duplicates."""
