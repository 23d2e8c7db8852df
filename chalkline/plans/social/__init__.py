"""Parsing of API responses into users, videos and topic messages, and reports on all three."""
