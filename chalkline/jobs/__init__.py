"""Batch jobs that run the plans against a warehouse and store their results."""
