"""Transformations for site view, click and purchase events, shared by batch and streaming jobs."""
