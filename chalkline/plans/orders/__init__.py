"""Transformations that parse manually entered sheet rows into orders and build sales reports."""
