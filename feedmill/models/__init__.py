"""Ratings and models trained on warehouse data."""
