"""Reusable DataFrame transformations that do not depend on specific tables or paths."""
