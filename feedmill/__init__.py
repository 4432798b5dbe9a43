"""Feedmill: load JSON feeds into keyed warehouse tables with Spark."""

__version__ = "0.1.0"
