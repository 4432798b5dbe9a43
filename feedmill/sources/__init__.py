"""Data sources and sinks: folders, stored tables, the service and databases."""
