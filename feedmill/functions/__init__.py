"""Column expressions for JSON values, timestamps, identifiers and field transformations."""
