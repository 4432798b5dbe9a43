"""Text preprocessing for language model training: extraction, filtering, deduplication, encoding and sharding.

Nothing else in the library depends on this package. ``queries`` applies each operator to a directory of tables.
"""
