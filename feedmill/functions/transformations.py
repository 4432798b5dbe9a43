"""Field-level transformations available to mappings.

A transformation is the name of a built-in, a Spark SQL expression with ``<value>`` as a
placeholder for the field, such as ``upper(<value>)``, or a Python function from Column to Column.
All three become part of the query plan; nothing is evaluated in Python per record.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmill.functions.times import (
    SERVICE_TIME_PATTERN,
    format_time,
    from_epoch,
    parse_time,
)

VALUE_PLACEHOLDER = "<value>"

Transformation = str | Callable[[Column], Column]


class BuiltinTransformation(NamedTuple):
    """A built-in transformation and its supported input value types."""

    takes: tuple[str, ...]
    apply: Callable[[Column], Column]


BUILTIN_TRANSFORMATIONS = {
    "epoch_to_text": BuiltinTransformation(
        ("epoch",), lambda seconds: format_time(from_epoch(seconds))
    ),
    "epoch_to_timestamp": BuiltinTransformation(("epoch",), from_epoch),
    "iso_to_timestamp": BuiltinTransformation(
        ("string",), lambda text: parse_time(text, SERVICE_TIME_PATTERN)
    ),
    "trim_to_null": BuiltinTransformation(
        ("string",), lambda text: F.nullif(F.trim(text), F.lit(""))
    ),
    "zero_to_null": BuiltinTransformation(
        ("bigint", "double", "epoch"), lambda number: F.when(number != 0, number)
    ),
}


def validate_transformation(transformation: Transformation, value_type: str) -> None:
    """Raise ``ValueError`` if ``transformation`` is unknown or does not support ``value_type``."""
    if callable(transformation) or VALUE_PLACEHOLDER in transformation:
        return
    if transformation not in BUILTIN_TRANSFORMATIONS:
        raise ValueError(
            f"unknown transformation {transformation!r}; the named ones are {sorted(BUILTIN_TRANSFORMATIONS)}"
        )
    if value_type not in BUILTIN_TRANSFORMATIONS[transformation].takes:
        raise ValueError(
            f"transformation {transformation!r} does not take a {value_type}"
        )


def apply_transformation(
    column_name: str, transformation: Transformation | None
) -> Column:
    """Apply ``transformation`` to the named column; ``None`` returns the column unchanged."""
    if transformation is None:
        return F.col(column_name)
    if callable(transformation):
        return transformation(F.col(column_name))
    if transformation in BUILTIN_TRANSFORMATIONS:
        return BUILTIN_TRANSFORMATIONS[transformation].apply(F.col(column_name))
    return F.expr(transformation.replace(VALUE_PLACEHOLDER, f"`{column_name}`"))
