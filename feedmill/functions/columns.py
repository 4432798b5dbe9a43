"""General helpers for building column expressions."""

import json
from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row however often it is referenced.

    Spark's subexpression elimination does not apply inside lambdas, so without this a document
    would be reparsed for each of its elements.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def typed_literal(value: object, data_type: str) -> Column:
    """Convert a nested Python value to a single literal of ``data_type``."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND, returning true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero. Exact over the full 64-bit range."""
    return F.call_function("div", dividend, F.lit(divisor))


def weighted_sum(weights: Iterable[float], terms: Iterable[str]) -> Column:
    """Build a linear combination of SQL ``terms`` with full-precision weights."""
    return F.expr(
        " + ".join(
            f"{weight:.17e}d * {term}"
            for weight, term in zip(weights, terms, strict=True)
        )
    )


def stable_uid(*parts: Column | str) -> Column:
    """Generate a deterministic, name-based UUID (version 3) from ``parts``, so ids are stable across reruns."""
    cols = [F.col(part) if isinstance(part, str) else part for part in parts]
    digest = F.md5(F.to_json(F.array(*[part.cast("string") for part in cols])))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )


def fingerprint(text: Column | str) -> Column:
    """Return a 32-byte SHA-256 digest to use instead of the full text in shuffles and comparisons."""
    return F.unhex(F.sha2(text, 256))
