"""Field types available to mappings, and the JSON validation rules for each."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmill.functions import json_values as js
from feedmill.functions.times import is_epoch
from feedmill.schemas import DRAFT_TYPE

Check = Callable[[Column], Column]


@dataclass(frozen=True)
class ValueType:
    """A column type and the checks a value must pass to be loaded as that type. Null is always valid.

    ``fits`` validates a JSON variant. ``surely_fits`` validates a value that ``parse_with_schema`` has
    already parsed as ``column_type``, and is only needed when parsing alone does not guarantee validity.
    """

    column_type: str
    fits: Check
    surely_fits: Check | None = None

    @property
    def is_list(self) -> bool:
        return self.column_type.startswith("array")

    def read(self, value: Column) -> Column:
        """Cast ``value`` to this type, returning null if it fails validation."""
        return F.when(self.fits(value), F.try_variant_get(value, "$", self.column_type))


def _make_type_check(variant_type: str, fallback: Check) -> Check:
    """Build a check with a fast path for the common cases, ``variant_type`` and null. Other values use ``fallback``."""
    return lambda value: F.when(
        ~F.schema_of_variant(value).isin(variant_type, "VOID"), fallback(value)
    ).otherwise(True)


def _make_array_check(element_check: Check) -> Check:
    return lambda value: F.coalesce(
        F.forall(js.elements(value), element_check), F.lit(False)
    )


def _always_false(value: Column) -> Column:
    return F.lit(False)


_fits_boolean = _make_type_check("BOOLEAN", _always_false)
_fits_bigint = _make_type_check("BIGINT", lambda value: F.isnotnull(js.integer(value)))
_fits_double = _make_type_check(
    "BIGINT", lambda value: F.isnotnull(F.coalesce(js.number(value), js.integer(value)))
)
_fits_number = _make_type_check("BIGINT", lambda value: F.isnotnull(js.number(value)))
_fits_epoch = _make_type_check("VOID", lambda value: F.isnotnull(js.epoch(value)))
_fits_bigints = _make_type_check("ARRAY<BIGINT>", _make_array_check(_fits_bigint))


def _fits_string(value: Column) -> Column:
    return js.is_null(value) | F.isnotnull(js.string(value))


def _fits_draft_entry(entry: Column) -> Column:
    has_valid_ids = F.forall(
        F.array(js.at(entry, "$.hero_id"), js.at(entry, "$.team")), _fits_bigint
    )
    return js.is_null(entry) | (
        js.is_object(entry) & has_valid_ids & _fits_boolean(js.at(entry, "$.is_pick"))
    )


def _fits_draft(value: Column) -> Column:
    matches_schema = _make_type_check(
        "ARRAY<OBJECT<hero_id: BIGINT, is_pick: BOOLEAN, team: BIGINT>>",
        _make_array_check(_fits_draft_entry),
    )
    teams = F.try_variant_get(value, "$", "array<struct<team: bigint>>")["team"]
    has_overflow = F.exists(teams, lambda team: ~team.between(-(2**31), 2**31 - 1))
    return matches_schema(value) & ~has_overflow.eqNullSafe(True)


VALUE_TYPES = {
    "bigint": ValueType("bigint", _fits_bigint),
    "double": ValueType("double", _fits_double),
    "number": ValueType("double", _fits_number),
    "string": ValueType("string", _fits_string, js.surely_string),
    "boolean": ValueType("boolean", _fits_boolean),
    "epoch": ValueType(
        "bigint", _fits_epoch, lambda seconds: F.isnull(seconds) | is_epoch(seconds)
    ),
    "bigints": ValueType("array<bigint>", _fits_bigints),
    "draft": ValueType(DRAFT_TYPE, _fits_draft),
}
