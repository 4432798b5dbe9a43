"""Corrections that coerce invalid values in rejected records to their field's type.

Each takes a JSON value and the field's value type, and returns the corrected value as a JSON
string, or null if the correction does not apply.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmill.functions import json_values as js
from feedmill.functions.columns import bind, integer_divide
from feedmill.functions.times import MAX_EPOCH


def _na_to_null(value: Column, value_type: Column) -> Column:
    return F.when(js.string(value) == "n/a", "null")


def _extract_object_text(value: Column, value_type: Column) -> Column:
    return F.when(
        value_type == "string", js.scalar_text(js.string(js.at(value, "$.text")))
    )


def _epoch_millis_to_seconds(value: Column, value_type: Column) -> Column:
    exceeds_max_epoch = (value_type == "epoch") & (js.integer(value) > MAX_EPOCH)
    return F.when(
        exceeds_max_epoch, integer_divide(js.integer(value), 1000).cast("string")
    )


CORRECTIONS = {
    "na_is_null": _na_to_null,
    "text_of_object": _extract_object_text,
    "epoch_in_milliseconds": _epoch_millis_to_seconds,
}


def validate_corrections(names: Sequence[str]) -> None:
    if unknown := [name for name in names if name not in CORRECTIONS]:
        raise ValueError(
            f"unknown corrections {unknown}; the known ones are {sorted(CORRECTIONS)}"
        )


def apply_corrections(
    record: Column, value_types: Column, names: Sequence[str]
) -> Column:
    """Apply the first matching correction to each field of the JSON ``record`` listed in the ``value_types`` map."""

    def correct_field(field_name: Column, text: Column) -> Column:
        value_type = F.try_element_at(value_types, field_name)

        def apply_first_match(value: Column) -> Column:
            return F.coalesce(
                *[CORRECTIONS[correction](value, value_type) for correction in names],
                text,
            )

        return F.when(
            F.isnotnull(value_type), bind(js.parse(text), apply_first_match)
        ).otherwise(text)

    members = bind(js.parse(record), lambda value: js.member_texts(record, value))
    return F.coalesce(
        js.object_text(F.transform_values(members, correct_field)), record
    )
