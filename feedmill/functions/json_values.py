"""Strict parsing of JSON with no guaranteed schema.

Values are Spark variants. Spark's built-in casts are lenient: they coerce ``1.7`` and ``true``
to integers and any value to a string. The functions here return null instead, so that invalid
data is detected rather than loaded.
"""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions.columns import bind
from feedmill.functions.times import is_epoch

KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}
# Disables the size and depth limits of from_json. The variant parser's limits are not configurable.
UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)
)

# The variant parser's string length limit. Longer strings are replaced by the sentinel in parsed values.
MAX_STRING_LENGTH = 20_000_000
TOO_LARGE_SENTINEL = "\uffff too large"


def parse(text: Column) -> Column:
    """Parse ``text`` as a variant, returning null unless it is exactly one standard JSON value.

    Strings and numbers that are too long for a variant do not affect the rest of the value. Such numbers
    keep their value as a double, and such strings are flagged by ``is_too_large``; ``record_texts``
    preserves both in full. Valid JSON that still exceeds 128 MB or 1,000 nesting levels fails the job.
    """

    def try_parse(value: Column, is_retry: Column) -> Column:
        truncated = _truncate_long_numbers(
            _replace_long_strings(text, MAX_STRING_LENGTH)
        )
        return F.coalesce(
            value, bind(F.when(is_retry, truncated).otherwise(text), _parse_strict)
        )

    def raise_if_over_limit(value: Column) -> Column:
        is_valid_json = bind(_replace_long_strings(text, 10_000), _is_single_value)
        error_message = F.concat(
            F.lit("JSON too large or too deep to read: "), F.left(text, F.lit(200))
        )
        return F.coalesce(value, F.when(is_valid_json, F.raise_error(error_message)))

    return F.aggregate(
        F.lit([False, True]),
        F.lit(None).cast("variant"),
        try_parse,
        raise_if_over_limit,
    )


def parse_with_schema(
    text: Column, data_type: str, parser_options: Mapping[str, str] | None = None
) -> Column:
    """Parse ``text`` directly into ``data_type``, which is several times faster than casting a variant.

    Returns null unless the text is exactly one standard JSON value in which every number, boolean,
    array and object matches its declared type. String fields accept any value: see ``surely_string``.
    """
    # As in ``parse``, delimit the text with markers that it cannot contain, so that extra content is rejected.
    marker = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit('{"pair":{"'),
        marker,
        F.lit('":'),
        text,
        F.lit(',"'),
        marker,
        F.lit('.":null}}'),
    )
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "flaw",
    }
    options |= parser_options or {}

    def unwrap_if_valid(parsed: Column) -> Column:
        has_expected_keys = F.map_keys(parsed["pair"]) == F.array(
            marker, F.concat(marker, F.lit("."))
        )
        return F.when(
            F.isnull(parsed["flaw"]) & has_expected_keys,
            F.get(F.map_values(parsed["pair"]), 0),
        )

    return bind(
        F.from_json(wrapped, f"pair map<string, {data_type}>, flaw string", options),
        unwrap_if_valid,
    )


def surely_string(text: Column) -> Column:
    """Check whether a string from ``parse_with_schema`` is null or cannot have come from another JSON type."""
    return F.isnull(text) | ~text.rlike(
        r'\A(?:[\[{"]|(?:true|false|-?[0-9.]+(?:[eE][-+]?[0-9]+)?)\z)'
    )


def with_parsed_document(df: DataFrame, text_column: str) -> DataFrame:
    """Parse ``text_column`` into a new ``document`` column.

    The column is produced by ``explode`` to prevent the optimizer from inlining the parse
    expression into every downstream filter.
    """
    return df.select(
        "*", F.explode(F.array(_parse_column(text_column))).alias("document")
    )


def at(value: Column, path: str) -> Column:
    """Return the value at a JSON path such as ``$.meta.job_uid``, or null if it is missing."""
    return F.try_variant_get(value, path, "variant")


def members(value: Column, path: str = "$") -> Column:
    """Return a JSON object as a map of variants, or null for any other type."""
    return F.try_variant_get(value, path, "map<string, variant>")


def elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return F.try_variant_get(value, "$", "array<variant>")


def objects(value: Column) -> Column:
    """Return the elements of a JSON array as maps, with null for non-object elements."""
    return F.try_variant_get(value, "$", "array<map<string, variant>>")


def array_length(value: Column, path: str = "$") -> Column:
    """Return the length of a JSON array without copying its elements, or null for any other type."""
    return F.array_size(F.try_variant_get(value, path, "array<struct<>>"))


def is_object(value: Column, path: str = "$") -> Column:
    """Check whether the value is a JSON object. Never returns null."""
    return F.isnotnull(F.try_variant_get(value, path, "struct<>"))


def contains_only_objects(value: Column, path: str = "$") -> Column:
    """Check whether every element of a JSON array is an object. Returns null for non-arrays."""
    return F.forall(F.try_variant_get(value, path, "array<struct<>>"), F.isnotnull)


def is_null(value: Column) -> Column:
    """Check whether the value is missing or a JSON null."""
    return F.isnull(value) | F.is_variant_null(value)


def kind(value: Column) -> Column:
    """Return ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``; SQL null if missing."""
    variant_type = F.schema_of_variant(value)
    return (
        F.when(is_object(value), "object")
        .when(F.isnotnull(array_length(value)), "array")
        .when(F.is_variant_null(value), "null")
        .when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(F.isnotnull(value), "number")
    )


def string(value: Column) -> Column:
    """Extract a JSON string, returning null for oversized strings and other types."""
    text = F.try_variant_get(value, "$", "string")
    return F.when(
        (F.schema_of_variant(value) == "STRING") & (text != TOO_LARGE_SENTINEL), text
    )


def is_too_large(value: Column) -> Column:
    """Check whether the value is the sentinel for a string longer than ``MAX_STRING_LENGTH`` characters."""
    return F.try_variant_get(value, "$", "string") == TOO_LARGE_SENTINEL


def number(value: Column) -> Column:
    """Return an unquoted JSON number as a double, or null for any other type."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"),
        F.try_variant_get(value, "$", "double"),
    )


def integer(value: Column) -> Column:
    """Extract a quoted or unquoted 64-bit integer, returning null for anything else, including ``7.0``."""
    variant_type = F.schema_of_variant(value)
    is_quoted_integer = (variant_type == "STRING") & F.try_variant_get(
        value, "$", "string"
    ).rlike(r"\A-?[0-9]+\z")
    return F.when(
        (variant_type == "BIGINT") | is_quoted_integer,
        F.try_variant_get(value, "$", "bigint"),
    )


def epoch(value: Column) -> Column:
    """Return integer epoch seconds within the years 1 to 9999, or null otherwise."""
    return bind(integer(value), lambda seconds: F.when(is_epoch(seconds), seconds))


def record_count(payload: Column, path: str = "$") -> Column:
    """Count the records in a payload: the length of an array, 1 for an object, or null otherwise."""
    return (
        F.when(is_object(payload, path), 1)
        .otherwise(array_length(payload, path))
        .cast("bigint")
    )


def record_texts(text: Column, payload: Column) -> Column:
    """Return the raw JSON of each record in ``payload`` (parsed from ``text``); null unless an object or array."""
    raw_elements = F.from_json(text, "array<string>", UNLIMITED_PARSER_OPTIONS)
    json_elements = F.zip_with(raw_elements, elements(payload), _raw_json_text)
    return (
        F.when(is_object(payload), F.array(text))
        .when(contains_only_objects(payload), raw_elements)
        .otherwise(json_elements)
    )


def member_texts(text: Column, value: Column) -> Column:
    """Map each key of the object ``value`` (parsed from ``text``) to its raw JSON; null for non-objects."""

    def build_json_map(raw_entries: Column) -> Column:
        def get_last_value(key: Column) -> Column:
            return F.try_element_at(
                F.filter(raw_entries, lambda cut: cut["key"] == key), F.lit(-1)
            )["value"]

        return F.transform_values(
            members(value),
            lambda key, member: _raw_json_text(get_last_value(key), member),
        )

    return bind(
        F.map_entries(
            F.from_json(text, "map<string, string>", UNLIMITED_PARSER_OPTIONS)
        ),
        build_json_map,
    )


def scalar_text(scalar: Column) -> Column:
    """Serialize a string, numeric or boolean column to JSON."""
    return F.to_json(scalar.cast("variant"))


def array_text(json_elements: Column) -> Column:
    """Build a JSON array string from JSON-encoded elements."""
    return F.concat(F.lit("["), F.array_join(json_elements, ","), F.lit("]"))


def object_text(json_map: Column) -> Column:
    """Build a JSON object string from a map of keys to JSON-encoded values."""
    pairs = F.transform(
        F.map_entries(json_map),
        lambda pair: F.concat_ws(":", scalar_text(pair["key"]), pair["value"]),
    )
    return F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}"))


def to_single_line(text: Column) -> Column:
    """Replace line breaks with spaces. This is safe for valid JSON, where they can only be whitespace."""
    return F.replace(F.replace(text, F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" "))


def put(entries: Column, **values: Column) -> Column:
    """Add ``values`` to the map ``entries``, overwriting existing keys."""
    unchanged = F.map_filter(entries, lambda key, _: ~key.isin(*values))
    return F.map_concat(
        unchanged, *[F.create_map(F.lit(key), value) for key, value in values.items()]
    )


def merge_maps(entries: Column, updates: Column) -> Column:
    """Merge two maps, giving precedence to non-null values in ``updates``."""
    return F.map_zip_with(entries, updates, lambda _, old, new: F.coalesce(new, old))


@cache
def _parse_column(text_column: str) -> Column:
    return parse(F.col(text_column))


def _parse_strict(text: Column) -> Column:
    """Parse ``text`` as a variant, rejecting trailing content.

    Spark stops after the first value and would accept ``[1] oops``. To detect this, the text is
    wrapped in an array and followed by its own hash, which must be parsed as the second element.
    """
    marker = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), marker.cast("string"), F.lit("]"))
    )
    return bind(
        wrapped,
        lambda pair: F.when(
            F.try_variant_get(pair, "$[1]", "bigint") == marker, at(pair, "$[0]")
        ),
    )


def _is_single_value(text: Column) -> Column:
    """Check for a single JSON value by having the parser skip ``text`` as an object member and an array element."""
    wrapped = F.concat(
        F.lit('{"member":'), text, F.lit(',"elements":['), text, F.lit("]}")
    )
    return F.isnotnull(
        parse_with_schema(wrapped, "struct<neither: int>", UNLIMITED_PARSER_OPTIONS)
    )


def _replace_long_strings(text: Column, max_length: int) -> Column:
    """Replace each valid JSON string longer than ``max_length`` characters with ``TOO_LARGE_SENTINEL``."""
    skip_pattern = (
        rf'(?:[^"]++|"(?:[^"\\]|\\u[0-9a-fA-F]{{4}}|\\.){{0,{max_length}}}+")*+'
    )
    string_pattern = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
    return F.regexp_replace(
        text, rf"\G({skip_pattern}){string_pattern}", f'$1"{TOO_LARGE_SENTINEL}"'
    )


def _truncate_long_numbers(text: Column) -> Column:
    """Truncate digit runs to 400 digits in unquoted numbers with no exponent, preserving their double value."""
    string_pattern = r'"(?:[^"\\]++|\\.)*+"?'
    digits_pattern = r"(?<![0-9eE+-])(-?[0-9]{400})[0-9]++(?![.0-9]*+[eE])"
    return F.regexp_replace(text, f"({string_pattern})|{digits_pattern}", "$1$2")


def _raw_json_text(cut: Column, value: Column) -> Column:
    """Return the JSON for ``value`` using ``cut``, its raw text as extracted by ``from_json``.

    Serializing the variant would turn ``7.0`` into ``7``, which would then pass integer validation.
    Only nulls and strings, which lose their quotes during extraction, are re-serialized.
    """
    return (
        F.when(kind(value) == "string", scalar_text(cut))
        .when(F.is_variant_null(value), "null")
        .otherwise(cut)
    )
