"""Parse staged packages into records, then validate, cast and rename their fields according to the mapping.

All feeds are processed in a single pass over the packages, without a shuffle.
"""

from collections.abc import Callable, Sequence
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions import json_values as js
from feedmill.functions.columns import all_of, bind, typed_literal
from feedmill.functions.transformations import (
    BUILTIN_TRANSFORMATIONS,
    apply_transformation,
)
from feedmill.functions.value_types import VALUE_TYPES
from feedmill.mappings import REQUEST_ID, Field, Mapping
from feedmill.operators.keyed import literal_df

PACKAGE_COLUMNS = ["table_name", "package_id", "job_id", "load_date", "request_id"]

# Cache the large expressions: they take thousands of JVM calls to build, and streams need them in every micro-batch.
_memoize = lru_cache(maxsize=256)


def arrival_order() -> Column:
    """Return a sort key that orders records by arrival, with null load dates first."""
    return F.struct("load_date", "package_id", "pos")


def explode_staged_objects(packages: DataFrame, *feeds: str) -> DataFrame:
    """Return one row per JSON object in the packages of ``feeds``, with its lineage columns and a ``fields`` map."""
    objects = F.posexplode(js.objects(js.parse(F.col("package")))).alias(
        "pos", "fields"
    )
    exploded = _filter_packages(packages, feeds).select(*PACKAGE_COLUMNS, objects)
    return exploded.filter(F.isnotnull("fields")).withColumn(
        "pos", F.col("pos").cast("bigint")
    )


def extract_staged_fields(
    packages: DataFrame, feeds: Sequence[str], fields: Sequence[Field]
) -> DataFrame:
    """Return one row per JSON object in the packages of ``feeds``, with its lineage columns and a column per field.

    No records are rejected; values that do not match their type become null.
    """
    payload_fields = tuple(field for field in fields if field.source != REQUEST_ID)

    def cast_fields(members: Column) -> Column:
        values = [
            VALUE_TYPES[field.value_type]
            .read(members[field.source])
            .alias(field.target)
            for field in payload_fields
        ]
        return F.when(F.isnotnull(members), F.struct(*values))

    records = F.coalesce(
        _parse_records_fast(payload_fields),
        F.transform(js.objects(js.parse(F.col("package"))), cast_fields),
    )
    exploded = _filter_packages(packages, feeds).select(
        *PACKAGE_COLUMNS, F.posexplode(records).alias("pos", "record")
    )
    objects = exploded.filter(F.isnotnull("record"))
    return objects.selectExpr(
        *PACKAGE_COLUMNS, "bigint(pos) as pos", *_field_expressions("record", fields)
    )


def mapped_records(packages: DataFrame, mappings: Sequence[Mapping]) -> DataFrame:
    """Return one row per element of the mapped feeds' packages, with its lineage columns and validation result.

    A valid record has its cast and renamed fields, with keys transformed, in its feed's struct
    column. An invalid one has its JSON text in ``record``, the failing source fields in ``bad_fields`` and
    the first applicable ``reason`` out of ``not_object``, ``too_large``, ``bad_value`` and ``null_key``.
    """
    row_mappings = {_row_column(mapping): mapping for mapping in mappings}
    # Most packages are fully valid and only need the fast parser. The rest fall back to per-value validation.
    fast_parsed = _filter_packages(
        packages, [mapping.feed for mapping in mappings]
    ).withColumns(
        {
            column: _parse_valid_records(mapping)
            for column, mapping in row_mappings.items()
        }
    )
    fallback_json = F.when(all_of(map(F.isnull, row_mappings)), F.col("package"))
    parsed = js.with_parsed_document(
        fast_parsed.withColumn("doubtful", fallback_json), "doubtful"
    )

    document = F.col("document")
    arrays = {
        column: F.coalesce(column, _cast_records(mapping))
        for column, mapping in row_mappings.items()
    }
    arrays["fault"] = _validate_records(tuple(mappings))
    arrays["text"] = js.record_texts(
        F.col("doubtful"), F.when(~js.is_object(document), document)
    )
    if rekeyed := [
        mapping for mapping in mappings if _transformed_fields(mapping, keys=True)
    ]:
        # A transformation can make a valid record's key null, so keep its JSON text for the quarantine.
        raw_json = F.when(
            F.col("table_name").isin([mapping.feed for mapping in rekeyed]),
            F.col("package"),
        )
        raw_records = F.when(
            F.isnull("doubtful"),
            F.from_json(raw_json, "array<string>", js.UNLIMITED_PARSER_OPTIONS),
        )
        arrays["text"] = F.coalesce(arrays["text"], raw_records)
    elements = F.arrays_zip(
        *[F.coalesce(values, F.array()).alias(name) for name, values in arrays.items()]
    )
    exploded = parsed.select(
        *PACKAGE_COLUMNS, F.posexplode(elements).alias("pos", "element")
    )

    def build_row_expr(column: str) -> str:
        values = ", ".join(
            _field_expressions(f"element.{column}", row_mappings[column].fields)
        )
        return f"if(element.fault is null and element.{column} is not null, struct({values}), null) as {column}"

    common_exprs = ["bigint(pos) as pos", "element.fault.*", "element.text as record"]
    validated = reduce(
        _transform_keys,
        rekeyed,
        exploded.selectExpr(
            *PACKAGE_COLUMNS, *common_exprs, *map(build_row_expr, row_mappings)
        ),
    )
    return validated.withColumn(
        "record", F.when(F.isnotnull("reason"), F.col("record"))
    )


def accepted_rows(
    mapped_df: DataFrame, mapping: Mapping, *extra: Column | str
) -> DataFrame:
    """Return one feed's valid records as transformed table rows, followed by the ``extra`` columns."""
    valid_df = mapped_df.filter(_is_feed(mapping) & F.isnull("reason"))
    return _transform(
        valid_df.select(f"{_row_column(mapping)}.*", *extra),
        _transformed_fields(mapping, keys=False),
    )


def check_transformations(spark: SparkSession, mappings: Sequence[Mapping]) -> None:
    """Have Spark analyse user-defined transformations so that invalid ones fail before any data is read."""
    for mapping in mappings:
        if any(
            field.transformation not in (None, *BUILTIN_TRANSFORMATIONS)
            for field in mapping.fields
        ):
            schema = ", ".join(
                f"`{field.target}` {field.column_type}" for field in mapping.fields
            )
            _transform(literal_df(spark, [], schema), mapping.fields)


def rejected_records(mapped_df: DataFrame) -> DataFrame:
    """Return the rejected records in the quarantine schema."""
    lineage_columns = [
        "package_id",
        "pos",
        "table_name",
        "job_id",
        "load_date",
        "request_id",
    ]
    return mapped_df.filter(F.isnotnull("reason")).select(
        *lineage_columns, "reason", "bad_fields", "record"
    )


def row_key(mappings: Sequence[Mapping]) -> Column:
    """Return the key values of a mapped record from any feed as a string array, or null if it is rejected."""
    return _case_by_feed(mappings, lambda mapping: mapping.keys, "string({})")


def null_flags(mappings: Sequence[Mapping]) -> Column:
    """Return an is-null flag per column of a mapped record from any feed, or null if it is rejected."""
    return _case_by_feed(mappings, lambda mapping: mapping.columns, "isnull({})")


def map_rows_leniently(packages: DataFrame, mapping: Mapping) -> DataFrame:
    """Map and transform every object of one feed, keeping ``package_id`` and ``pos``. Invalid values become null."""
    df = extract_staged_fields(packages, [mapping.feed], mapping.fields)
    return _transform(df.select("package_id", "pos", *mapping.columns), mapping.fields)


def lookup_by_feed(values: dict[str, object], value_type: str) -> Column:
    """Return the entry of ``values`` for the row's feed, or null. Uses a map literal to avoid a catalog join."""
    return F.try_element_at(
        typed_literal(values, f"map<string, {value_type}>"), "table_name"
    )


def _filter_packages(packages: DataFrame, feeds: Sequence[str]) -> DataFrame:
    return packages.filter(F.col("table_name").isin(*feeds)).withColumnRenamed(
        "id", "package_id"
    )


def _row_column(mapping: Mapping) -> str:
    return f"row_of_{mapping.feed}"


def _is_feed(mapping: Mapping) -> Column:
    return F.col("table_name") == mapping.feed


def _case_by_feed(
    mappings: Sequence[Mapping],
    get_columns: Callable[[Mapping], list[str]],
    template: str,
) -> Column:
    cases = []
    for mapping in mappings:
        row_column = _row_column(mapping)
        values = ", ".join(
            template.format(f"{row_column}.`{name}`") for name in get_columns(mapping)
        )
        cases.append(f"when {row_column} is not null then array({values})")
    return F.expr(f"case {' '.join(cases)} end")


def _field_expressions(record: str, fields: Sequence[Field]) -> list[str]:
    """Return a SQL expression per field, reading from the ``record`` struct or the ``request_id`` column."""
    return [
        (
            f"request_id as `{f.target}`"
            if f.source == REQUEST_ID
            else f"{record}.`{f.target}`"
        )
        for f in fields
    ]


def _records_type(fields: Sequence[Field], renamed: bool) -> str:
    """Return the DDL type of an array of records, using target names if ``renamed`` and source names otherwise."""
    payload_fields = [field for field in fields if field.source != REQUEST_ID]
    names = [
        field.target if renamed else field.source.replace("`", "``")
        for field in payload_fields
    ]
    members = ", ".join(
        f"`{name}`: {field.column_type}" for name, field in zip(names, payload_fields)
    )
    return f"array<struct<{members}>>"


def _parse_records_fast(fields: Sequence[Field], keyed: bool = False) -> Column:
    """Parse a package with the fast parser, returning null unless every value is guaranteed to match its type.

    With ``keyed``, every element must also be an object with a non-null key.
    """

    def passes_checks(record: Column) -> Column:
        conditions = [F.isnotnull(record)] if keyed else []
        for field in fields:
            checks = [
                F.isnotnull if keyed and field.is_key else None,
                VALUE_TYPES[field.value_type].surely_fits,
            ]
            for check in filter(None, checks):
                conditions.append(
                    check(
                        F.col("request_id")
                        if field.source == REQUEST_ID
                        else record[field.target]
                    )
                )
        return all_of(conditions)

    source_records = js.parse_with_schema(
        F.col("package"), _records_type(fields, renamed=False)
    )
    records = source_records.cast(_records_type(fields, renamed=True))
    return bind(records, lambda parsed: F.when(F.forall(parsed, passes_checks), parsed))


@_memoize
def _parse_valid_records(mapping: Mapping) -> Column:
    return F.when(_is_feed(mapping), _parse_records_fast(mapping.fields, keyed=True))


@_memoize
def _cast_records(mapping: Mapping) -> Column:
    """Cast a fallback package's records on a best-effort basis. Only those that pass validation are used."""
    records = F.try_variant_get(
        "document", "$", _records_type(mapping.fields, renamed=False)
    )
    return F.when(
        _is_feed(mapping), records.cast(_records_type(mapping.fields, renamed=True))
    )


def _transformed_fields(mapping: Mapping, keys: bool) -> list[Field]:
    return [
        field
        for field in mapping.fields
        if field.transformation is not None and field.is_key == keys
    ]


def _transform(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    return df.withColumns(
        {
            field.target: apply_transformation(field.target, field.transformation)
            for field in fields
        }
    )


def _transform_keys(records: DataFrame, mapping: Mapping) -> DataFrame:
    """Transform the keys of one feed's valid records, and reject those whose key becomes null."""
    row_column = _row_column(mapping)
    row = F.col(row_column)
    fields = sorted(
        _transformed_fields(mapping, keys=True), key=lambda field: field.source
    )
    for field in fields:
        rekeyed = row.withField(
            field.target, apply_transformation("_key", field.transformation)
        )
        records = (
            records.withColumn("_key", row[field.target])
            .withColumn(row_column, rekeyed)
            .drop("_key")
        )
    null_keys = F.array_compact(
        F.array(
            *[F.when(F.isnull(row[field.target]), field.source) for field in fields]
        )
    )
    rejection = {
        "reason": F.lit("null_key"),
        "bad_fields": null_keys,
        row_column: F.lit(None),
    }
    is_rejected = F.isnotnull(row) & (F.array_size(null_keys) > 0)
    return records.withColumns(
        {
            c: F.when(is_rejected, value).otherwise(F.col(c))
            for c, value in rejection.items()
        }
    )


@_memoize
def _validate_records(mappings: tuple[Mapping, ...]) -> Column:
    return F.transform(
        js.objects(F.col("document")), lambda fields: _validate_record(fields, mappings)
    )


def _validate_record(fields: Column, mappings: Sequence[Mapping]) -> Column:
    """Return the rejection ``reason`` and ``bad_fields`` for an element given as a map, or null if it is valid.

    The mappings are embedded as a literal, so the expression tree does not grow with the number of feeds.
    """
    rules = {
        mapping.feed: [
            {"source": field.source, "type": field.value_type, "is_key": field.is_key}
            for field in sorted(mapping.fields, key=lambda field: field.source)
        ]
        for mapping in mappings
    }
    feed_rules = lookup_by_feed(
        rules, "array<struct<source: string, type: string, is_key: boolean>>"
    )
    used_types = {field.value_type for mapping in mappings for field in mapping.fields}

    def is_invalid(rule: Column) -> Column:
        value = fields[rule["source"]]
        expected = rule["type"]
        checks = [
            F.when(expected == name, VALUE_TYPES[name].fits(value))
            for name in VALUE_TYPES
            if name in used_types
        ]
        return (rule["source"] != REQUEST_ID) & ~F.coalesce(*checks)

    def is_missing_key(rule: Column) -> Column:
        missing = F.when(rule["source"] == REQUEST_ID, F.isnull("request_id"))
        return rule["is_key"] & missing.otherwise(js.is_null(fields[rule["source"]]))

    def build_error(reason: str, sources: Column) -> Column:
        return F.struct(F.lit(reason).alias("reason"), sources.alias("bad_fields"))

    def error_if_any(reason: str, is_violated: Callable[[Column], Column]) -> Column:
        bad_fields = F.filter(feed_rules, is_violated)["source"]
        return bind(
            bad_fields,
            lambda sources: F.when(
                F.array_size(sources) > 0, build_error(reason, sources)
            ),
        )

    def prefer_size_error(type_error: Column) -> Column:
        return F.coalesce(
            error_if_any(
                "too_large", lambda rule: js.is_too_large(fields[rule["source"]])
            ),
            type_error,
        )

    not_object = F.when(F.isnull(fields), build_error("not_object", F.array()))
    bad_value = bind(
        error_if_any("bad_value", is_invalid),
        lambda error: F.when(F.isnotnull(error), prefer_size_error(error)),
    )
    return F.coalesce(not_object, bad_value, error_if_any("null_key", is_missing_key))
