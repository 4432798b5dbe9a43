"""Column-level upserts by key, with conflicts resolved in favour of the latest arrival.

A loaded table stores the source record's arrival order per row and feed. This makes loads
idempotent and order-independent: an older record never overwrites a newer one.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.functions.columns import all_of
from feedmill.mappings import Mapping
from feedmill.operators.keyed import latest_per_key
from feedmill.operators.records import accepted_rows, arrival_order

# The row's change type in the latest upsert: "insert", "update" or null.
CHANGE = "_change"


def arrival_column(mapping: Mapping) -> str:
    """Return the name of the metadata column that identifies which record of a feed populated a row."""
    return f"_arrival_{mapping.feed}"


def drop_metadata_columns(df: DataFrame) -> DataFrame:
    """Drop the internal, underscore-prefixed columns from a loaded table."""
    return df.select(*[name for name in df.columns if not name.startswith("_")])


def latest_changes(mapped_df: DataFrame, mappings: Sequence[Mapping]) -> DataFrame:
    """Return one row per key, joining the latest valid record from each of a table's feeds.

    If a feed has no record for a key, its value and arrival columns are null.
    """

    def deduplicate_feed(mapping: Mapping) -> DataFrame:
        arrival = arrival_column(mapping)
        return latest_per_key(
            accepted_rows(mapped_df, mapping, arrival_order().alias(arrival)),
            mapping.keys,
            arrival,
        )

    return reduce(
        lambda left, right: left.join(right, mappings[0].keys, "full"),
        map(deduplicate_feed, mappings),
    )


def upsert(
    target: DataFrame | None, changes: DataFrame, mappings: Sequence[Mapping]
) -> DataFrame:
    """Merge ``changes`` into ``target``, inserting new keys and overwriting each feed's columns, even with nulls.

    Values are cast to the target's column types, and columns missing from the target are added.
    If there is no target, all changes are treated as inserts.
    """
    if target is None:
        return changes.withColumn(CHANGE, F.lit("insert"))
    keys = mappings[0].keys
    new_columns = {
        f.name: F.lit(None).cast(f.dataType)
        for f in changes.schema
        if f.name not in target.columns
    }
    target = target.drop(CHANGE).withColumns(new_columns)
    target_types = dict(target.dtypes)
    joined = _join_old_and_new(target, changes, keys, "full")

    exprs = {
        name: f"`{name}`" if name in keys else f"_old.`{name}`"
        for name in target.columns
    }
    for mapping in mappings:
        arrival = arrival_column(mapping)
        should_update = f"_new.{arrival} is not null and (_old.{arrival} is null or _new.{arrival} >= _old.{arrival})"
        for name in [*mapping.values, arrival]:
            exprs[name] = (
                f"if({should_update}, cast(_new.`{name}` as {target_types[name]}), _old.`{name}`)"
            )
    unchanged = " and ".join(
        f"{exprs[name]} <=> _old.`{name}`"
        for mapping in mappings
        for name in mapping.values
    )
    exprs[CHANGE] = (
        f"case when _old is null then 'insert' when not ({unchanged or 'true'}) then 'update' end"
    )
    return joined.selectExpr(*[f"{value} as `{name}`" for name, value in exprs.items()])


def revert_changes(
    target: DataFrame,
    changes: DataFrame,
    original: DataFrame | None,
    mappings: Sequence[Mapping],
) -> DataFrame:
    """Roll back the ``changes`` in ``target`` that have not since been overwritten.

    Affected columns are restored to their ``original`` values, and rows populated only by ``changes`` are deleted.
    """
    keys = mappings[0].keys
    arrivals = [arrival_column(mapping) for mapping in mappings]
    original = target.limit(0) if original is None else original
    joined = _join_old_and_new(target, changes.select(*keys, *arrivals), keys, "left")
    joined = joined.join(
        original.select(*keys, F.struct("*").alias("_original")), keys, "left"
    )
    exprs = {
        name: F.col(name) if name in keys else F.col("_old")[name]
        for name in target.columns
    }
    should_revert = {
        c: F.coalesce(F.col("_old")[c] == F.col("_new")[c], F.lit(False))
        for c in arrivals
    }
    for mapping, arrival in zip(mappings, arrivals):
        for name in [*mapping.values, arrival]:
            original_value = (
                F.col("_original")[name] if name in original.columns else None
            )
            exprs[name] = F.when(should_revert[arrival], original_value).otherwise(
                exprs[name]
            )
    should_delete = (
        F.isnull("_original")
        & reduce(or_, should_revert.values())
        & all_of(F.isnull(exprs[c]) for c in arrivals)
    )
    return joined.filter(~should_delete).select(
        *[value.alias(name) for name, value in exprs.items()]
    )


def change_feed(target: DataFrame, changes: DataFrame, mapping: Mapping) -> DataFrame:
    """Return the rows that ``changes`` would insert or update, with each column's old and new value."""
    joined = _join_old_and_new(target, changes, mapping.keys, "right")
    is_insert = F.isnull("_old")
    changed_columns = [
        F.when(is_insert | ~F.equal_null(f"_old.{c}", f"_new.{c}"), c)
        for c in sorted(mapping.values)
    ]
    return joined.select(
        *mapping.keys,
        F.when(is_insert, "insert").otherwise("update").alias("change"),
        F.array_compact(F.array(*changed_columns)).alias("changed_columns"),
        *[
            F.col(f"_{side}.{name}").alias(f"{side}_{name}")
            for name in mapping.values
            for side in ("old", "new")
        ],
    ).filter("change = 'insert' or size(changed_columns) > 0")


def _join_old_and_new(
    target: DataFrame, changes: DataFrame, keys: list[str], how: str
) -> DataFrame:
    def nest_values(df: DataFrame, alias: str) -> DataFrame:
        value_columns = ", ".join(
            f"`{name}`" for name in df.columns if name not in keys
        )
        return df.select(*keys, F.expr(f"struct({value_columns}) as {alias}"))

    return nest_values(target, "_old").join(nest_values(changes, "_new"), keys, how)
