"""Warehouse repair jobs: reprocess quarantined records, roll back a bad load and backfill new fields."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions import json_values as js
from feedmill.functions.corrections import (
    CORRECTIONS,
    validate_corrections,
    apply_corrections,
)
from feedmill.functions.times import epoch_seconds
from feedmill.mappings import Field, Mapping, group_by_table
from feedmill.operators.keyed import null_safe_join, literal_df, stack
from feedmill.operators.records import (
    accepted_rows,
    arrival_order,
    mapped_records,
    lookup_by_feed,
    rejected_records,
)
from feedmill.operators.upsert import (
    arrival_column,
    latest_changes,
    revert_changes,
    upsert,
)
from feedmill.plans.loading import (
    QUARANTINE,
    WITHDRAWN_JOBS,
    load_staged,
    load_table,
    map_once,
    quarantine,
    tables_to_write,
    exclude_withdrawn_jobs,
)
from feedmill.session import run_concurrently
from feedmill.sources.catalog import read_mappings
from feedmill.sources.folders import Scratch, materialize
from feedmill.sources.staging import STAGING
from feedmill.sources.tables import Store

# Fields that the service sends and the catalog does not map yet.
ADDED_FIELDS = {
    "teams": (Field("tag", "tag", "string"), Field("verified", "verified", "boolean")),
    "pro_players": (Field("is_locked", "is_locked", "boolean"),),
    "pro_matches": (Field("revision", "revision", "bigint"),),
}
POSITION_COLUMNS = ["package_id", "pos", "load_date"]
ROLLBACK_SCHEMA = "table_name string, row_key string, action string, package_id bigint, pos bigint, stored_row string"


def reload_quarantined_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    corrections: Sequence[str] = tuple(CORRECTIONS),
) -> DataFrame:
    """Load newly staged packages, then reprocess quarantined records with ``reload_quarantine``."""
    validate_corrections(corrections)
    store = Store(spark, data_dir, out_dir)
    load_staged(store, read_mappings(spark, data_dir))
    return reload_quarantine(spark, data_dir, store.out_dir, corrections)


def reload_quarantine(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    corrections: Sequence[str] = tuple(CORRECTIONS),
) -> DataFrame:
    """Apply ``corrections`` to quarantined records and load those that are valid under the current mappings.

    Staging is not read, and records keep their original arrival order. A record's ``outcome`` is ``loaded``
    if it is now the latest for its key, ``superseded`` if a later one was already loaded, or ``rejected``
    otherwise. Only rejected records stay in quarantine. ``stored_row`` is the resulting warehouse row.
    """
    validate_corrections(corrections)
    store = Store(spark, data_dir, out_dir)
    mappings = read_mappings(spark, data_dir)
    quarantined_df = store.table(QUARANTINE).read()
    types_by_feed = {
        mapping.feed: {field.source: field.value_type for field in mapping.fields}
        for mapping in mappings
    }
    corrected_record = apply_corrections(
        F.col("record"),
        lookup_by_feed(types_by_feed, "map<string, string>"),
        corrections,
    )
    # Wrap each record in its own package, whose id preserves the original position through the mapping step.
    package_columns = {
        "id": F.struct("package_id", "pos"),
        "package": js.array_text(F.array(corrected_record)),
    }

    def build_outcome_report(mapping: Mapping) -> DataFrame:
        recovered_df = accepted_rows(
            mapped_df, mapping, arrival_order().alias("_own")
        ).select(*mapping.keys, "_own")
        table_df = store.current(mapping.table)
        outcome = F.when(
            F.col("_own") == F.col(arrival_column(mapping)), "loaded"
        ).otherwise("superseded")
        return null_safe_join(recovered_df, table_df, mapping.keys).select(
            "_own.package_id",
            "_own.pos",
            *_row_identifier_columns(mapping),
            outcome.alias("outcome"),
            _stored_row_json(table_df, mapping),
        )

    with Scratch(spark) as scratch:
        validated_df = mapped_records(
            scratch.keep(
                quarantined_df.withColumns(package_columns).drop("package_id", "pos")
            ),
            mappings,
        )
        with_position_df = validated_df.withColumns(
            {name: F.col("package_id")[name] for name in ("package_id", "pos")}
        )
        mapped_df = scratch.keep(with_position_df)
        mappings_by_table = tables_to_write(
            store, mapped_df.filter(F.isnull("reason")), mappings
        )
        run_concurrently(
            spark,
            [
                partial(load_table, store, mapped_df, table_mappings)
                for table_mappings in mappings_by_table.values()
            ],
        )
        # Update the quarantine table last, so an earlier failure cannot lose records.
        unmapped_df = quarantined_df.filter(~F.col("table_name").isin(*types_by_feed))
        still_invalid_df = null_safe_join(
            rejected_records(mapped_df).drop("record"),
            quarantined_df.select(*POSITION_COLUMNS, "record"),
            POSITION_COLUMNS,
        )
        store.table(QUARANTINE).replace(stack([unmapped_df, still_invalid_df]))
        rejected_df = (
            store.table(QUARANTINE).read().withColumn("outcome", F.lit("rejected"))
        )
        report_df = stack([*map(build_outcome_report, mappings), rejected_df])
        return materialize(
            report_df.select(
                "package_id", "pos", "table_name", "outcome", "row_key", "stored_row"
            )
        )


def rollback_load_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    job_id: int | None = None,
) -> DataFrame:
    """Load newly staged packages, then roll back one job with ``undo_job``.

    Without ``job_id``, do a worst-case dry run: roll back the job that staged the most packages,
    on a copy of the warehouse.
    """
    if out_dir == data_dir and job_id is None:
        raise ValueError(
            "name the job to take out of this warehouse, or rehearse in another output folder"
        )
    store = Store(spark, data_dir, out_dir)
    mappings = read_mappings(spark, data_dir)
    # Only an initial load is guaranteed to map all of staging. Incremental loads skip loaded or withdrawn data.
    is_initial_load = not any(
        store.table(name).exists()
        for name in [*group_by_table(mappings), WITHDRAWN_JOBS]
    )
    with Scratch(spark) as scratch:
        _, mapped_df = load_staged(
            store, mappings, scratch if is_initial_load else None
        )
        if job_id is None:
            job_id = (
                store.source(STAGING)
                .agg(F.mode("job_id", deterministic=True))
                .first()[0]
            )
        return undo_job(spark, data_dir, store.out_dir, job_id, mapped_df)


def undo_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    job_id: int | None,
    mapped: DataFrame | None = None,
) -> DataFrame:
    """Roll back a job's changes to the warehouse in ``out_dir`` and exclude the job from future loads.

    Returns one row per feed and key last written by the job. Its ``action`` is ``replaced`` (by the latest
    record from another job), ``restored`` (from the original table) or ``removed``. Only packages still in
    staging can be reverted or reapplied. Tables for which the job staged nothing are not modified.

    Pass ``mapped`` to avoid parsing staging again. It must contain the mapped records of this job and of
    every job that has not been withdrawn.
    """
    store = Store(spark, data_dir, out_dir)
    mappings = read_mappings(spark, data_dir)
    staged_df = store.source(STAGING, spread=True)
    is_target_job = F.isnotnull("job_id") & F.col("job_id").eqNullSafe(job_id)
    store.table(WITHDRAWN_JOBS).append_new(
        literal_df(spark, [{"job_id": job_id}], "job_id bigint").dropna(), ["job_id"]
    )
    in_catalog = F.col("table_name").isin([mapping.feed for mapping in mappings])
    mappings_by_table = tables_to_write(
        store, staged_df.filter(is_target_job & in_catalog), mappings
    )
    affected_mappings = [
        mapping for mapping in mappings if mapping.table in mappings_by_table
    ]

    def rollback_table(name: str, table_mappings: Sequence[Mapping]) -> list[DataFrame]:
        table = store.table(name)
        original_df = store.original(name)
        keys = table_mappings[0].keys
        reverted_df = scratch.keep(
            latest_changes(mapped.filter(is_target_job), table_mappings).select(
                *keys, *map(arrival_column, table_mappings)
            )
        )
        other_jobs_df = scratch.keep(
            latest_changes(mapped.filter(~is_target_job), table_mappings).join(
                reverted_df, keys, "left_semi"
            )
        )
        table.replace(
            upsert(
                revert_changes(table.read(), reverted_df, original_df, table_mappings),
                other_jobs_df,
                table_mappings,
            )
        )
        return [
            _build_rollback_report(
                mapping, reverted_df, other_jobs_df, original_df, table.read()
            )
            for mapping in table_mappings
        ]

    with Scratch(spark) as scratch:
        if affected_mappings and mapped is None:
            mapped = map_once(
                scratch,
                stack(
                    [
                        staged_df.filter(is_target_job),
                        exclude_withdrawn_jobs(store, staged_df),
                    ]
                ),
                affected_mappings,
            )
        reports_per_table = run_concurrently(
            spark,
            [partial(rollback_table, *item) for item in mappings_by_table.items()],
        )
        store.table(QUARANTINE).replace(
            store.table(QUARANTINE).read().filter(~is_target_job)
        )
        reports = [
            report_df
            for table_reports in reports_per_table
            for report_df in table_reports
        ]
        return (
            materialize(stack(reports))
            if reports
            else literal_df(spark, [], ROLLBACK_SCHEMA)
        )


def backfill_added_fields(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    added: dict[str, Sequence[Field]] | None = None,
) -> DataFrame:
    """Add warehouse columns for each feed's ``added`` fields and backfill them from staging.

    Values come from the latest record per key that is valid under the extended mapping. No rows are inserted
    and existing columns are unchanged. Returns each backfilled value as a string, with its source package id.
    """
    store, added = Store(spark, data_dir, out_dir), added or ADDED_FIELDS
    catalog_mappings = {
        mapping.feed: mapping for mapping in read_mappings(spark, data_dir)
    }
    if not added.keys() <= catalog_mappings.keys() or any(
        field.is_key for fields in added.values() for field in fields
    ):
        raise ValueError(
            "fields can be added only to feeds of the catalog, and not to their keys"
        )
    extended_mappings = {
        feed: catalog_mappings[feed].with_fields(*fields)
        for feed, fields in added.items()
    }
    group_by_table((catalog_mappings | extended_mappings).values())

    def backfill_columns(df: DataFrame, mapping: Mapping) -> DataFrame:
        columns = [field.target for field in added[mapping.feed]]
        lineage_column = f"_backfill_{mapping.feed}"
        package_id = F.col(arrival_column(mapping))["package_id"].alias(lineage_column)
        values_df = latest_changes(mapped_df, [mapping]).select(
            *mapping.keys, *columns, package_id
        )
        return df.drop(*columns, lineage_column).join(values_df, mapping.keys, "left")

    def backfill_table(name: str, table_mappings: Sequence[Mapping]) -> None:
        store.table(name).replace(
            reduce(backfill_columns, table_mappings, store.current(name))
        )

    def build_backfill_report(mapping: Mapping) -> DataFrame:
        pairs = [
            F.struct(F.lit(field.target), F.col(field.target).cast("string"))
            for field in added[mapping.feed]
        ]
        return store.current(mapping.table).select(
            F.lit(mapping.table).alias("table_name_dwh"),
            F.col(mapping.unique_field).alias("key_value"),
            F.inline(F.array(*pairs)).alias("column_name", "value"),
            F.col(f"_backfill_{mapping.feed}").alias("package_id"),
        )

    with Scratch(spark) as scratch:
        mapped_df = map_once(
            scratch,
            exclude_withdrawn_jobs(store, store.source(STAGING, spread=True)),
            [*extended_mappings.values()],
        )
        writes = [
            partial(backfill_table, *item)
            for item in group_by_table(extended_mappings.values()).items()
        ]
        run_concurrently(spark, [*writes, partial(quarantine, store, mapped_df)])
    return stack(map(build_backfill_report, extended_mappings.values()))


def _build_rollback_report(
    mapping: Mapping,
    reverted_df: DataFrame,
    other_jobs_df: DataFrame,
    original_df: DataFrame | None,
    final_df: DataFrame,
) -> DataFrame:
    """Report the rollback action for each key whose latest record in this feed is in ``reverted_df``."""
    keys = mapping.keys
    arrival = F.col(arrival_column(mapping))
    joined_df = reverted_df.select(*keys, arrival.alias("_bad")).join(
        other_jobs_df.select(*keys, arrival.alias("_other")), keys, "left"
    )
    affected_df = joined_df.filter(
        "_bad is not null and (_other is null or _other < _bad)"
    )
    original_keys_df = (
        final_df.limit(0) if original_df is None else original_df
    ).select(*keys, F.lit(True).alias("_given"))
    action = (
        F.when(F.isnotnull("_other"), "replaced")
        .when(F.col("_given"), "restored")
        .otherwise("removed")
    )
    return (
        affected_df.join(original_keys_df, keys, "left")
        .join(final_df, keys, "left")
        .select(
            *_row_identifier_columns(mapping),
            action.alias("action"),
            "_other.package_id",
            "_other.pos",
            F.when(action != "removed", _stored_row_json(final_df, mapping)).alias(
                "stored_row"
            ),
        )
    )


def _row_identifier_columns(mapping: Mapping) -> list[Column]:
    return [
        F.lit(mapping.feed).alias("table_name"),
        F.concat_ws("/", *mapping.keys).alias("row_key"),
    ]


def _stored_row_json(table_df: DataFrame, mapping: Mapping) -> Column:
    """Serialize a feed's warehouse columns as a JSON object, with timestamps in the service's epoch format."""
    column_types = dict(table_df.dtypes)
    timestamp_columns = [
        f.target
        for f in mapping.fields
        if f.value_type == "epoch" and column_types[f.target] != "bigint"
    ]
    values = [
        epoch_seconds(name).alias(name) if name in timestamp_columns else F.col(name)
        for name in mapping.columns
    ]
    return F.to_json(F.struct(*values), js.KEEP_NULLS_OPTIONS).alias("stored_row")
