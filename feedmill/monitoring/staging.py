"""Staging reports: job audits, schema drift and daily distinct key counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions import json_values as js
from feedmill.functions.times import epoch_seconds
from feedmill.functions.value_types import VALUE_TYPES
from feedmill.mappings import REQUEST_ID
from feedmill.operators.keyed import stack
from feedmill.operators.packaging import RESPONSE_KEY, package_length
from feedmill.operators.records import lookup_by_feed, explode_staged_objects
from feedmill.sources.catalog import read_mappings
from feedmill.sources.staging import STAGING
from feedmill.sources.tables import Store, read_table

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14
KEY_SKETCH_SCHEMA = (
    "table_name string, load_day date, records bigint, last_id bigint, sketch binary"
)


def job_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each load job's staged counts and the time from its start to its last staged package.

    Jobs that staged nothing have zero counts. Packages with no matching job are grouped in one row with a null id.
    """
    jobs = read_table(spark, data_dir, "load_jobs").toDF("id", "uid", "started")
    responses = (
        read_table(spark, data_dir, STAGING, spread=True)
        .groupBy(*RESPONSE_KEY)
        .agg(
            F.count("*").alias("packages"),
            F.sum(package_length(F.col("package"))).alias("records"),
            F.max("load_date").alias("load_date"),
        )
    )
    staged = responses.join(jobs, responses.job_id == jobs.id, "left")
    staged = staged.withColumn("response", F.struct("table_name", "request_id"))
    job_feed_totals = (
        stack([staged, jobs])
        .groupBy("id", "uid", "started", "table_name")
        .agg(
            F.sum("packages").alias("packages"),
            F.count_distinct("response").alias("responses"),
            F.sum("records").alias("records"),
            F.max("load_date").alias("load_date"),
        )
    )
    return job_feed_totals.groupBy(F.col("id").alias("job_id"), "uid").agg(
        F.zeroifnull(F.sum("packages")).alias("packages"),
        F.count("table_name").alias("feeds"),
        F.sum("responses").alias("responses"),
        F.zeroifnull(F.sum("records")).alias("records"),
        F.max("load_date").alias("last_load_date"),
        (epoch_seconds(F.max("load_date")) - epoch_seconds(F.max("started"))).alias(
            "run_seconds"
        ),
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feed's observed fields with its mapping and report when each variant was first and last seen.

    Returns one row per feed, field and JSON type (``kind``). A new field has ``mapped`` set to false, a type
    change appears as a second ``kind``, and a missing mapped field has the ``kind`` value ``absent``.
    """
    source_fields = {
        mapping.feed: [
            field.source for field in mapping.fields if field.source != REQUEST_ID
        ]
        for mapping in read_mappings(spark, data_dir)
    }
    expected = lookup_by_feed(source_fields, "array<string>")
    present = F.map_entries(
        F.transform_values("fields", lambda _, value: js.kind(value))
    )
    absent = F.transform(
        F.array_except(expected, F.map_keys("fields")),
        lambda name: F.struct(name.alias("key"), F.lit("absent").alias("value")),
    )
    objects = explode_staged_objects(
        read_table(spark, data_dir, STAGING, spread=True), *source_fields
    )
    observed = objects.select(
        "table_name",
        "load_date",
        F.inline(F.concat(present, absent)).alias("field", "kind"),
    )
    field_stats = observed.groupBy("table_name", "field", "kind").agg(
        F.count("*").alias("records"),
        F.min("load_date").alias("first_seen"),
        F.max("load_date").alias("last_seen"),
    )
    is_mapped = F.array_contains(expected, F.col("field")).alias("mapped")
    return field_stats.select(
        "table_name", "field", "kind", is_mapped, "records", "first_seen", "last_seen"
    )


def approx_refreshed_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct keys each feed refreshed per day and over a trailing seven-day window.

    One small HyperLogLog sketch per feed and day is stored in ``key_sketches`` and retained after the
    packages are purged. Late-arriving packages are merged into their day's existing sketch. The weekly
    estimate is a union of the daily sketches, so no records are rescanned.
    """
    store = Store(spark, data_dir, out_dir)
    key_fields = {
        mapping.feed: [
            {"source": field.source, "type": field.value_type}
            for field in mapping.fields
            if field.is_key
        ]
        for mapping in read_mappings(spark, data_dir)
    }
    key_types = sorted(
        {field["type"] for fields in key_fields.values() for field in fields}
    )

    def read_key_as_string(key_field: Column) -> Column:
        value = F.col("fields")[key_field["source"]]
        text = F.when(
            key_field["source"] == REQUEST_ID, F.col("request_id").cast("string")
        )
        for type_name in key_types:
            text = text.when(
                key_field["type"] == type_name,
                VALUE_TYPES[type_name].read(value).cast("string"),
            )
        return text

    objects = explode_staged_objects(
        store.source(STAGING, spread=True).filter(F.isnotnull("load_date")), *key_fields
    )
    key = F.transform(
        lookup_by_feed(key_fields, "array<struct<source: string, type: string>>"),
        read_key_as_string,
    )
    non_null_keys = F.filter(F.array(key), lambda parts: F.forall(parts, F.isnotnull))
    group_cols = ["table_name", "load_day"]
    keys = objects.withColumn("load_day", F.to_date("load_date")).withColumn(
        "key", F.explode(non_null_keys)
    )
    sketches = store.table("key_sketches", schema=KEY_SKETCH_SCHEMA)
    # Package ids increase monotonically, so last_id is a daily high-water mark: higher ids are not yet counted.
    daily = (
        keys.join(sketches.read().select(*group_cols, "last_id"), group_cols, "left")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("staged"),
            F.count_if(F.col("package_id") > F.col("last_id")).alias("records"),
            F.max("package_id").alias("last_id"),
            F.hll_sketch_agg(F.xxhash64("key"), SKETCH_BITS).alias("sketch"),
        )
    )
    merged = (
        stack([sketches.read(), daily])
        .groupBy(*group_cols)
        .agg(
            F.greatest(F.sum("records"), F.max("staged")).alias("records"),
            F.max("last_id").alias("last_id"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
    )
    sketches.replace(merged)

    is_window_end = F.col("age") == 0
    windowed_sketches = sketches.read().withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(6)))
    )
    weekly = windowed_sketches.groupBy(
        "table_name", F.date_add("load_day", "age").alias("load_day")
    ).agg(
        F.max(F.when(is_window_end, F.col("records"))).alias("records"),
        F.max(F.when(is_window_end, F.hll_sketch_estimate("sketch"))).alias("day_keys"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_keys"),
    )
    return weekly.filter(F.isnotnull("records"))
