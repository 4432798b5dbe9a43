"""Jobs that parse, validate and resubmit the envelope lines passed from extraction to packaging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.times import format_time, parse_time
from feedmill.operators.envelopes import (
    packaging_errors,
    update_envelopes,
    parse_envelopes,
)
from feedmill.operators.packaging import package_count
from feedmill.operators.requests import package_size
from feedmill.plans.jobs import known_jobs, with_job_id
from feedmill.sources.catalog import read_catalog
from feedmill.sources.folders import materialize
from feedmill.sources.lines import RESTAMPED_LINES
from feedmill.sources.tables import Store, read_table


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the envelope lines, deduplicating repeated deliveries by ``line_id``."""
    return read_table(spark, data_dir, "extract_envelopes").dropDuplicates(["line_id"])


def unpack_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each envelope line into typed columns and add its job id and expected package count.

    Malformed lines are kept: missing or mistyped fields become null, and ``readable`` is false
    if the line is not a JSON object.
    """
    # Drop the payloads before deduplicating to keep the shuffle small.
    lines = read_table(spark, data_dir, "extract_envelopes", spread=True)
    headers = parse_envelopes(lines).drop("envelope", "document").distinct()
    return with_job_id(headers, known_jobs(spark, data_dir)).select(
        "line_id",
        "readable",
        "stage",
        parse_time(F.col("start_time")).alias("start_time"),
        parse_time(F.col("end_time")).alias("end_time"),
        "table_name",
        "job_uid",
        "job_id",
        "request_id",
        "data_package_size",
        "n_records",
        package_count(F.col("n_records"), F.col("data_package_size")).alias(
            "packages_total"
        ),
    )


def quarantine_envelopes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate envelope lines before packaging and return the issues, one row per line and reason.

    ``not_object``, ``bad_data`` and ``bad_size`` are blocking errors; ``unknown_feed`` and ``unknown_job``
    are warnings. A single write stores the lines unchanged in the ``verdict=quarantine`` and
    ``verdict=accepted`` partitions of the ``screened_envelopes`` table.
    """
    store = Store(spark, data_dir, out_dir)
    feeds = read_catalog(spark, data_dir)
    lines = with_job_id(
        parse_envelopes(distinct_lines(spark, data_dir)), known_jobs(spark, data_dir)
    )
    warning_checks = F.array(
        F.when(F.isnull(package_size(feeds)), "unknown_feed"),
        F.when(F.isnull("job_id"), "unknown_job"),
    )
    warnings = F.when(F.col("readable"), F.array_compact(warning_checks)).otherwise(
        F.array()
    )
    validated = lines.select(
        "line_id",
        "received_at",
        "envelope",
        packaging_errors().alias("reasons"),
        warnings.alias("warnings"),
    )
    verdict = F.when(F.array_size("reasons") > 0, "quarantine").otherwise("accepted")
    screened_table = store.table("screened_envelopes", partition_by=["verdict"])
    screened_table.replace(validated.withColumn("verdict", verdict))

    issues = screened_table.read().withColumn(
        "reason", F.explode(F.concat("reasons", "warnings"))
    )
    blocking = F.array_contains("reasons", F.col("reason")).alias("blocking")
    return issues.select("line_id", "reason", blocking, "received_at")


def restamp_envelopes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update envelopes for a retry with stage ``extract``, the received time and the catalog's package size.

    All other fields are preserved, so this repairs lines quarantined for an invalid package size.
    The updated lines are written to ``restamped_lines``, where packaging reads them under their original ids.
    """
    store = Store(spark, data_dir, out_dir)
    size = package_size(read_catalog(spark, data_dir))
    updated = update_envelopes(
        distinct_lines(spark, data_dir),
        "extract",
        format_time("received_at"),
        data_package_size=size,
    )
    result = materialize(
        updated.select(
            "line_id",
            "received_at",
            "end_time",
            size.alias("data_package_size"),
            F.sort_array(F.map_keys("meta")).alias("meta_keys"),
            F.sort_array(F.map_keys("logs")).alias("log_keys"),
            "envelope",
        )
    )
    store.table(RESTAMPED_LINES).replace(result)
    return result.drop("received_at")
