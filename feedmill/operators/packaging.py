"""Split records into consecutive fixed-size packages and reassemble them.

Package ``k`` starts at record position ``k * size``; only the last package may be smaller.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.functions import json_values as js
from feedmill.functions.columns import bind, integer_divide, stable_uid
from feedmill.operators.keyed import latest_per_key, collect_ordered_list
from feedmill.operators.ordered import with_row_index

RESPONSE_KEY = ["job_id", "table_name", "request_id"]
MAX_RESPONSE_BYTES = 512 << 20


def package_count(n_records: Column, size: Column) -> Column:
    """Return the number of packages needed for ``n_records``: 0 for no records, null unless ``size`` is positive."""
    return F.when(
        size > 0,
        F.when(n_records == 0, 0).otherwise(integer_divide(n_records - 1, size) + 1),
    )


def package_uid(package_number: Column | str) -> Column:
    """Return a deterministic uid from the package number and the ``origin`` string that identifies the response."""
    return stable_uid("origin", package_number)


def split_into_packages(records: Column, size: Column) -> Column:
    """Split one response, given as an array of JSON strings, into ordered packages. ``size`` must be positive.

    Each is a struct of ``package_number``, ``packages_total``, ``first_pos``, ``n_records`` and
    ``package``, a JSON array. Runtime is linear in the response length, regardless of ``size``.
    """

    def split_response(response: Column) -> Column:
        texts = response["texts"]
        package_size = response["size"]
        n_packages = package_count(F.array_size(texts), package_size)

        def build_package(package_number: Column) -> Column:
            start = package_number * package_size
            count = F.least(package_size, F.array_size(texts) - start)
            # Fetch elements by index, since slice() copies the whole array on every call.
            chunk = F.transform(
                F.sequence(start, start + count - 1),
                lambda pos: F.get(texts, pos.cast("int")),
            )
            return F.struct(
                package_number.alias("package_number"),
                n_packages.alias("packages_total"),
                start.alias("first_pos"),
                count.alias("n_records"),
                js.array_text(chunk).alias("package"),
            )

        package_numbers = F.when(
            n_packages > 0, F.sequence(F.lit(0), n_packages - 1)
        ).when(n_packages == 0, F.array())
        return F.transform(package_numbers, build_package)

    return bind(
        F.struct(records.alias("texts"), size.cast("bigint").alias("size")),
        split_response,
    )


def with_package_numbers(
    df: DataFrame, order: Sequence[Column | str], size: int
) -> DataFrame:
    """Treat a whole table as one response: add ``pos``, ``package_number`` and ``packages_total``."""
    if type(size) is not int or size < 1:
        raise ValueError(f"a package size is a positive integer, not {size!r}")
    indexed, n_rows = with_row_index(df, order, "pos")
    n_packages = F.lit(-(-n_rows // size)).cast("bigint")
    return indexed.withColumns(
        {
            "package_number": integer_divide(F.col("pos"), size),
            "packages_total": n_packages,
        }
    )


def package_length(package: Column) -> Column:
    """Return the number of records in a staged package, or null if it is not a JSON array."""
    return F.array_size(
        js.parse_with_schema(package, "array<string>", js.UNLIMITED_PARSER_OPTIONS)
    ).cast("bigint")


def reassemble_responses(packages: DataFrame) -> DataFrame:
    """Return one row per response, with its records in one array and counts of missing and duplicate packages.

    Packages are first deduplicated to the latest copy, so a group is no larger than the original
    response body. A response that still exceeds ``MAX_RESPONSE_BYTES`` raises before it is assembled.
    """
    _check_response_sizes(packages)
    deduplicated = latest_per_key(
        packages.select(
            *RESPONSE_KEY, "package_number", "packages_total", "id", "package"
        ),
        [*RESPONSE_KEY, "package_number"],
        "id",
        copies=F.count("*"),
    ).withColumn("n_records", package_length(F.col("package")))
    trimmed = F.btrim("package", F.lit(" \t\r\n"))
    contents = F.when(
        F.col("n_records") > 0, F.substring(trimmed, 2, F.length(trimmed) - 2)
    )
    responses = deduplicated.groupBy(*RESPONSE_KEY).agg(
        collect_ordered_list(
            F.struct("package_number", "id", contents.alias("inside")), "package_number"
        ).alias("parts"),
        F.sum(F.col("copies") - 1).alias("n_repeats"),
        F.max("packages_total").alias("packages_total"),
        F.zeroifnull(F.sum("n_records")).alias("n_records"),
    )
    received = F.filter(
        "parts.package_number",
        lambda number: (number >= 0) & (number < F.col("packages_total")),
    )
    return responses.select(
        *RESPONSE_KEY,
        F.col("parts.id").alias("package_ids"),
        "n_repeats",
        "packages_total",
        (F.greatest("packages_total", F.lit(0)) - F.array_size(received)).alias(
            "n_missing"
        ),
        "n_records",
        js.array_text(F.col("parts.inside")).alias("data"),
    )


def _check_response_sizes(packages: DataFrame) -> None:
    sizes = packages.groupBy(*RESPONSE_KEY, "package_number").agg(
        F.max(F.octet_length("package")).alias("bytes")
    )
    totals = sizes.groupBy(*RESPONSE_KEY).agg(F.sum("bytes").alias("bytes"))
    if too_large := totals.filter(F.col("bytes") > MAX_RESPONSE_BYTES).first():
        raise ValueError(f"a response is too large for one row: {too_large.asDict()}")
