"""Tests that envelope validation, restamping and packaging neither drop nor duplicate records."""

import json

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedmill.operators.packaging import split_into_packages, with_package_numbers
from feedmill.plans.envelopes import quarantine_envelopes, restamp_envelopes
from feedmill.sources.tables import read_table
from tests import by_hand
from tests.helpers import (
    assert_same_rows,
    create_df,
    package,
    read_envelopes,
    collect_rows,
)


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 30), st.integers(1, 12)), min_size=25, max_size=25
    )
)
@example([(0, 2), (1, 2), (4, 2), (5, 2), (3, 1), (3, 10), (3, 2**63 - 1)])
def test_split_into_packages_chunks_records_in_order(spark, cases):
    rows = [([str(record) for record in range(length)], size) for length, size in cases]
    responses_df = create_df(spark, "texts array<string>, size bigint", rows)
    for row in collect_rows(
        responses_df.withColumn(
            "packages", split_into_packages(F.col("texts"), F.col("size"))
        )
    ):
        records, size = list(range(len(row["texts"]))), row["size"]
        expected_chunks = [
            records[start : start + size] for start in range(0, len(records), size)
        ]
        assert [
            json.loads(chunk["package"]) for chunk in row["packages"]
        ] == expected_chunks
        assert [
            (chunk["package_number"], chunk["packages_total"])
            for chunk in row["packages"]
        ] == [(number, len(expected_chunks)) for number in range(len(expected_chunks))]


@pytest.mark.parametrize("size", [0, -1, 1.5, None])
def test_with_package_numbers_rejects_invalid_size(spark, size):
    with pytest.raises(ValueError, match="positive integer"):
        with_package_numbers(spark.range(3), ["id"], size)


def test_validation_accepts_or_quarantines_each_line_unchanged(
    spark, awkward_dir, awkward, out_dir
):
    quarantine_envelopes(spark, awkward_dir, out_dir)
    expected = [
        line
        | {
            "verdict": (
                "quarantine" if by_hand.line_packages(line, []) is None else "accepted"
            )
        }
        for line in by_hand.distinct(awkward["extract_envelopes"], "line_id")
    ]
    assert_same_rows(
        collect_rows(
            read_table(spark, out_dir, "screened_envelopes").drop("reasons", "warnings")
        ),
        expected,
    )


def test_restamping_preserves_other_fields_and_is_idempotent(
    spark, awkward_dir, awkward, tables, out_dir
):
    package_sizes = {
        feed["table_name"]: feed["data_package_size"]
        for feed in awkward["feed_catalog"]
    }
    lines = by_hand.distinct(awkward["extract_envelopes"], "line_id")
    expected = []
    for line in lines:
        envelope = by_hand.parse_json(line["envelope"])
        envelope = (
            envelope if type(envelope) is dict else {"start_time": None, "data": []}
        )
        logs = envelope.get("logs")
        meta = envelope.get("meta")
        logs = {dict: logs, str: {"message": logs}}.get(type(logs), {})
        meta = meta if type(meta) is dict else {}
        size = package_sizes.get(by_hand.as_string(meta.get("table_name")))
        meta |= {"data_package_size": size} if size else {}
        end_time = f"{line['received_at']:%Y-%m-%d %H:%M:%S}"
        envelope |= {
            "stage": "extract",
            "end_time": end_time,
            "logs": logs,
            "meta": meta,
        }
        envelope_fields = {
            "meta_keys": sorted(meta),
            "log_keys": sorted(logs),
            "envelope": json.dumps(envelope),
        }
        expected.append(
            {
                "line_id": line["line_id"],
                "end_time": end_time,
                "data_package_size": size,
            }
            | envelope_fields
        )

    restamped = collect_rows(restamp_envelopes(spark, awkward_dir, out_dir))
    assert_same_rows(restamped, expected, ("envelope",))
    assert_same_rows(
        read_envelopes(out_dir, "restamped_lines"),
        [json.loads(row["envelope"]) for row in expected],
    )

    envelopes_by_line_id = {row["line_id"]: row["envelope"] for row in restamped}
    resubmitted = [
        line | {"envelope": envelopes_by_line_id[line["line_id"]]} for line in lines
    ]
    rerun_df = restamp_envelopes(
        spark,
        tables(extract_envelopes=resubmitted, feed_catalog=awkward["feed_catalog"]),
    )
    assert_same_rows(collect_rows(rerun_df), expected, ("envelope",))
