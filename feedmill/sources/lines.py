"""JSON Lines storage for envelopes passed between jobs.

Text files have no columns, so ``line_id`` and ``received_at`` are prepended to each JSON object
as header fields on write and split back out on read.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions import json_values as js
from feedmill.operators.ordered import range_partition_and_sort, increasing_id
from feedmill.schemas import TABLES
from feedmill.sources.stored import Commit, StoredTable

ENVELOPES = "extract_envelopes"
EXTRACT_LINES = "extract_lines"
RESTAMPED_LINES = "restamped_lines"

# Offset line ids to avoid collisions with the ids of an envelope table in the same folder.
FIRST_LINE_ID = 1 << 48


class EnvelopeLines(StoredTable):
    """A stored text table with the columns ``line_id``, ``received_at`` and ``envelope``.

    Each envelope must be a non-empty JSON object.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, TABLES[ENVELOPES], file_format="text")

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        header_text = F.regexp_extract(
            "value", r'\A\{"line_id":-?\d+,"received_at":[^,]*', 0
        )
        header = F.from_json(
            F.concat(header_text, F.lit("}")), "line_id bigint, received_at string"
        )
        lines_df = self.spark.read.text([commit.path for commit in commits])
        parsed_df = lines_df.select(
            header.alias("header"),
            F.substr("value", F.length(header_text) + 2).alias("rest"),
        )
        received_at = "cast(header.received_at as timestamp_ntz) as received_at"
        return parsed_df.selectExpr(
            "header.line_id", received_at, "'{' || rest as envelope"
        )

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        super().replace(_serialize_lines(df), label)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        super().append(_serialize_lines(df), label)

    def append_in_order(
        self, df: DataFrame, order_by: Sequence[str], label: str | None = None
    ) -> None:
        """Append envelopes sorted by ``order_by``, assigning increasing line ids above the current maximum."""
        if not self.has(label):
            line_id = increasing_id(after=self.highest("line_id") or FIRST_LINE_ID)
            self.append(
                range_partition_and_sort(df, order_by).withColumn("line_id", line_id),
                label,
            )


def _serialize_lines(df: DataFrame) -> DataFrame:
    header = F.to_json(
        F.struct("line_id", F.col("received_at").cast("string").alias("received_at")),
        js.KEEP_NULLS_OPTIONS,
    )
    envelope_fields = F.substr(js.to_single_line(F.col("envelope")), F.lit(2))
    return df.select(
        F.concat(F.replace(header, F.lit("}"), F.lit(",")), envelope_fields).alias(
            "value"
        )
    )
