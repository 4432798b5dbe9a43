"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.llm.decontamination import decontaminate
from feedmill.llm.encoding import encode_pieces
from feedmill.llm.line_dedup import drop_repeated_lines
from feedmill.llm.near_duplicates import drop_near_duplicates
from feedmill.llm.quality import drop_low_quality
from feedmill.operators.iteration import IterationCheckpointer
from feedmill.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, too short, too repetitive or a poor match for their language.

    A null language falls back to the closest match. Duplicate rows get the same result, and columns are unchanged.
    """
    return drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, drop documents that lose all their words, and recompute ``n_chars``.

    The first occurrence of each line is kept, with null ids ordered last. Null and empty texts are
    retained, duplicate rows get the same result, and other columns are unchanged.
    """
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate cluster.

    Null and empty texts are retained without clustering. Duplicate rows collapse to one. Columns are unchanged.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the text overlaps the ``benchmark`` table.

    Null and empty texts are retained, duplicate rows get the same result, and columns are unchanged.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``lossless``, overwriting those columns if present.

    Null text yields null token ids and empty text yields no tokens. Duplicate rows get the same token ids.
    """
    return encode_pieces(docs).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the full texts in the ``documents`` table. Empty input yields an empty result.

    Each stage's output is checkpointed to the shared directory as Parquet, so losing an executor only
    recomputes part of one stage. Each checkpoint is deleted once the next one has been written.
    """
    docs = read_table(spark, sf_dir, "documents", spread=True)
    checkpointer = IterationCheckpointer(spark, kept=1)
    for _, stage in STAGES:
        docs, _ = checkpointer.step(stage(spark, docs, sf_dir))
    return docs
