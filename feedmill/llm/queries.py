"""Queries that run each text operator with default parameters on a full table in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text) and ``labels`` (doc_id, toxic). Long outputs are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.llm.decontamination import find_contamination
from feedmill.llm.encoding import encode_pieces
from feedmill.llm.frames import materialize_lookup_table, null_to_empty
from feedmill.llm.html_extraction import extract_main_text
from feedmill.llm.line_dedup import deduplicate_lines
from feedmill.llm.near_duplicates import find_near_duplicates
from feedmill.llm.personal_data import RULES, find_personal_data
from feedmill.llm.quality import assess_quality
from feedmill.llm.sharding import SlotMap, record_size
from feedmill.llm.substring_dedup import remove_repeated_passages
from feedmill.llm.toxicity import score_toxicity, train_toxicity
from feedmill.sources.folders import Scratch
from feedmill.sources.tables import Store, read_table


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, data_dir, "pages", spread=True)
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much each document overlaps with the benchmark, and which items it matches."""
    contamination = find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII match count per rule, a digest of those matches, and all spans as kind:start:end."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(rule_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    with_spans = find_personal_data(_read_documents(spark, data_dir))
    rule_spans = F.filter("spans", lambda span: span["by_rule"])
    counts = [count_matches(kind) for kind in RULES]
    digest = F.sha2(format_spans(rule_spans), 256).alias("base_sha256")
    return with_spans.select(
        "doc_id", *counts, digest, format_spans("spans").alias("spans")
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as piece ids with merge dropout, decoding each as a round-trip check."""
    return encode_pieces(_read_documents(spark, data_dir)).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filter."""
    return assess_quality(_read_documents(spark, data_dir, "lang")).drop("text", "lang")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of a fifth of the ids for evaluation.

    The remaining toxic labels identify the positive training examples. The class prior is their share
    of the distinct labelled texts.
    """
    documents = _read_documents(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").filter(
        ~is_held_out & F.col("toxic").isin(0, 1)
    )
    any_toxic = F.max("toxic").alias("toxic")
    hashes = documents.select(
        "doc_id", F.xxhash64(F.make_valid_utf8("text")).alias("hash")
    )
    labels_by_text = (
        hashes.join(labels.groupBy("doc_id").agg(any_toxic).hint("merge"), "doc_id")
        .groupBy("hash")
        .agg(any_toxic)
    )
    prior = labels_by_text.agg(F.avg("toxic")).first()[0] or 0.0
    with Scratch(spark) as scratch:
        positive_ids = materialize_lookup_table(
            labels.filter("toxic = 1").select("doc_id"), 16, scratch
        )
        model = train_toxicity(
            documents.join(positive_ids, "doc_id", "left_semi"), documents, prior
        )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words substring deduplication removes from each document, and a digest of the rest."""
    deduplicated = remove_repeated_passages(_read_documents(spark, data_dir))
    normalized_text = F.trim(
        F.regexp_replace(null_to_empty("text"), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative to keep."""
    return find_near_duplicates(_read_documents(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicates of earlier lines removed, and the removed line numbers."""
    return deduplicate_lines(_read_documents(spark, data_dir)).withColumn(
        "n_removed", F.size("removed_lines").cast("long")
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_shards: int = 16
) -> DataFrame:
    """Assign each document a size-balanced ``shard`` and a ``slot`` within it, numbered consecutively from 0.

    The slot map is stored in ``out_dir``, and an existing map is updated. Shards are balanced by bytes,
    as reported in ``law``, so a row's shard after adding one more is not fixed and ``grown_shard`` is null.
    """
    documents = _read_documents(spark, data_dir)
    slot_map = SlotMap(spark, Store(spark, data_dir, out_dir).path("slot_map"))
    version = slot_map.rebalance(documents, n_shards)
    with_metadata = documents.withColumns(
        {"size": record_size(), "text_crc32": F.crc32(null_to_empty("text"))}
    )
    return slot_map.assign(with_metadata, version).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(version).alias("map_version"),
    )


def _read_documents(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread=True).select(
        "doc_id", "text", *more
    )
