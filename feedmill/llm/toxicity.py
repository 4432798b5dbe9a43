"""Toxicity scoring with a classifier trained only on confirmed toxic examples and the unlabelled corpus.

Moderation labels toxic texts but rarely clean ones. Non-negative positive-unlabelled (PU) learning
contrasts the positives with all documents, correcting for the fraction of documents that are toxic.

Features are hashed words and word prefixes, which cover inflections. Features that are markedly
more frequent in the positives than in the corpus are selected. The corpus is then split into
shards, each shard trains a numpy classifier against the positives, and the weights are averaged.
Texts are deduplicated at every step, so duplicates do not affect the model.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.llm import arrays
from feedmill.llm.frames import with_column_once
from feedmill.llm.pu_learning import Examples, fit
from feedmill.session import configure
from feedmill.sources.folders import Scratch

# Feature hash width. It bounds the size of the counts and models collected from the executors.
FEATURE_BITS = 22
PREFIX_BYTES = (4, 5, 6, 7, 8)
COUNT_SLICES = 32
# Minimum ratio of a selected feature's frequency in toxic documents to its frequency in clean ones.
MIN_LIFT = 2
DOCUMENTS_PER_SHARD = 200_000
# Number of hash buckets used to flag duplicate texts. It bounds the size of the broadcast table.
COPY_SLOTS = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model over hashed ``features``. ``weights`` holds one weight per feature, followed by the bias."""

    features: np.ndarray
    weights: np.ndarray


def train_toxicity(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_toxic: int = 50_000,
    min_evidence: float = 8.0,
    penalty: float = 0.1,
    text: str = "text",
) -> ToxicityModel:
    """Train a classifier on the texts of confirmed ``toxic`` rows and all ``unlabelled`` rows.

    Both inputs are deduplicated by text, and ``prior`` is the fraction of distinct texts that are toxic.

    Toxic texts are sampled down to the ``max_toxic`` distinct texts with the lowest hashes. A feature is
    selected if its log-likelihood ratio is at least ``min_evidence``. ``penalty`` is the regularisation
    strength: one unit of weight costs as much as that many missed examples. Only the text column is used.

    Null texts are treated as empty. If either input is empty, no feature is selected, or the prior
    is 0 or 1, the model scores every text with the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior is the share of toxic texts")
    toxic, unlabelled = (
        df.select(F.make_valid_utf8(text).alias("text")) for df in (toxic, unlabelled)
    )
    clipped_prior = np.clip(prior, 1e-12, 1 - 1e-12)
    baseline_model = ToxicityModel(
        np.zeros(0, np.int64), np.log([clipped_prior / (1 - clipped_prior)])
    )
    text_hash = F.xxhash64("text").alias("hash")
    with Scratch(configure(toxic.sparkSession)) as scratch:
        toxic = scratch.keep(_sample_by_hash(scratch.keep(toxic.distinct()), max_toxic))
        hash_counts = scratch.keep(unlabelled.groupBy(text_hash).count())
        n_toxic = toxic.count()
        n_unlabelled = hash_counts.count()
        if not (n_toxic and n_unlabelled and 0 < prior < 1):
            return baseline_model
        toxic_counts = _document_frequencies(toxic, np.ones(1 << FEATURE_BITS, bool))
        corpus_counts = _document_frequencies(
            _deduplicate_texts(unlabelled, hash_counts), toxic_counts > 1
        )
        llr = _log_likelihood_ratio(
            toxic_counts, n_toxic, corpus_counts, n_unlabelled, prior
        )
        features = np.flatnonzero(llr >= min_evidence)
        if not len(features):
            return baseline_model
        feature_indices_udf = arrays.make_text_udf(
            partial(_columns, features, _feature_mask(features)), "array<int>"
        )
        feature_indices = feature_indices_udf("text").alias("columns")
        positives = _build_examples(toxic.groupBy(feature_indices).count().toArrow())

    def train_shard(shard: pa.Table) -> pa.Table:
        weights = fit(
            positives,
            _build_examples(shard),
            prior,
            len(features),
            penalty * prior / n_toxic,
        )
        return pa.table(
            {"n": np.arange(len(weights), dtype=np.int32), "weight": weights}
        )

    n_shards = math.ceil(n_unlabelled / DOCUMENTS_PER_SHARD)
    shards = (
        unlabelled.select(text_hash, feature_indices)
        .distinct()
        .withColumn("shard", F.pmod("hash", n_shards))
    )
    shard_weights = (
        shards.groupBy("shard", "columns")
        .count()
        .groupBy("shard")
        .applyInArrow(train_shard, "n int, weight double")
    )
    mean_weights = (
        shard_weights.groupBy("n")
        .agg(F.avg("weight").alias("weight"))
        .toArrow()
        .sort_by("n")
    )
    return ToxicityModel(features, mean_weights["weight"].to_numpy())


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add a ``score`` column from 0 to 1, where 0.5 or above means the document is likely toxic.

    Each row is scored independently on its full text. A null or empty text scores the same as a text
    with none of the model's features. An existing ``score`` column is overwritten.
    """
    configure(documents.sparkSession)
    feature_mask = _feature_mask(model.features)

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            Examples.of(
                _columns(model.features, feature_mask, texts), np.ones(len(texts))
            ).scores(model.weights)
        )

    return with_column_once(
        documents,
        "score",
        arrays.make_text_udf(score_batch, "double")(F.make_valid_utf8(text)),
    )


def _sample_by_hash(texts: DataFrame, size: int) -> DataFrame:
    lowest_hashes = (
        texts.select(F.xxhash64("text").alias("hash")).orderBy("hash").limit(size)
    )
    return texts.filter(
        F.xxhash64("text") <= F.lit(lowest_hashes.agg(F.max("hash")).first()[0])
    )


def _deduplicate_texts(texts: DataFrame, copies: DataFrame) -> DataFrame:
    """Deduplicate ``texts`` using the per-hash counts in ``copies``. Only hash buckets with duplicates are shuffled."""
    duplicate_buckets = F.broadcast(
        copies.filter("count > 1")
        .select(F.pmod("hash", COPY_SLOTS).alias("slot"))
        .distinct()
    )
    in_bucket = F.pmod(F.xxhash64("text"), COPY_SLOTS) == F.col("slot")
    return texts.join(duplicate_buckets, in_bucket, "left_anti").union(
        texts.join(duplicate_buckets, in_bucket, "left_semi").distinct()
    )


def _extract_features(
    texts: pa.Array, feature_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature) pairs for the features in ``feature_mask``."""
    words = arrays.split_words(pc.utf8_lower(texts), arrays.ALPHANUMERIC_TABLE)
    text_index_bits = words.owners() << FEATURE_BITS
    prefixes = words.eight_bytes(words.starts, words.lengths)
    hash_inputs = [
        (words.hashes(), 0),
        *[(prefixes & arrays.PREFIX_BYTE_MASKS[size], size) for size in PREFIX_BYTES],
    ]
    pairs = []
    for (value, min_length), multiplier in zip(
        hash_inputs, arrays.odd_multipliers(len(hash_inputs), seed=4)
    ):
        features = (value * multiplier >> 64 - FEATURE_BITS).view(np.int64)
        selected = np.flatnonzero(
            feature_mask[features] & (words.lengths >= min_length)
        )
        pairs.append(text_index_bits[selected] | features[selected])
    return np.divmod(arrays.distinct(np.concatenate(pairs)), 1 << FEATURE_BITS)


def _document_frequencies(texts: DataFrame, feature_mask: np.ndarray) -> np.ndarray:
    """Count the texts containing each feature in ``feature_mask``. Each task emits its counts once, in compressed slices."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(feature_mask), np.uint32)
        for batch in batches:
            for chunk in arrays.iter_chunk_slices(batch["text"]):
                np.add.at(
                    counts,
                    _extract_features(batch["text"][chunk], feature_mask)[1],
                    np.uint32(1),
                )
        if counts.any():
            compressed = [
                zlib.compress(chunk, 1)
                for chunk in np.array_split(counts[feature_mask], COUNT_SLICES)
            ]
            yield pa.record_batch({"slice": range(COUNT_SLICES), "counts": compressed})

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for compressed in batch["counts"]:
                total += np.frombuffer(
                    zlib.decompress(compressed.as_py()), np.uint32
                ).astype(np.int64)
        yield pa.record_batch({"slice": batch["slice"][:1], "counts": [total]})

    slices = texts.mapInArrow(count_partition, "slice long, counts binary").groupBy(
        "slice"
    )
    totals = (
        slices.applyInArrow(sum_counts, "slice long, counts array<long>")
        .toArrow()
        .sort_by("slice")
    )
    counts = np.zeros(len(feature_mask))
    counts[feature_mask] = (
        pc.list_flatten(totals["counts"]).to_numpy() if len(totals) else 0
    )
    return counts


def _log_likelihood_ratio(
    toxic_counts: np.ndarray,
    n_toxic: int,
    corpus_counts: np.ndarray,
    n_corpus: int,
    prior: float,
) -> np.ndarray:
    """Return each feature's log-likelihood ratio for being more frequent in toxic texts than in the corpus.

    Features below ``MIN_LIFT`` get 0, because in a large sample even a tiny excess of a common word is significant.
    """
    scores = np.zeros(len(toxic_counts), np.float32)
    candidates = np.flatnonzero(toxic_counts > 1)
    p_toxic = toxic_counts[candidates] / (n_toxic + 1)
    p_corpus = np.maximum(corpus_counts[candidates], 1) / (n_corpus + 1)
    llr = n_toxic * (
        p_toxic * np.log(p_toxic / p_corpus)
        + (1 - p_toxic) * np.log((1 - p_toxic) / (1 - p_corpus))
    )
    p_clean = (p_corpus - prior * p_toxic) / (1 - prior)
    scores[candidates] = np.where(p_toxic >= MIN_LIFT * p_clean, llr, 0)
    return scores


def _feature_mask(features: np.ndarray) -> np.ndarray:
    mask = np.zeros(1 << FEATURE_BITS, bool)
    mask[features] = True
    return mask


def _columns(features: np.ndarray, known: np.ndarray, texts: pa.Array) -> pa.Array:
    """Return the features of each text as a list of indices into ``features``."""
    text_indices, feature_hashes = _extract_features(texts, known)
    return arrays.group_into_lists(
        np.searchsorted(features, feature_hashes).astype(np.int32),
        text_indices,
        len(texts),
    )


def _build_examples(table: pa.Table) -> Examples:
    """Build training examples, sorted so that floating-point sums and the model do not depend on input order."""
    sort_keys = pc.binary_join(table["columns"].cast(pa.list_(pa.string())), " ")
    table = table.take(pc.sort_indices(sort_keys))
    return Examples.of(table["columns"].combine_chunks(), table["count"].to_numpy())
