"""Tests that BPE-dropout matches SentencePiece at zero dropout, varies with the seed and is lossless."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from feedmill.llm import piece_model
from feedmill.llm.encoding import DEFAULT_MODEL, decode_pieces, encode_pieces
from tests.helpers import create_df, collect_rows, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)

PARTS = st.sampled_from(
    ["the", "in", "a", " ", "    ", "é", "\n", "====", "tion" * 20]
) | st.text(max_size=3)
TEXTS = st.lists(st.lists(PARTS, max_size=20).map("".join), min_size=1, max_size=5)


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def model(path):
    return piece_model.load_piece_model(path)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


def encode(model, texts, dropout):
    return model.encode(pa.array(texts, pa.string()), np.arange(len(texts)), dropout)


@settings(deadline=None)
@given(TEXTS)
def test_token_ids_match_sentencepiece_without_dropout(model, library, texts):
    texts = [text.replace("▁", "") for text in texts]
    assert encode(model, texts, 0).to_pylist() == [
        library.encode(text) for text in texts
    ]


@settings(deadline=None)
@given(TEXTS, st.floats(0, 1))
def test_round_trip_is_lossless_at_any_dropout_rate(model, texts, dropout):
    texts = [*texts, "▁ a▁b"]
    assert model.decode(encode(model, texts, dropout)).to_pylist() == [
        text.encode() for text in texts
    ]


def test_sentencepiece_decodes_ids_encoded_with_dropout(model, library):
    text = generate_text(random.Random(1), 300, "de")
    assert library.decode(encode(model, [text], 0.3).to_pylist()[0]) == text


def test_batched_and_sequential_merging_skip_same_merges(model, monkeypatch):
    def run_sequentially(merger, starts, lengths):
        for start, length in zip(starts.tolist(), lengths.tolist()):
            merger._run_alone(start, start + length)

    texts = [generate_text(random.Random(2), 500), "a" * 60 + " " * 40]
    batched_ids = encode(model, texts, 0.3)
    monkeypatch.setattr(piece_model._BpeMerger, "_run_in_step", run_sequentially)
    assert encode(model, texts, 0.3) == batched_ids


def test_dropout_rate_applies_per_merge_occurrence(model):
    # Each " a" has one possible merge.
    n_tokens = len(encode(model, [" ".join("a" * 20_000)], 0.25).flatten())
    assert n_tokens == pytest.approx(25_000, abs=250)
    assert len(encode(model, ["the end"], 1).flatten()) == len(" the end")


def test_token_ids_depend_on_seed_and_key_but_not_partitioning(spark):
    text = generate_text(random.Random(3), 200)
    docs_df = create_documents_df(
        spark, [(1, text), (1, text), (2, text), (None, text)]
    )
    actual = collect_sorted_tuples(encode_pieces(docs_df))
    assert (
        actual
        == collect_sorted_tuples(encode_pieces(docs_df.coalesce(1)))
        != collect_sorted_tuples(encode_pieces(docs_df, seed=1))
    )
    assert len({tuple(row[2]) for row in actual}) == 3


def test_edge_case_rows_round_trip_through_spark(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(4), 50_000), "ab" * 20_000]
    encoded_df = encode_pieces(
        with_clashing_columns(create_documents_df(spark, list(enumerate(texts))))
    )
    rows = sorted(
        collect_rows(decode_pieces(encoded_df.drop("text"))),
        key=lambda row: row["doc_id"],
    )
    assert [row["text"] for row in rows] == texts
    assert all(row["lossless"] and row["kept"] == "mine" for row in rows)
    assert [(row["token_ids"], row["n_tokens"]) for row in rows[:2]] == [
        (None, 0),
        ([], 0),
    ]
    assert encode_pieces(create_documents_df(spark, [])).count() == 0


def test_flags_invalid_utf8_and_replaces_invalid_token_ids(spark):
    # The invalid bytes and token IDs are synthetic.
    assert (
        not encode_pieces(spark.sql("select 1 as doc_id, string(x'61ff') as text"))
        .first()
        .lossless
    )
    token_ids_df = create_df(
        spark, "token_ids array<int>", [([1, 264, None, 99_999, -1, 2],)]
    )
    assert decode_pieces(token_ids_df).first().text == "a���"
