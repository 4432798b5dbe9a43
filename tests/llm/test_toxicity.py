"""Tests for training a toxicity classifier on positive and unlabelled (PU) examples.

All insults are synthetic.
"""

import random
import string

import numpy as np
import pyarrow as pa
import pytest

from feedmill.llm import toxicity
from feedmill.llm.pu_learning import Examples, fit
from feedmill.llm.toxicity import score_toxicity, train_toxicity
from tests.helpers import collect_rows, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)


def generate_corpus(rng: random.Random, size: int) -> list[tuple[int, str]]:
    """Generate (doc_id, text) rows where every fifth text has an insult with a random suffix.

    The doc_id doubles as the label: 1 for toxic, 0 otherwise.
    """

    def generate_insult() -> str:
        return rng.choice(["grulk", "Zörbl", "VIXNUP"]) + "".join(
            rng.choices("aeioustn", k=3)
        )

    return [
        (
            int(n % 5 == 0),
            f"{generate_text(rng, 60)} {generate_insult() if n % 5 == 0 else ''}",
        )
        for n in range(size)
    ]


@pytest.fixture(scope="module")
def training(spark):
    rows = generate_corpus(random.Random(1), 1500)
    return create_documents_df(
        spark, [*rows[:500:5], (None, None)]
    ), create_documents_df(spark, [*rows, (None, None)])


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity(*training, prior=0.2)


def accuracy(spark, model):
    scored_rows = collect_rows(
        score_toxicity(
            create_documents_df(spark, generate_corpus(random.Random(2), 500)), model
        )
    )
    return np.mean([(row["score"] >= 0.5) == row["doc_id"] for row in scored_rows])


def test_classifies_held_out_texts_when_most_positives_are_unlabelled(spark, model):
    assert accuracy(spark, model) >= 0.98


def test_averaging_shard_models_preserves_accuracy(spark, training, monkeypatch):
    monkeypatch.setattr(toxicity, "DOCUMENTS_PER_SHARD", 400)
    assert accuracy(spark, train_toxicity(*training, prior=0.2, max_toxic=70)) >= 0.98


def test_model_is_independent_of_partitioning(training, model):
    retrained_model = train_toxicity(*[df.repartition(7) for df in training], prior=0.2)
    assert np.array_equal(retrained_model.weights, model.weights)


@pytest.mark.parametrize(("n_confirmed", "slots"), [(0, 1 << 20), (750, 2)])
def test_training_deduplicates_heavily_repeated_toxic_text(
    spark, training, model, monkeypatch, n_confirmed, slots
):
    monkeypatch.setattr(toxicity, "COPY_SLOTS", slots)
    toxic_df, unlabelled_df = training
    duplicates_df = create_documents_df(
        spark, generate_corpus(random.Random(1), 1) * 750
    )
    retrained_model = train_toxicity(
        toxic_df.union(duplicates_df.limit(n_confirmed)),
        unlabelled_df.union(duplicates_df),
        prior=0.2,
    )
    assert score_toxicity(duplicates_df, retrained_model).first().score > 0.5
    assert np.array_equal(retrained_model.features, model.features) and np.array_equal(
        retrained_model.weights, model.weights
    )


def test_fit_applies_non_negative_risk_correction():
    # Each positive has a unique feature, so the uncorrected negative-class risk would fall to -prior.
    positives = Examples.of(pa.array([[n] for n in range(20)]), np.ones(20))
    unlabelled = Examples.of(pa.array([[]], pa.list_(pa.int64())), np.array([1000]))
    weights = fit(positives, unlabelled, prior=0.3, n_features=20, penalty=0)
    assert (
        unlabelled.mean_score(weights)[0] - 0.3 * positives.mean_score(weights)[0]
        > -0.05
    )


def test_learns_rare_insults_in_large_vocabulary(spark):
    rng = random.Random(3)
    insults = ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(4000)]
    rare = insults[:100]
    frequent = [" ".join(insults[start : start + 4]) for start in range(100, 4000, 4)]
    toxic_rows = [(1, f"{text} {n}") for n, text in enumerate(frequent * 8 + rare * 7)]
    clean_df = spark.range(9 * len(toxic_rows)).selectExpr(
        "0L as doc_id", "concat('plain ', id) as text"
    )
    trained_model = train_toxicity(
        create_documents_df(spark, toxic_rows),
        create_documents_df(spark, toxic_rows).union(clean_df),
        prior=0.1,
    )
    scored_rows = collect_rows(
        score_toxicity(
            create_documents_df(
                spark, [(0, "plain"), *[(1, text) for text in rare + frequent]]
            ),
            trained_model,
        )
    )
    assert all((row["score"] >= 0.5) == row["doc_id"] for row in scored_rows)
    assert len(trained_model.features) > 20_000


def test_edge_case_scores_depend_only_on_full_text(spark, model):
    texts = [*EDGE_CASE_TEXTS, "filler " * 200_000 + "grulkest", "grulkest"]
    documents_df = with_clashing_columns(
        create_documents_df(spark, [(None, text) for text in texts * 2])
    )
    scores = collect_sorted_tuples(
        score_toxicity(documents_df, model).select("text", "score")
    )
    assert len(scores) == 2 * len(set(scores)) == 2 * len(texts)
    assert all(
        (score > 0.5) == ("grulk" in (text or "")) and 0 <= score <= 1
        for text, score in scores
    )


def test_score_falls_back_to_prior_without_training_signal(spark):
    empty_df = create_documents_df(spark, [])
    single_row_df = create_documents_df(spark, [(1, "text")])
    for toxic_df, unlabelled_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert score_toxicity(
            single_row_df, train_toxicity(toxic_df, unlabelled_df, 0.25)
        ).first().score == pytest.approx(0.25)
