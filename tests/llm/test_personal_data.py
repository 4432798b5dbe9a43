"""Tests that PII rules match the reference regexes and learned context patterns find what the rules miss.

All addresses and numbers in this module are synthetic.
"""

import random

import pytest

from feedmill.llm import personal_data
from feedmill.llm.personal_data import discover_identifiers, find_personal_data
from tests.helpers import create_df, collect_rows
from tests.llm import by_hand
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, with_clashing_columns

PHONES = [f"+1 (202) 555-01{i:02d}" for i in range(6)]
PHONE_TEXTS = [f"Please call me on {phone}" for phone in PHONES]


def discover_pii(spark, texts, **options):
    identifiers = collect_rows(
        discover_identifiers(
            create_documents_df(spark, list(enumerate(texts))), **options
        )
    )
    return {row["value"]: row["kind"] for row in identifiers if not row["by_rule"]}


def test_rule_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        "a@b.co",
        "@x.y",
        "10.0.0.255",
        "1.2.3.256",
        "0001.2.3.4",
        "4111 1111-1111 1111",
        "4111111111111112",
    ]
    fragments += [
        PHONES[0],
        "+1 23",
        "😀é",
        " ",
        " ",
        ".",
        "-",
        "_",
        "+",
        "7",
        "x",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(400)]
    texts += [*EDGE_CASE_TEXTS, texts[0], "1 " * 50_000, "é a@b.c 1.1.1.1 " * 3000]
    actual = collect_rows(
        find_personal_data(
            with_clashing_columns(
                create_documents_df(spark, [(None, text) for text in texts])
            )
        )
    )
    assert len(actual) == len(texts)
    for row in actual:
        rule_spans = [
            (span["kind"], span["start"], span["end"])
            for span in row["spans"]
            if span["by_rule"]
        ]
        assert rule_spans == by_hand.rule_matches(row["text"])
        assert row["digest"] == "mine"


def test_scans_long_tokens_in_linear_time(spark):
    [row] = collect_rows(
        find_personal_data(
            create_documents_df(spark, [(1, "a" * 500_000 + " b@c.d " + "9" * 500_000)])
        )
    )
    assert [(span["kind"], span["start"]) for span in row["spans"]] == [
        ("email", 500_001)
    ]


def test_discovered_identifier_is_tagged_in_any_context(spark):
    texts = [
        *PHONE_TEXTS,
        "é Call me on 555-0199, or a@b.co",
        "It was 555-0199.",
        "It was 555-0777.",
    ]
    spans_by_text = {
        row["text"]: row["spans"]
        for row in collect_rows(
            find_personal_data(create_documents_df(spark, list(enumerate(texts))))
        )
    }
    spans = [
        [
            (s["kind"], text[s["start"] : s["end"]], s["by_rule"])
            for s in spans_by_text[text]
        ]
        for text in texts[-3:]
    ]
    assert spans == [
        [("email", "a@b.co", True), ("phone", "555-0199", False)],
        [("phone", "555-0199", False)],
        [],
    ]


def test_each_round_extends_discovery_by_one_hop(spark):
    local_phones = [f"555-02{i:02d}" for i in range(5)]
    texts = [
        *PHONE_TEXTS,
        *[f"call me on {phone}" for phone in local_phones],
        *[f"{phone} is my desk" for phone in local_phones],
    ]
    texts.append("555-0999 is my desk")
    assert set(discover_pii(spark, texts, rounds=1)) == set(local_phones)
    assert discover_pii(spark, texts, rounds=2) == dict.fromkeys(
        [*local_phones, "555-0999"], "phone"
    )


def test_discovery_runs_until_convergence(spark):
    groups = [PHONES, *[[f"555-0{step}{i:02d}" for i in range(6)] for step in range(5)]]
    context_words = ["call", "ring", "dial", "fax", "page"]
    texts = [
        f"{word} {phone}"
        for word, known, new in zip(context_words, groups, groups[1:])
        for phone in known + new
    ]
    assert discover_pii(spark, texts) == {
        phone: "phone" for group in groups[1:] for phone in group
    }


def test_discovery_raises_if_not_converged(spark, monkeypatch):
    monkeypatch.setattr(personal_data, "MAX_PASSES", 2)
    with pytest.raises(RuntimeError, match="not settled"):
        discover_pii(spark, [*PHONE_TEXTS, "call me on 555-0199"])


def test_discovery_ignores_generic_contexts_and_duplicate_seeds(spark):
    generic_texts = (
        [f"the {phone}" for phone in PHONES]
        + ["the cat and the dog"] * 5
        + ["the 2024-01-01"]
    )
    duplicate_seed_texts = [f"ring {PHONES[0]}"] * 50 + ["ring 1234567"]
    assert discover_pii(spark, generic_texts + duplicate_seed_texts) == {}


def test_seed_values_bootstrap_new_identifier_kind(spark):
    badges = [f"EMP-00{i}" for i in range(10, 16)]
    seeds_df = create_df(
        spark,
        "kind string, value string",
        [*[("badge", badge) for badge in badges[:4]], (None, None)],
    )
    actual = discover_pii(
        spark, [f"Staff number: {badge}." for badge in badges], seeds=seeds_df
    )
    assert actual == dict.fromkeys(badges, "badge")


def test_handles_empty_input(spark):
    assert find_personal_data(create_documents_df(spark, [])).count() == 0
