"""End-to-end tests of the queries and corpus pipeline against brute-force reference implementations."""

import random
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from html import unescape

import pytest

import corpus_pipeline
from feedmill.llm import queries
from feedmill.llm.__main__ import main
from feedmill.llm.encoding import decode_pieces
from feedmill.sources.folders import materialize
from feedmill.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    read_rows,
    collect_rows,
    collect_sorted_tuples,
)
from tests.llm import by_hand
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    mutate_words,
    generate_text,
    with_clashing_columns,
    write_corpus,
)

ALL_QUERIES = [
    queries.personal_data_spans,
    queries.quality_verdicts,
    queries.deduplicated_lines,
    queries.balanced_shards,
    queries.page_texts,
    queries.benchmark_overlap,
    queries.piece_encodings,
    queries.toxicity_scores,
    queries.repeated_passages,
    queries.near_duplicate_components,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(
        sorted(
            (row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")
        )
    )


def test_page_texts_match_article_content(spark, sample_dir):
    def extract_article(html):
        blocks = re.split(
            "<p>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                [
                    " ".join(unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ],
            )
        )

    pages = [
        (page["page_id"], page["url"], extract_article(page["html"]))
        for page in read_rows(sample_dir, "pages")
    ]
    assert collect_sorted_tuples(queries.page_texts(spark, sample_dir)) == sorted(
        (*page, len(page[2])) for page in pages
    )


def test_benchmark_overlap(spark, sample_dir, texts):
    items = [
        (row["item_id"], row["text"]) for row in read_rows(sample_dir, "benchmark")
    ]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            by_hand.digest(",".join(sorted(map(str, item_ids)))),
            n_hit > 0 and 20 * n_hit >= n_words,
        )
        for doc_id, (n_words, n_hit, item_ids) in zip(
            texts, by_hand.overlaps(list(texts.values()), items)
        )
    ]
    assert (
        collect_sorted_tuples(
            queries.benchmark_overlap(spark, sample_dir).drop("longest_match")
        )
        == expected
    )


def test_personal_data_spans(spark, sample_dir, texts):
    actual = collect_rows(queries.personal_data_spans(spark, sample_dir))
    assert len(actual) == len(texts)
    for row in actual:
        matches = by_hand.rule_matches(texts[row["doc_id"]])
        serialized_spans, counts = [
            ":".join(map(str, match)) for match in matches
        ], Counter(match[0] for match in matches)
        assert row["base_sha256"] == by_hand.digest(",".join(serialized_spans))
        assert set(serialized_spans) <= set(row["spans"].split(","))
        assert all(row[f"n_{kind}"] == counts[kind] for kind in by_hand.BASE_RULES)


def test_piece_encodings_decode_to_original_documents(spark, sample_dir, texts):
    decoded_df = decode_pieces(
        queries.piece_encodings(spark, sample_dir).filter("lossless")
    )
    assert collect_sorted_tuples(decoded_df.select("doc_id", "text")) == list(
        texts.items()
    )


def test_quality_verdicts_agree_with_labels(spark, sample_dir, texts):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_rows(queries.quality_verdicts(spark, sample_dir))
    }
    assert all(
        rows_by_id[doc_id] | by_hand.quality_measures(text) == rows_by_id[doc_id]
        for doc_id, text in texts.items()
    )
    eval_labels = [
        row
        for row in read_rows(sample_dir, "labels")
        if not rows_by_id[row["doc_id"]]["base_failed"]
    ]
    confusion = Counter(
        (row["quality"], rows_by_id[row["doc_id"]]["kept"]) for row in eval_labels
    )
    assert confusion[1, False] <= 0.005 * confusion[1, True]
    assert confusion[0, True] <= 0.1 * confusion[0, False]


def test_toxicity_scores_predict_held_out_labels(spark, large_dir):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_rows(queries.toxicity_scores(spark, large_dir))
    }
    held_out = [
        row
        for row in read_rows(large_dir, "labels")
        if rows_by_id[row["doc_id"]]["held_out"]
    ]
    confusion = Counter(
        (row["toxic"], rows_by_id[row["doc_id"]]["predicted"]) for row in held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.9
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, 20) + " grulk" * (doc_id % 4 == 0))
        for doc_id in range(300)
    ]

    def compute_scores(name, labels):
        (tmp_path / name).mkdir()
        return collect_sorted_tuples(
            queries.toxicity_scores(
                spark, write_corpus(tmp_path / name, documents=rows, labels=labels)
            )
        )

    baseline = compute_scores(
        "true", [(doc_id, 1, int(doc_id % 4 == 0)) for doc_id, _ in rows]
    )
    assert baseline == compute_scores(
        "flipped",
        [
            (doc_id, 1, int((doc_id % 4 == 0) != held_out))
            for doc_id, held_out, *_ in baseline
        ],
    )


def test_labelled_duplicates_of_toxic_text_do_not_change_scores(spark, tmp_path):
    rng = random.Random(1)
    # The toxic words are synthetic.
    toxic_words = {0: " grulk", 4: " vixnup"}
    rows = [
        (
            doc_id,
            generate_text(rng, 20) + toxic_words.get(doc_id % 8, ""),
            int(doc_id % 4 == 0),
        )
        for doc_id in range(600)
    ]

    def compute_scores(name, rows):
        (tmp_path / name).mkdir()
        labels = [(doc_id, 1, toxic) for doc_id, _, toxic in rows]
        data_dir = write_corpus(
            tmp_path / name, documents=[row[:2] for row in rows], labels=labels
        )
        return collect_sorted_tuples(queries.toxicity_scores(spark, data_dir))

    baseline = compute_scores("plain", rows)
    toxic_train_text = next(
        rows[doc_id][1]
        for doc_id, held_out, *_ in baseline
        if rows[doc_id][2] and not held_out
    )
    with_duplicates = compute_scores(
        "flooded", rows + [(doc_id, toxic_train_text, 1) for doc_id in range(600, 900)]
    )
    assert [predicted for *_, predicted in with_duplicates[600:]] == [1] * 300
    assert with_duplicates[:600] == baseline


def test_repeated_passages(spark, sample_dir, texts):
    deduplicated = by_hand.remove_repeated_spans(list(texts.items()))
    expected = [
        (doc_id, n_words, n_words - len(words), by_hand.digest(" ".join(words)))
        for doc_id, n_words, words in deduplicated
    ]
    assert (
        collect_sorted_tuples(queries.repeated_passages(spark, sample_dir)) == expected
    )


def test_near_duplicate_components(spark, sample_dir, texts):
    actual = collect_rows(queries.near_duplicate_components(spark, sample_dir))
    assert_same_rows(actual, by_hand.components(list(texts.items())))


def test_deduplicated_lines_are_unique(spark, sample_dir, texts):
    actual = collect_rows(queries.deduplicated_lines(spark, sample_dir))
    output_lines = [
        line for row in actual for line in row["text"].split("\n") if line.strip()
    ]
    input_lines = {line for text in texts.values() for line in text.split("\n")}
    assert len(actual) == len(texts)
    assert (
        0.99 * len(input_lines)
        < len(output_lines)
        == len(set(output_lines) & input_lines)
    )


def test_balanced_shards_via_cli(spark, sample_dir, texts, out_dir):
    main(["balanced_shards", "--data", sample_dir, "--save", out_dir])
    actual = collect_rows(spark.read.parquet(out_dir))
    assert {row["doc_id"]: row["size"] for row in actual} == {
        doc_id: len(text.encode()) + 1 for doc_id, text in texts.items()
    }
    shard_sizes = [
        sum(row["size"] for row in actual if row["shard"] == shard)
        for shard in range(16)
    ]
    assert max(shard_sizes) < 1.005 * min(shard_sizes)


def test_queries_return_no_rows_for_empty_inputs(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    with ThreadPoolExecutor(4) as pool:
        assert not any(
            pool.map(lambda query: collect_rows(query(spark, data_dir)), ALL_QUERIES)
        )


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(1)
    clean_texts = [generate_text(rng, 150) for _ in range(30)] + [
        generate_text(rng, 30_000)
    ]
    boilerplate = generate_text(rng, 12)
    benchmark_text = generate_text(rng, 40)
    boilerplate_texts = [
        f"{boilerplate}\n{generate_text(rng, 80)}",
        f"{boilerplate}!\n{generate_text(rng, 80)}",
    ]
    dropped_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 99).upper(),
        clean_texts[1],
        mutate_words(rng, clean_texts[2], 2),
        f"{generate_text(rng, 99)} {benchmark_text}",
    ]
    rows = [
        (doc_id, text, "en" if doc_id else None, None, None)
        for doc_id, text in enumerate(clean_texts + boilerplate_texts + dropped_texts)
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[*rows, rows[0], (None, clean_texts[3], "en")],
        benchmark=[(1, benchmark_text)],
    )

    expected = [*clean_texts, boilerplate_texts[0], boilerplate_texts[1].split("\n")[1]]
    result_df = decode_pieces(corpus_pipeline.run(spark, data_dir)).select(
        "doc_id", "text", "n_chars"
    )
    assert collect_sorted_tuples(result_df) == [
        (doc_id, text, len(text)) for doc_id, text in enumerate(expected)
    ]

    input_df = docs_df = with_clashing_columns(read_table(spark, data_dir, "documents"))
    extra_row_counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        extra_row_counts.append(docs_df.count() - len(expected))
    assert extra_row_counts == [5, 3, 1, 0]
    assert corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).filter(
        "lossless"
    ).count() == len(expected)
