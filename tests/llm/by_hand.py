"""Brute-force reference implementations of the text operators."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations

BASE_RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def ngrams(words: list[str], ngram_size: int) -> list[tuple]:
    return [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]


def nulls_last(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def overlaps(
    texts: list[str | None], benchmark_items: list[tuple], ngram_size: int = 13
) -> list[tuple[int, int, list]]:
    """Return the word count, overlapping word count and matching benchmark item ids for each text."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        if words := plain_words(text):
            for ngram in ngrams(words, min(ngram_size, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    results = []
    for words in map(plain_words, texts):
        matches = [
            (pos, ngram)
            for size in set(map(len, item_ids_by_ngram))
            for pos, ngram in enumerate(ngrams(words, size))
            if ngram in item_ids_by_ngram
        ]
        matched_positions = {
            pos + offset for pos, ngram in matches for offset in range(len(ngram))
        }
        results.append(
            (
                len(words),
                len(matched_positions),
                {
                    matched_id
                    for _, ngram in matches
                    for matched_id in item_ids_by_ngram[ngram]
                },
            )
        )
    return results


def rule_matches(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid_match(pii_type: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        luhn_sum = sum(
            sum(divmod(digit * (1 + pos % 2), 10))
            for pos, digit in enumerate(reversed(digits))
        )
        if pii_type == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if pii_type == "card":
            return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return pii_type == "email" or 9 <= len(digits) <= 15

    candidates = [
        (pii_type, match)
        for pii_type, pattern in BASE_RULES.items()
        for match in re.finditer(pattern, text or "")
    ]
    return [
        (pii_type, *match.span())
        for pii_type, match in candidates
        if is_valid_match(pii_type, match[0])
    ]


def quality_measures(text: str | None) -> dict:
    words = split_words(text)
    ngram_counts = Counter(ngrams(words, 5))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    repeated_positions = {
        pos + offset
        for pos, ngram in enumerate(ngrams(words, 5))
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def remove_repeated_spans(
    rows: list[tuple], ngram_size: int = 13
) -> list[tuple[int | None, int, list[str]]]:
    """Return each row's id, original word count and the words remaining after span deduplication."""
    first_doc_by_ngram = {}
    for doc_id, text in sorted(rows, key=lambda row: nulls_last(row[0])):
        for ngram in ngrams(split_words(text), ngram_size):
            first_doc_by_ngram.setdefault(ngram, nulls_last(doc_id))
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = [
            pos
            for pos, ngram in enumerate(ngrams(words, ngram_size))
            if first_doc_by_ngram[ngram] < nulls_last(doc_id)
        ]
        removed_positions = {
            pos + offset for pos in duplicate_starts for offset in range(ngram_size)
        }
        results.append(
            (
                doc_id,
                len(words),
                [
                    word
                    for pos, word in enumerate(words)
                    if pos not in removed_positions
                ],
            )
        )
    return results


def components(rows: list[tuple]) -> list[dict]:
    shingle_sets = [
        set(ngrams(words, min(5, len(words) or 1)))
        for words in (split_words(lower(text)) for _, text in rows)
    ]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if labels[i] != labels[j] and (
            intersection_size := len(shingle_sets[i] & shingle_sets[j])
        ):
            if 100 * intersection_size >= 75 * (
                len(shingle_sets[i]) + len(shingle_sets[j]) - intersection_size
            ):
                labels = [
                    labels[i] if label == labels[j] else label for label in labels
                ]
    doc_ids_by_label = defaultdict(list)
    for (doc_id, _), label in zip(rows, labels):
        doc_ids_by_label[label].append(doc_id)
    component_ids = [min(doc_ids_by_label[label], key=nulls_last) for label in labels]
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "component_id": component_id,
            "kept": doc_id == component_id,
        }
        for (doc_id, _), shingles, component_id in zip(
            rows, shingle_sets, component_ids
        )
    ]


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for source_char in source:
        previous_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    previous_row[i] + (source_char != target_char),
                    previous_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def repeated_lines(
    rows: list[tuple], max_edits: int, min_length: int
) -> dict[int | None, list[int]]:
    """Return the duplicate line numbers to remove from each document. Ids in ``rows`` must be unique."""

    def is_duplicate(line: str, seen_line: str) -> bool:
        is_comparable = (
            min(len(line), len(seen_line)) >= min_length
            and abs(len(line) - len(seen_line)) <= max_edits
        )
        return line == seen_line or (
            is_comparable and edit_distance(line, seen_line) <= max_edits
        )

    seen_lines = set()
    removed_lines = {doc_id: [] for doc_id, _ in rows}
    for doc_id, text in sorted(rows, key=lambda row: nulls_last(row[0])):
        for line_number, line in enumerate((text or "").split("\n")):
            if split_words(line):
                if any(is_duplicate(line, seen_line) for seen_line in seen_lines):
                    removed_lines[doc_id].append(line_number)
                seen_lines.add(line)
    return removed_lines
