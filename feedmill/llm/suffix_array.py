"""A suffix array over word ids, with vectorized phrase search."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from feedmill.llm.arrays import run_start_mask

# End-of-text sentinel in both the index and the queries. It never matches any token, including itself.
STOP_TOKEN = 0


class PhraseMatches(NamedTuple):
    """The ``phrases`` whose first ``length`` words match, each with its suffix range ``order[low:high]``."""

    length: int
    phrases: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """A suffix array of ``words``, which must end in ``STOP_TOKEN``. ``order`` holds the sorted suffixes' offsets."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.order = _sort_suffixes(words)

    def search(self, queries: np.ndarray, all_up_to: int) -> Iterator[PhraseMatches]:
        """Match every suffix of ``queries``, extending by one word at a time until no matches remain.

        A phrase is identified by its start offset in ``queries``. Each word narrows its range by binary search.
        Yields every match of up to ``all_up_to`` words, and every longer match not contained in another.
        Most other matches are skipped, so the cost of a copied text is linear in its length, not quadratic.
        """
        phrases = np.flatnonzero(queries != STOP_TOKEN)
        first_words = self.words[self.order]
        low, high = (
            np.searchsorted(first_words, queries[phrases], side)
            for side in ("left", "right")
        )
        length = 1
        while (has_match := low < high).any():
            yield PhraseMatches(
                length, phrases[has_match], low[has_match], high[has_match]
            )
            can_extend = has_match & (queries[phrases + length] != STOP_TOKEN)
            phrases, low, high = phrases[can_extend], low[can_extend], high[can_extend]
            next_words = queries[phrases + length]
            n_matches = high - low
            low = self._first_at_least(low, high, length, next_words)
            high = self._first_at_least(low, high, length, next_words + 1)
            if length >= all_up_to:
                # Prune phrases that match equally often with the preceding word: they occur only inside that longer phrase.
                contained = (
                    np.flatnonzero(
                        (np.diff(phrases) == 1) & (n_matches[1:] == (high - low)[:-1])
                    )
                    + 1
                )
                high[contained] = low[contained]
            length += 1

    def _first_at_least(
        self, low: np.ndarray, high: np.ndarray, offset: int, targets: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for its lower bound: the first suffix whose word at ``offset`` is at least the target."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            is_below = self.words[self.order[middle] + offset] < targets[active]
            low[active] = np.where(is_below, middle + 1, low[active])
            high[active] = np.where(is_below, high[active], middle)
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(words: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling. Each pass sorts only the suffixes that are still tied."""
    size = len(words)
    order = np.arange(size)
    rank = np.zeros(size, np.int64)
    tied = np.arange(size)
    keys = np.where(words == STOP_TOKEN, order, size + words.astype(np.int64))
    prefix_length = 1
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = suffixes = order[tied][key_order]
        is_run_start = run_start_mask(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        still_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order
