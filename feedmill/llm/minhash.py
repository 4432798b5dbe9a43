"""Shingling, b-bit MinHash signatures (Li and König, 2010) and pairwise comparison within a bounded-size tile."""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from feedmill.llm import arrays

SKETCH_SCHEMA = (
    "n_shingles long, high long, low long, bands array<long>, signature binary"
)


@dataclass(frozen=True)
class MinHash:
    """Jaccard similarity threshold and MinHash LSH parameters for near-duplicate detection.

    With the defaults, the probability that a pair shares no band is one in a million at 75% similarity
    and one in 600 million at 80%. The signature prefilter rejects such a pair only if it underestimates
    the similarity by ``margin`` standard deviations, which is similarly rare.
    """

    shingle_words: int = 5
    min_percent: int = 75
    n_hashes: int = 256
    band_size: int = 5
    bits: int = 2
    margin: float = 5.0

    def __post_init__(self) -> None:
        if self.n_hashes % 64 or not 1 <= self.band_size <= self.n_hashes:
            raise ValueError(
                "n_hashes must be a multiple of 64 and fill at least one band"
            )
        if (
            self.shingle_words < 1
            or not 1 <= self.min_percent <= 100
            or not 1 <= self.bits <= 32
        ):
            raise ValueError("shingle_words, min_percent or bits is out of range")

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of each text's distinct 64-bit shingle hashes, and the per-text offsets into it."""
        words = arrays.split_words(texts, arrays.LOWERCASE_TABLE)
        # Zero-pad each text so that the first window of a short text hashes only its own words.
        padded = np.insert(
            words.hashes(), np.repeat(words.bounds[1:], self.shingle_words), 0
        )
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        starts = arrays.counts_to_offsets(words.counts + self.shingle_words)[:-1]
        shingles = arrays.window_hashes(padded, self.shingle_words)[
            arrays.concat_ranges(starts, counts)
        ]
        offsets = arrays.counts_to_offsets(counts)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        is_first_occurrence = arrays.run_start_mask(
            shingles, arrays.counts_to_group_ids(counts)
        )
        return (
            shingles[is_first_occurrence],
            arrays.counts_to_offsets(is_first_occurrence)[offsets],
        )

    def shingle_lists(self, texts: pa.Array) -> pa.Array:
        shingles, offsets = self.shingle_sets(texts)
        return arrays.to_list_array(shingles.view(np.int64), offsets)

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return a ``SKETCH_SCHEMA`` struct per text. ``high`` and ``low`` form a 128-bit digest of its shingle set."""
        shingles, offsets = self.shingle_sets(texts)
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        digests = np.zeros((2, len(texts)), np.uint64)
        digests[:, non_empty] = np.add.reduceat(shingles, starts), np.add.reduceat(
            arrays.mix64(shingles), starts
        )

        min_hashes = np.zeros((self.n_hashes, len(texts)), np.uint64)
        shingles_u32 = shingles.astype(np.uint32)
        permuted = np.empty_like(shingles_u32)
        for row, multiplier in enumerate(
            arrays.odd_multipliers(self.n_hashes, seed=2).astype(np.uint32)
        ):
            min_hashes[row, non_empty] = np.minimum.reduceat(
                np.multiply(shingles_u32, multiplier, out=permuted), starts
            )
        min_hashes = arrays.mix64(
            min_hashes.T + arrays.odd_multipliers(self.n_hashes, seed=3)
        )

        n_bands = self.n_hashes // self.band_size
        row_offsets = np.arange(len(texts) + 1)
        bands = (
            min_hashes[:, : n_bands * self.band_size]
            .reshape(-1, self.band_size)
            .sum(axis=1)
        )
        bit_planes = np.stack(
            [
                np.packbits((min_hashes >> bit & 1).astype(bool), axis=1)
                for bit in range(self.bits)
            ],
            axis=1,
        )
        return arrays.to_struct_array(
            n_shingles=np.diff(offsets),
            high=digests[0].view(np.int64),
            low=digests[1].view(np.int64),
            bands=arrays.to_list_array(bands.view(np.int64), row_offsets * n_bands),
            signature=arrays.to_binary_array(
                bit_planes.reshape(-1), row_offsets * (self.bits * self.n_hashes // 8)
            ),
        )

    def estimate(self, signatures: np.ndarray) -> np.ndarray:
        """Estimate pairwise Jaccard similarity from packed ``signatures``, correcting for random b-bit collisions."""
        bit_planes = signatures.view(np.uint64).reshape(
            -1, self.bits, self.n_hashes // 64
        )
        mismatches = np.zeros((len(bit_planes), len(bit_planes)), np.int32)
        for word in bit_planes.transpose(2, 1, 0):
            mismatches += np.bitwise_count(
                np.bitwise_or.reduce([plane[:, None] ^ plane for plane in word])
            )
        collision_prob = 0.5**self.bits
        return (1 - mismatches.astype(np.float32) / self.n_hashes - collision_prob) / (
            1 - collision_prob
        )

    def promising_pairs(
        self, signatures: np.ndarray, sizes: np.ndarray, components: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs in a tile that are in different components and may meet the similarity threshold."""
        threshold = self.min_percent / 100
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * threshold
        std_dev = math.sqrt(match_prob * (1 - match_prob) / self.n_hashes) / (
            1 - collision_prob
        )
        size_mask = 100 * sizes[:, None] >= self.min_percent * sizes
        similarity_mask = self.estimate(signatures) >= threshold - self.margin * std_dev
        return (
            similarity_mask
            & size_mask
            & size_mask.T
            & (components[:, None] != components)
        )

    def connect(
        self, candidate_mask: np.ndarray, texts: pa.Array, components: np.ndarray
    ) -> np.ndarray:
        """Merge the ``components`` of candidate pairs verified by exact Jaccard similarity, skipping connected pairs."""
        shingles, offsets = self.shingle_sets(texts)
        shingles, distinct_shingles = pd.factorize(shingles)
        sizes = np.diff(offsets)
        membership = np.zeros(len(distinct_shingles), np.int32)
        components = components.copy()
        for i in range(len(texts) - 1):
            candidates = i + np.flatnonzero(
                candidate_mask[i, i:] & (components[i:] != components[i])
            )
            if not len(candidates):
                continue
            current_shingles = shingles[offsets[i] : offsets[i + 1]]
            membership[current_shingles] = 1
            is_shared = membership[
                shingles[arrays.concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            n_shared = np.add.reduceat(
                is_shared,
                arrays.counts_to_offsets(sizes[candidates])[:-1],
                dtype=np.int64,
            )
            membership[current_shingles] = 0
            matches = candidates[
                100 * n_shared
                >= self.min_percent * (sizes[i] + sizes[candidates] - n_shared)
            ]
            if len(matches):
                components_to_merge = components[np.append(matches, i)]
                components[np.isin(components, components_to_merge)] = (
                    components_to_merge.min()
                )
        return components
