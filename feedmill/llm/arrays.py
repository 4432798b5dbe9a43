"""Vectorized NumPy helpers for processing text within a task: byte buffers, tokenization and hashing."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Process texts in chunks of about this many bytes so that the arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 20
SPACE = ord(" ")

# Byte translation tables that map every word delimiter to a space.
CASE_SENSITIVE_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWERCASE_TABLE = CASE_SENSITIVE_TABLE.lower()
ALPHANUMERIC_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()

# Masks for the first 0 to 8 bytes of a little-endian integer.
PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words. Text ``i`` spans word indices ``bounds[i]`` to ``bounds[i + 1]``.

    ``data`` stores each normalized text, prefixed with one space, starting at ``offsets[i]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return counts_to_group_ids(self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))

    def spellings(self) -> pa.Array:
        return to_binary_array(
            self.data[self.data != SPACE], counts_to_offsets(self.lengths)
        )

    def eight_bytes(self, positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read ``lengths`` bytes, capped at eight, from each of ``positions`` as a little-endian uint64."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[positions] & PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        hashes = mix64(
            self.eight_bytes(self.starts, self.lengths)
        ) + self.lengths.astype(np.uint64)
        if len(long_words := np.flatnonzero(self.lengths > 8)):
            n_blocks = (self.lengths[long_words] - 1) // 8
            word_idx = np.repeat(long_words, n_blocks)
            offsets = 8 * concat_ranges(np.ones_like(n_blocks), n_blocks)
            tail_blocks = self.eight_bytes(
                self.starts[word_idx] + offsets, self.lengths[word_idx] - offsets
            )
            hashes[long_words] += np.add.reduceat(
                mix64(mix64(tail_blocks) + offsets.astype(np.uint64)),
                counts_to_offsets(n_blocks)[:-1],
            )
        return hashes


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    """Tokenize ``texts`` into words, treating nulls as empty."""
    data, offsets = to_byte_buffer(add_prefix(texts, b" "))
    data = np.frombuffer(
        data.tobytes().translate(translation_table) + b" " * 8, np.uint8
    )
    in_word = data != SPACE
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = edges[::2] + 1
    return TokenizedTexts(
        data,
        offsets,
        starts,
        edges[1::2] - edges[::2],
        np.searchsorted(starts, offsets),
    )


def window_hashes(hashes: np.ndarray, window_size: int, seed: int = 0) -> np.ndarray:
    """Hash the n-gram of ``window_size`` words starting at each word. Windows can cross text boundaries."""
    ngram_hashes = np.zeros_like(hashes)
    for offset, multiplier in enumerate(
        odd_multipliers(window_size, seed)[: len(hashes)]
    ):
        ngram_hashes[: len(hashes) - offset] += hashes[offset:] * multiplier
    return mix64(ngram_hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate pseudorandom odd 64-bit multipliers that are deterministic across machines."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) + (seed << 32)) | 1


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Expand consecutive group sizes into the group index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row of ``columns`` and each row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct ``values`` in ascending order. Sorting integers is faster than NumPy's hashing."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def add_prefix(texts: pa.Array, prefix: bytes) -> pa.Array:
    """Prepend ``prefix`` to the bytes of each text, treating nulls as empty."""
    empty = pa.scalar(b"", pa.large_binary())
    prefix = pa.scalar(prefix, pa.large_binary())
    return pc.binary_join_element_wise(
        empty, texts.cast(pa.large_binary()).fill_null(empty), prefix
    )


def to_byte_buffer(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return string or binary ``values`` as a contiguous byte buffer and the offsets that delimit each value."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of ``values`` between consecutive ``offsets``."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, data]
    ).cast(pa.binary())


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def group_into_lists(
    values: np.ndarray | pa.Array, group_ids: np.ndarray, n_groups: int
) -> pa.Array:
    """Collect ``values`` into one list per group. The input must be sorted by ``group_ids``."""
    return to_list_array(values, np.searchsorted(group_ids, np.arange(n_groups + 1)))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return slices that divide ``texts`` into chunks of about ``chunk_bytes`` bytes without splitting a text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    split_points = np.flatnonzero(
        run_start_mask(counts_to_offsets(lengths)[:-1] // chunk_bytes)
    )[1:].tolist()
    return map(slice, [0, *split_points], [*split_points, len(texts)])


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on chunks of a text column and the same rows of any other columns."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = iter_chunk_slices(columns[0], chunk_bytes)
        return pa.concat_arrays(
            [func(*[column[chunk] for column in columns]) for chunk in chunks]
        )

    return F.arrow_udf(apply_in_chunks, return_type)
