"""SentencePiece BPE tokenization of Arrow arrays, with BPE-dropout.

A text starts as single characters. A priority queue holds every adjacent pair that forms a piece.
The best pair (leftmost on ties) is popped and merged unless a keyed hash selects it for dropout.
The pairs that the merged piece forms with its neighbours are then added to the queue.

No merge spans two characters that are never adjacent in any piece. Texts are split at these
boundaries into short segments with independent queues, which are processed with vectorised NumPy.
"""

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from feedmill.llm import arrays

# The symbol that represents a space in a SentencePiece vocabulary.
SPACE_MARK = "▁"
# Length buckets: segments in the same bucket share a table of queues; longer segments each use their own heap.
TABLE_WIDTHS = (4, 8, 16, 64)
PLACES = TABLE_WIDTHS[-1]
NO_MERGE = 1 << 30
# The code points at which UTF-8 takes one more byte.
UTF8_STEPS = (0x80, 0x800, 0x10000)


def load_piece_model(path: str) -> "PieceModel":
    """Load a ``.model`` file. It must be a BPE model with byte fallback and identity normalization."""
    processor = SentencePieceProcessor(model_file=path)
    ids = range(processor.get_piece_size())
    byte_ids = [id_ for id_ in ids if processor.is_byte(id_)]
    control_ids = [id_ for id_ in ids if processor.is_control(id_)]
    special_ids = {
        *byte_ids,
        *control_ids,
        processor.unk_id(),
        *filter(processor.is_unused, ids),
    }
    pieces = {
        processor.id_to_piece(id_).replace(SPACE_MARK, " "): id_
        for id_ in ids
        if id_ not in special_ids
    }
    scores = np.array([processor.get_score(id_) for id_ in ids])

    probe = "A  ﬁ\t "
    normalized = processor.normalize(probe).replace(SPACE_MARK, " ")
    if len(byte_ids) != 256 or normalized not in (probe, f" {probe}"):
        raise ValueError(
            f"{path} cannot encode without loss: it rewrites text or lacks byte fallback"
        )
    if (scores != scores.round()).any():
        raise ValueError(f"{path} is not a model of the merge type")
    return PieceModel(
        pieces, scores, byte_ids, control_ids, leading_space=normalized != probe
    )


class PieceModel:
    """A BPE tokenizer. ``pieces`` maps piece text to ID, and ``scores`` determines the merge order."""

    def __init__(
        self,
        pieces: dict[str, int],
        scores: np.ndarray,
        byte_ids: list[int],
        control_ids: list[int],
        leading_space: bool,
    ) -> None:
        self.leading_space = leading_space
        self.byte_ids = np.array(byte_ids, np.int32)
        # Two sentinel IDs follow the vocabulary: an out-of-vocabulary character, and one merged into its left neighbour.
        self.unknown = len(scores)
        self.gone = len(scores) + 1
        self.n_ids = len(scores) + 2

        code_point_to_id = {
            ord(piece): id_ for piece, id_ in pieces.items() if len(piece) == 1
        }
        self.character_ids = np.full(max(code_point_to_id) + 2, self.unknown)
        self.character_ids[list(code_point_to_id)] = list(code_point_to_id.values())
        self.lengths = np.ones(self.n_ids, np.int64)
        self.lengths[list(pieces.values())] = [len(piece) for piece in pieces]

        # Also index characters that are adjacent within any piece, as pairs with no merge result.
        merges = {
            piece[i : i + 2]: self.gone
            for piece in pieces
            for i in range(len(piece) - 1)
        }
        merges = {tuple(pair): id_ for pair, id_ in merges.items()}
        merges |= {
            (piece[:i], piece[i:]): id_
            for piece, id_ in pieces.items()
            for i in range(1, len(piece))
        }
        valid_pairs = [
            (left, right)
            for left, right in merges
            if left in pieces and right in pieces
        ]
        self.pairs = pd.Index(
            [pieces[left] * self.n_ids + pieces[right] for left, right in valid_pairs],
            dtype=np.int64,
        )
        self.results = np.array([*(merges[pair] for pair in valid_pairs), self.gone])
        ranks = np.unique(-scores, return_inverse=True)[1] * PLACES
        self.priorities = np.append(ranks, [NO_MERGE, NO_MERGE]).astype(np.int32)[
            self.results
        ]

        id_to_bytes = dict.fromkeys(control_ids, b"") | {
            id_: bytes([byte]) for byte, id_ in enumerate(byte_ids)
        }
        id_to_bytes |= {id_: piece.encode() for piece, id_ in pieces.items()}
        self.spellings = pa.array(
            [id_to_bytes.get(id_, "�".encode()) for id_ in range(self.n_ids)]
        )

    def pair_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's index into ``results`` and ``priorities``, or -1 (the last entry) if unknown."""
        return self.pairs.get_indexer(left * self.n_ids + right)

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.Array:
        """Encode each text as piece IDs, preserving nulls. A text's 64-bit key determines which merges are dropped."""
        # Reserve two positions per text: a separator from the previous text, and its leading space.
        sizes = pc.utf8_length(texts).fill_null(0).to_numpy() + 2
        offsets = arrays.counts_to_offsets(sizes)
        data, _ = arrays.to_byte_buffer(arrays.add_prefix(texts, b"  "))
        code_points = np.frombuffer(
            f"{data.tobytes().decode()} ".encode("utf-32-le"), "<u4"
        )
        ids = self.character_ids.take(code_points, mode="clip")
        ids[offsets] = self.gone
        ids[offsets[:-1][(sizes == 2) | (not self.leading_space)] + 1] = self.gone

        base_keys = arrays.mix64(keys.astype(np.uint64)) - offsets[:-1].astype(
            np.uint64
        )
        position_keys = np.repeat(base_keys, sizes) + np.arange(
            offsets[-1], dtype=np.uint64
        )
        _BpeMerger(self, ids, position_keys, dropout).run()

        positions = np.flatnonzero(ids != self.gone)
        tokens = ids[positions].astype(np.int32)
        unknown_indices = np.flatnonzero(tokens == self.unknown)
        fallback_code_points = code_points[positions[unknown_indices]]
        token_counts = np.ones(len(tokens), np.int64)
        token_counts[unknown_indices] += np.searchsorted(
            UTF8_STEPS, fallback_code_points, "right"
        )
        tokens = np.repeat(tokens, token_counts)
        fallback_bytes = np.frombuffer(
            fallback_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        tokens[tokens == self.unknown] = self.byte_ids[fallback_bytes]
        token_offsets = arrays.counts_to_offsets(token_counts)[
            np.searchsorted(positions, offsets)
        ]
        return pa.ListArray.from_arrays(
            pa.array(token_offsets, pa.int32()), tokens, mask=texts.is_null()
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of IDs to UTF-8 bytes. Control IDs are omitted and unknown IDs become U+FFFD."""
        ids = token_ids.flatten().fill_null(self.unknown).to_numpy()
        token_bytes = self.spellings.take(
            np.where((ids < 0) | (ids > self.unknown), self.unknown, ids)
        )
        offsets = pa.array(
            arrays.counts_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy()),
            pa.int32(),
        )
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes, mask=token_ids.is_null()),
            b"",
        )
        if not self.leading_space:
            return texts
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
        )


class _BpeMerger:
    """Applies BPE merges to ``ids`` in place. Each piece is stored at the position of its first character."""

    def __init__(
        self, model: PieceModel, ids: np.ndarray, keys: np.ndarray, dropout: float
    ) -> None:
        self.model, self.ids, self.keys = model, ids, keys
        self.skip_below = round(dropout * 2**32)
        self.previous = np.arange(-1, len(ids) - 1)
        self.pairs = model.pair_of(ids[:-1], ids[1:])

    def run(self) -> None:
        ends = np.flatnonzero(self.pairs < 0) + 1
        lengths = np.diff(ends, prepend=0)
        starts = ends - lengths
        for prev_width, width in zip((1, *TABLE_WIDTHS), TABLE_WIDTHS):
            if len(
                segments := np.flatnonzero((lengths > prev_width) & (lengths <= width))
            ):
                self._run_in_step(starts[segments], lengths[segments])
        for start, end in zip(
            starts[lengths > PLACES].tolist(), ends[lengths > PLACES].tolist()
        ):
            self._run_alone(start, end)

    def _taken(
        self, keys: np.ndarray | int, pairs: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether each merge survives dropout, based on a hash of the pair and its position key."""
        hashes = (keys ^ pairs << 32) * 0xBF58476D1CE4E5B9 & 0xFFFFFFFFFFFFFFFF
        hashes = (hashes ^ hashes >> 29) * 0x94D049BB133111EB & 0xFFFFFFFFFFFFFFFF
        return hashes >> 32 >= self.skip_below

    def _run_in_step(self, starts: np.ndarray, lengths: np.ndarray) -> None:
        """Merge a batch of segments. Each queue is a table column whose cells hold a pair's priority plus its row."""
        model, n_segments = self.model, len(starts)
        rows = np.arange(lengths.max(), dtype=np.int32)[:, None]
        priorities = model.priorities[self.pairs.take(starts + rows, mode="clip")]
        queues = np.where(rows < lengths, priorities + rows, NO_MERGE)
        cells = queues.reshape(-1)

        def enqueue(
            segments: np.ndarray, row: np.ndarray, left: np.ndarray, pairs: np.ndarray
        ) -> None:
            self.pairs[left] = pairs
            cells[row * n_segments + segments] = model.priorities[pairs] + row

        while len(segments := np.flatnonzero((best := queues.min(axis=0)) < NO_MERGE)):
            row = (best[segments] & PLACES - 1).astype(np.int64)
            left = starts[segments] + row
            pairs = self.pairs[left]
            cells[row * n_segments + segments] = NO_MERGE
            accepted = np.flatnonzero(
                self._taken(self.keys[left], pairs.view(np.uint64))
            )
            segments, row, left, merged_ids = (
                segments[accepted],
                row[accepted],
                left[accepted],
                model.results[pairs[accepted]],
            )

            left_lengths = model.lengths[self.ids[left]]
            self.ids[left], self.ids[left + left_lengths] = merged_ids, model.gone
            cells[(row + left_lengths) * n_segments + segments] = NO_MERGE
            next_pos = left + model.lengths[merged_ids]
            self.previous[next_pos] = left
            enqueue(segments, row, left, model.pair_of(merged_ids, self.ids[next_pos]))

            non_initial = np.flatnonzero(row > 0)
            segments, prev_pos = segments[non_initial], self.previous[left[non_initial]]
            enqueue(
                segments,
                prev_pos - starts[segments],
                prev_pos,
                model.pair_of(self.ids[prev_pos], merged_ids[non_initial]),
            )

    def _run_alone(self, start: int, end: int) -> None:
        model = self.model
        ids = self.ids
        pairs = self.pairs
        heap = list(
            zip(
                model.priorities[pairs[start:end]].tolist(),
                range(start, end),
                pairs[start:end].tolist(),
            )
        )
        heapq.heapify(heap)

        def enqueue(left: int, right: int) -> None:
            pair_key = ids.item(left) * model.n_ids + ids.item(right)
            pairs[left] = pair = (
                model.pairs.get_loc(pair_key) if pair_key in model.pairs else -1
            )
            heapq.heappush(heap, (model.priorities.item(pair), left, pair))

        while heap[0][0] < NO_MERGE:
            _, left, pair = heapq.heappop(heap)
            if pairs.item(left) != pair or not self._taken(self.keys.item(left), pair):
                continue
            right = left + model.lengths.item(ids.item(left))
            ids[left], ids[right], pairs[right] = (
                model.results.item(pair),
                model.gone,
                -1,
            )
            next_pos = left + model.lengths.item(ids.item(left))
            self.previous[next_pos] = left
            enqueue(left, next_pos)
            if left > start:
                enqueue(self.previous.item(left), left)
