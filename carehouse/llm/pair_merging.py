"""The BPE merge step: merge a piece's lowest-ranked, leftmost token pair until no pair is in the vocabulary."""

import heapq
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa

from carehouse.llm.common.arrays import KeyHashTable, sizes_to_offsets
from carehouse.llm.common.batches import flatten_bytes

_NO_TOKEN = np.iinfo(np.int32).max
_MAX_SHORT_PIECE_LENGTH = 32


class PairMerger:
    """Merges by `ranks`, which has a token for every single byte."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = dict(ranks)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        pairs = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = KeyHashTable(np.array(list(pairs), np.int64))
        self._pair_ranks = np.array([*pairs.values(), _NO_TOKEN], np.int32)

    def merge(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-piece offsets for non-empty pieces. A piece in the vocabulary is a single token."""
        data, starts = flatten_bytes(pieces)
        piece_bytes = pieces.to_numpy(zero_copy_only=False)
        vocab_ids = np.array(
            [self._ranks.get(piece, -1) for piece in piece_bytes], np.int32
        )
        lengths = np.where(vocab_ids < 0, np.diff(starts), 0)

        # Each group is a (piece indices, token id matrix) pair.
        groups = [
            (np.flatnonzero(vocab_ids >= 0), vocab_ids[vocab_ids >= 0, None]),
            *self._merge_short(data, starts, lengths),
        ]
        for index in np.flatnonzero(lengths > _MAX_SHORT_PIECE_LENGTH):
            groups.append(([index], np.array([self._merge_long(piece_bytes[index])])))
        sizes = np.zeros(len(pieces), np.int64)
        for indices, matrix in groups:
            sizes[indices] = matrix.shape[1]
        ids = np.empty(sizes.sum(), np.int32)
        offsets = sizes_to_offsets(sizes)
        for indices, matrix in groups:
            ids[offsets[indices, None] + np.arange(matrix.shape[1])] = matrix
        return ids, offsets

    def _merge_short(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple]:
        """Merge pieces in equal-width batches, widest first. Merged pieces lose one token and join the next batch."""
        max_width = lengths[lengths <= _MAX_SHORT_PIECE_LENGTH].max(initial=1)
        indices, ids = np.empty(0, np.int64), np.empty((0, max_width), np.int32)
        ranks = ids[:, 1:]
        for width in range(max_width, 1, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_ids = self._byte_ids.take(
                data[starts[new_indices, None] + np.arange(width)]
            )
            indices, ids = np.append(indices, new_indices), np.vstack([ids, new_ids])
            ranks = np.vstack([ranks, self._rank_of(new_ids[:, :-1], new_ids[:, 1:])])

            positions = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(positions)), positions]
            can_merge = min_ranks != _NO_TOKEN
            yield indices[~can_merge], ids[~can_merge]
            indices, ids, ranks, positions, min_ranks = (
                array[can_merge]
                for array in (indices, ids, ranks, positions, min_ranks)
            )

            is_before = np.arange(width - 1) < positions[:, None]
            ids = np.where(is_before, ids[:, :-1], ids[:, 1:])
            ids[np.arange(len(positions)), positions] = min_ranks
            ranks = np.where(is_before[:, :-1], ranks[:, :-1], ranks[:, 1:])
            for pair_starts in (positions - 1, positions):
                rows = np.flatnonzero((pair_starts >= 0) & (pair_starts < width - 2))
                ranks[rows, pair_starts[rows]] = self._rank_of(
                    ids[rows, pair_starts[rows]], ids[rows, pair_starts[rows] + 1]
                )
        yield indices, ids

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge a single piece, using a heap to keep the runtime near linear even for very long pieces."""
        size, get_rank = len(piece), self._ranks.get
        # Per position: the end offset of the token starting there (0 once merged), and the previous token's start.
        ends = [*range(1, size + 1), 0]
        prev_starts = list(range(-1, size))
        heap = [
            (rank, pos, pos + 2)
            for pos in range(size - 1)
            if (rank := get_rank(piece[pos : pos + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, stop = heapq.heappop(heap)
            middle = ends[start]
            if not middle or ends[middle] != stop:
                continue
            ends[start], ends[middle], prev_starts[stop] = stop, 0, start
            if (
                start
                and (rank := get_rank(piece[prev_starts[start] : stop])) is not None
            ):
                heapq.heappush(heap, (rank, prev_starts[start], stop))
            if (
                stop < size
                and (rank := get_rank(piece[start : ends[stop]])) is not None
            ):
                heapq.heappush(heap, (rank, start, ends[stop]))
        return [get_rank(piece[start:stop]) for start, stop in enumerate(ends) if stop]

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[
            self._pairs.find((left.astype(np.int64) << 32 | right).ravel())
        ].reshape(left.shape)
