"""An inverted index that uses block-max WAND to find every entry whose score reaches a threshold.

Each query term has a cursor in its posting list. With the cursors sorted by entry, the pivot is the first entry at
which the cumulative sum of the terms' maximum weights reaches the threshold; no earlier entry can qualify. The maximum
weights of the blocks around the pivot give a tighter upper bound, and if it is below the threshold, the cursors skip
those blocks. See Ding and Suel, "Faster top-k document retrieval using block-max indexes", SIGIR 2011.

The search is vectorised across all queries in a batch, so each iteration takes a few array operations.
"""

import numpy as np

from carehouse.llm.common.arrays import (
    KeyHashTable,
    distinct,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
)

# Upper bounds and scores are summed in different orders, so allow for floating-point error.
_SCORE_TOLERANCE = 1e-6

_TURN_BITS = 32
_TURN_MASK = (1 << _TURN_BITS) - 1


class BlockMaxIndex:
    """Inverted index of 64-bit `terms`, zero-based `entries` and positive `weights`, one per (term, entry) pair."""

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        weights: np.ndarray,
        block_size: int = 16,
    ):
        vocabulary, term_ids = np.unique(terms, return_inverse=True)
        self._vocabulary = KeyHashTable(vocabulary)
        self._end = int(entries.max(initial=-1)) + 1

        # End each posting list with a zero-weight sentinel past the last entry, so no cursor runs into the next list.
        term_ids = np.append(term_ids, np.arange(len(vocabulary)))
        entries = np.pad(entries, (0, len(vocabulary)), constant_values=self._end)
        order = np.lexsort([entries, term_ids])
        self._entries = entries[order]
        self._weights = np.pad(weights, (0, len(vocabulary)))[order]
        # Keys ascend across all posting lists. Within a list, key differences equal entry differences.
        self._keys = term_ids[order] * (self._end + 1) + self._entries
        list_offsets = run_offsets(term_ids[order])
        self._first_posting = list_offsets[:-1]
        self._term_max = np.repeat(
            np.maximum.reduceat(self._weights, list_offsets[:-1]), np.diff(list_offsets)
        )

        blocks = np.append(
            np.flatnonzero(concat_ranges(0, np.diff(list_offsets)) % block_size == 0),
            len(order),
        )
        self._block_of, self._block_max = offsets_to_row_indices(
            blocks
        ), np.maximum.reduceat(self._weights, blocks[:-1])
        self._block_last_key, self._block_last_entry = (
            self._keys[blocks[1:] - 1],
            self._entries[blocks[1:] - 1],
        )

        # A cursor packs its query ID and its posting's rank in entry order ("turn"), so cursors sort as plain integers.
        self._posting_at_turn = np.argsort(self._entries, kind="stable")
        self._turn_of = np.argsort(self._posting_at_turn)

    def term_numbers(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's ID, or -1 if it is not in the vocabulary."""
        return self._vocabulary.find(terms)

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, ...]:
        """Return the query IDs, entries and scores of all matches scoring at least `threshold`, which must be positive.

        Queries are (query ID, term ID) pairs. A score is the sum of the entry's weights for the query's distinct terms.
        """
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        cursors = distinct(
            query_ids << _TURN_BITS | self._turn_of[self._first_posting[term_ids]]
        )
        while len(cursors):
            posting = self._posting_at_turn.take(cursors & _TURN_MASK)
            entry = self._entries.take(posting)
            offsets = run_offsets(cursors >> _TURN_BITS)
            pivots = self._pivots(posting, entry, offsets, threshold)
            query_idx = offsets_to_row_indices(offsets)
            pivot = pivots.take(query_idx)
            to_advance = np.flatnonzero(entry <= pivot)
            query_idx = query_idx.take(to_advance)
            posting = posting.take(to_advance)
            base_key = self._keys.take(posting) - entry.take(to_advance)

            blocks = self._blocks_around(posting, base_key + pivot.take(to_advance))
            can_match = (
                np.bincount(query_idx, self._block_max.take(blocks), len(pivots))
                >= threshold - _SCORE_TOLERANCE
            )
            # An upper bound below the threshold stays valid until one of its blocks ends or the next cursor is reached.
            entry[to_advance] = self._block_last_entry.take(blocks) + 1
            targets = np.where(
                can_match,
                pivots,
                np.minimum.reduceat(entry, offsets[:-1]).clip(max=self._end),
            )
            posting = np.searchsorted(self._keys, base_key + targets.take(query_idx))

            on_pivot = self._entries.take(posting) == pivot.take(to_advance)
            scores = np.bincount(
                query_idx, self._weights.take(posting) * on_pivot, len(pivots)
            )
            hits = np.flatnonzero(scores >= threshold)
            results.append(
                (cursors[offsets[hits]] >> _TURN_BITS, pivots[hits], scores[hits])
            )

            posting += on_pivot
            cursors[to_advance] = cursors.take(
                to_advance
            ) & ~_TURN_MASK | self._turn_of.take(posting)
            entry[to_advance] = self._entries.take(posting)
            cursors = np.sort(cursors[(pivot >= 0) & (entry < self._end)])
        return tuple(map(np.concatenate, zip(*results)))

    def _pivots(
        self,
        posting: np.ndarray,
        entry: np.ndarray,
        offsets: np.ndarray,
        threshold: float,
    ) -> np.ndarray:
        """Return each query's pivot, or -1 if the query can no longer reach the threshold."""
        bounds = np.concatenate([[0], np.cumsum(self._term_max.take(posting))])
        pivot_idx = np.maximum(
            np.searchsorted(bounds, bounds[offsets[:-1]] + threshold - _SCORE_TOLERANCE)
            - 1,
            offsets[:-1],
        )
        return np.where(pivot_idx < offsets[1:], entry.take(pivot_idx, mode="clip"), -1)

    def _blocks_around(self, posting: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return the block that would contain each key, which is usually the cursor's current block."""
        blocks = self._block_of.take(posting)
        to_advance = np.flatnonzero(self._block_last_key.take(blocks) < keys)
        blocks[to_advance] = np.searchsorted(
            self._block_last_key, keys.take(to_advance)
        )
        return blocks
