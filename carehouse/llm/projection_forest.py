"""Random projection forest for approximate maximum inner product search (MIPS), using a shared priority queue.

Each node splits its rows at the median along a random direction. Search is best-first across all trees: it expands
the unvisited branch with the smallest sum of squared margins to the hyperplanes the query must cross. See Dasgupta
and Freund, "Random projection trees and low dimensional manifolds", STOC 2008. An extra coordinate gives all vectors
the same norm, which reduces MIPS to angular nearest neighbour search (Bachrach et al., RecSys 2014).
"""

import heapq
import io
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Complete binary trees in heap layout: node 1 is the root, and node n has children 2n and 2n + 1."""

    ids: np.ndarray
    vectors: np.ndarray
    # `normals` and `cuts` define the hyperplane per (tree, node). `orders` holds each tree's row indices in leaf order.
    normals: np.ndarray
    cuts: np.ndarray
    orders: np.ndarray

    @classmethod
    def grow(
        cls,
        ids: np.ndarray,
        vectors: np.ndarray,
        trees: int,
        leaf_size: float,
        seed: int,
    ) -> "Forest":
        """Build a forest from non-zero `vectors` and ascending `ids`. Duplicate vectors are split like any others."""
        rng = np.random.default_rng(seed)
        num_rows = len(ids)
        points = _embed_on_unit_sphere(vectors)
        num_leaves = 1 << max(math.ceil(math.log2(num_rows / leaf_size)), 0)
        normals = np.zeros((trees, num_leaves, points.shape[1]), np.float32)
        cuts = np.zeros((trees, num_leaves), np.float32)
        orders = np.tile(np.arange(num_rows, dtype=np.int32), (trees, 1))
        for tree, order in enumerate(orders):
            for node, draws in enumerate(rng.random((num_leaves - 1, 2)), start=1):
                rows = order[_node_slice(node, num_rows)]
                node_points = points.take(rows, axis=0)
                # The direction between two sampled points fits the data better than a purely random direction.
                first, second = node_points[(draws * len(rows)).astype(int)]
                direction = (
                    first - second
                    if (first != second).any()
                    else rng.standard_normal(len(first), np.float32)
                )
                normals[tree, node] = direction / max(
                    math.sqrt(direction @ direction), 1e-30
                )
                projections = node_points @ normals[tree, node]
                sort_order = np.argsort(projections, kind="stable")
                left_slice = _node_slice(2 * node, num_rows)
                cuts[tree, node] = projections[
                    sort_order[left_slice.stop - left_slice.start]
                ]
                rows[:] = rows[sort_order]
        return cls(ids, vectors, np.ascontiguousarray(normals[:, :, :-1]), cuts, orders)

    @classmethod
    def router(cls, sample: np.ndarray, min_leaves: int, seed: int) -> "Forest":
        """Build one tree with no stored rows that splits the sample evenly by direction into `min_leaves` or more."""
        tree = cls.grow(
            np.arange(len(sample)),
            _normalize_vectors(sample),
            1,
            max(len(sample) / min_leaves, 2),
            seed,
        )
        return replace(
            tree, ids=tree.ids[:0], vectors=sample[:0], orders=tree.orders[:, :0]
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "Forest":
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    def home_leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf in the first tree, which is the first leaf that `walk` visits."""
        directions = _normalize_vectors(vectors)
        nodes = np.ones(len(vectors), np.int64)
        for _ in range(self.cuts.shape[1].bit_length() - 1):
            nodes = 2 * nodes + (
                np.einsum("ij,ij->i", directions, self.normals[0, nodes])
                > self.cuts[0, nodes]
            )
        return nodes

    def walk(self, query: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield (tree, node) for every leaf in best-first order."""
        (direction,), first_leaf = _normalize_vectors(query[None]), self.cuts.shape[1]
        # A shard has few hyperplanes, so computing all margins at once is faster than computing each on demand.
        margins = memoryview(self.normals @ direction - self.cuts)
        queue = [(0.0, 1, tree) for tree in range(len(self.orders))]
        while queue:
            cost, node, tree = heapq.heappop(queue)
            while node < first_leaf:
                margin = margins[tree, node]
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, node ^ 1, tree))
            yield tree, node

    def leaves(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the row indices of each leaf in `walk` order."""
        return (
            self.orders[tree, _node_slice(node, len(self.ids))]
            for tree, node in self.walk(query)
        )

    def search(
        self, query_id: int, query: np.ndarray, k: int, min_leaves: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Rerank rows from the first `min_leaves` leaves, probing more if needed to find `k` besides the query."""
        unvisited = self.leaves(query)
        seen = np.zeros(len(self.ids), bool)
        seen[np.concatenate(list(islice(unvisited, min_leaves)))] = True
        while np.count_nonzero(seen) < min(k + 1, len(seen)):
            seen[next(unvisited)] = True
        return self.rerank(query_id, query, k, np.flatnonzero(seen))

    def rerank(
        self, query_id: int, query: np.ndarray, k: int, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` ids and exact inner products among `rows` (sorted ascending), excluding `query_id`."""
        rows = rows[self.ids.take(rows) != query_id]
        # Unlike a matrix product, `einsum` gives identical vectors identical scores regardless of row position.
        scores = np.einsum("ij,j->i", self.vectors.take(rows, axis=0), query)
        kth_score = np.partition(scores, -k)[-k] if len(rows) > k else -np.inf
        candidates = np.flatnonzero(~(scores < kth_score))
        top_k = candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
        return self.ids[rows[top_k]], scores[top_k]

    def leaves_to_reach(self, query: np.ndarray, ids: np.ndarray) -> list[int]:
        """Return the number of leaves a search must probe to find each of the `ids` present in this forest."""
        is_pending = np.isin(self.ids, ids)
        probe_counts = []
        num_targets = np.count_nonzero(is_pending)
        for num_probed, rows in enumerate(self.leaves(query), start=1):
            probe_counts += [num_probed] * np.count_nonzero(is_pending[rows])
            is_pending[rows] = False
            if len(probe_counts) == num_targets:
                break
        return probe_counts


def _node_slice(node: int, num_rows: int) -> slice:
    """Return the slice of a tree's row order that belongs to `node`."""
    depth = node.bit_length() - 1
    index_in_level = node - (1 << depth)
    return slice(
        index_in_level * num_rows >> depth, (index_in_level + 1) * num_rows >> depth
    )


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]).astype(
        np.float32
    )


def _embed_on_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max()
    sq_norms = np.einsum("ij,ij->i", scaled, scaled)
    return (
        np.column_stack([scaled, np.sqrt(sq_norms.max() - sq_norms)])
        / math.sqrt(sq_norms.max())
    ).astype(np.float32)
