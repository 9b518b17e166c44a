"""Near-duplicate document grouping: min-max hashing generates candidate pairs, and full shingle sets verify them.

No step enumerates all pairs in a bucket or sends a whole bucket to one task:

1. Documents with identical shingle sets collapse into one node, so exact duplicates cost a single row downstream.
2. Each bucket member is compared with the bucket's first node. This connects most of any near-duplicate group.
3. Members of large buckets that still span several components are rebucketed by their rarest shingles (prefix
   filtering). Every matching pair still shares a bucket, and variants too dissimilar from all others are pruned.
4. In each remaining bucket, members outside the largest component are compared with all other members, in tiles of
   bounded size. A tile emits only enough edges to connect the matches it found.

Every pair that shares a bucket is therefore compared, already connected, or provably below the threshold.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carehouse.llm.common.arrays import (
    KeyHashTable,
    to_list_array,
    distinct,
    mix64,
    sizes_to_offsets,
    offsets_to_row_indices,
)
from carehouse.llm.common.batches import packed_rows, apply_text_udf
from carehouse.llm.common.components import (
    local_connected_components,
    smallest_reachable,
)
from carehouse.llm.minmax_hash import Banding, shingle_sets
from carehouse.operators.joins import lookup_join
from carehouse.sources.scratch import materialize

_LARGE_BUCKET_THRESHOLD = 32
_MAX_BLOCK_DOCUMENTS = 1000
_SHINGLES_PER_PRODUCT = 2048


@dataclass(frozen=True)
class Similarity:
    """Two documents match if their `shingle_words`-word shingles have a Jaccard similarity of at least `min_percent`.

    `miss_rate` bounds the false negative rate of hashing at exactly that threshold; more similar pairs are missed
    far less often. `block_shingles` is the approximate number of shingles on each side of a tile.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_rate: float = 1e-5
    block_shingles: int = 500_000

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.min_percent <= 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "shingle_words must be positive, min_percent from 1 to 100, and miss_rate a probability"
            )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's `n_shingles`, a 128-bit `digest` of its shingle set, and its LSH `buckets`."""
        shingles, offsets = shingle_sets(texts, self.shingle_words)
        has_shingles = np.diff(offsets) > 0
        starts = offsets[:-1][has_shingles]
        digests = np.zeros((len(texts), 2), np.uint64)
        digests[has_shingles] = np.column_stack(
            [np.add.reduceat(values, starts) for values in (shingles, mix64(shingles))]
        )
        buckets = Banding.for_similarity(
            self.min_percent / 100, self.miss_rate
        ).buckets(shingles, starts)
        bucket_lists = to_list_array(
            buckets.ravel(), sizes_to_offsets(has_shingles * buckets.shape[1])
        )
        columns = [pa.array(np.diff(offsets)), packed_rows(digests), bucket_lists]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "buckets"])

    def confirm_pairs(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Return whether each text in `left` matches the text at the same position in `right`."""
        matches = [
            self.is_link(
                len(np.intersect1d(left_set, right_set, assume_unique=True)),
                len(left_set),
                len(right_set),
            )
            for left_set, right_set in zip(self._sets(left), self._sets(right))
        ]
        return pa.array(matches, pa.bool_())

    def confirm_tile(self, tile: pa.Table) -> pa.Table:
        """Compare all left and right `text` pairs in a tile, and return edges connecting the matching components."""
        on_left = tile["on_left"].to_numpy()
        left = tile.filter(on_left)
        right = tile.filter(~on_left)
        edges = np.empty((2, 0), np.int64)
        if len(left) and len(right):
            sets = [
                shingle_sets(side["text"].combine_chunks(), self.shingle_words)
                for side in (left, right)
            ]
            left_sizes, right_sizes = (np.diff(offsets) for _, offsets in sets)
            rows, columns = np.nonzero(
                self.is_link(
                    _intersection_sizes(sets), left_sizes[:, None], right_sizes
                )
            )
            edges = (
                left["component"].to_numpy()[rows],
                right["component"].to_numpy()[columns],
            )
        nodes, roots = local_connected_components(*edges)
        return pa.table({"node": nodes, "neighbor": roots}).filter(nodes != roots)

    def is_link(self, intersection_size, size, other_size):
        """Check whether the Jaccard similarity meets the threshold. Accepts scalars, arrays or Spark columns."""
        return 100 * intersection_size >= self.min_percent * (
            size + other_size - intersection_size
        )

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        encoded = texts.dictionary_encode()
        shingles, offsets = shingle_sets(encoded.dictionary, self.shingle_words)
        sets = [shingles[start:stop] for start, stop in pairwise(offsets)]
        return [sets[index] for index in encoded.indices.to_numpy()]


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return `n_shingles`, `component_id` (the smallest id in the connected component) and `kept` per `doc_id`.

    Null texts and texts without words match nothing. Rows are deduplicated by id, keeping the text with the
    lowest hash, and rows with a null id are dropped. Other columns are ignored, and empty input produces
    empty output.
    """
    docs = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )
    sketch_schema = "n_shingles long, digest binary, buckets array<long>"
    sketch = apply_text_udf(
        docs.sparkSession, similarity.sketch, sketch_schema, "text"
    ).alias("sketch")
    sketches = docs.filter(F.isnotnull("doc_id")).select("doc_id", "text_hash", sketch)
    sketches = materialize(
        _first_row_per_key(
            sketches.select("doc_id", "text_hash", "sketch.*"), "doc_id", "text_hash"
        )
    )

    nodes = _first_row_per_key(
        sketches.filter("n_shingles > 0"), "digest", "doc_id"
    ).withColumnRenamed("doc_id", "node")
    members = materialize(_candidate_buckets(nodes))
    candidates = sketches.join(
        members.selectExpr("node AS doc_id").distinct(), "doc_id", "left_semi"
    )
    texts = _first_row_per_key(docs, "doc_id", "text_hash").join(candidates, "doc_id")
    texts = materialize(
        texts.selectExpr(
            "doc_id AS node", "n_shingles", "make_valid_utf8(text) AS text"
        )
    )

    initial_components = smallest_reachable(
        _links_to_first_members(members, texts, similarity)
    )
    extra_edges = _links_between_components(
        _unresolved_bucket_members(members, texts, initial_components, similarity),
        texts,
        initial_components,
        similarity,
    )
    components = smallest_reachable(
        initial_components.withColumnRenamed("component", "neighbor").unionByName(
            extra_edges
        )
    )

    digest_components = lookup_join(nodes.select("digest", "node"), components, "node")
    return (
        lookup_join(sketches, digest_components, "digest")
        .withColumn("component_id", F.coalesce("component", "node", "doc_id"))
        .selectExpr(
            "doc_id", "n_shingles", "component_id", "doc_id = component_id AS kept"
        )
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row, with all its columns, for the smallest document id in each group from `near_duplicate_groups`.

    Rows with a null id are dropped.
    """
    representatives = near_duplicate_groups(docs, similarity).filter("kept")
    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        F.struct("*").alias("row"),
    )
    return (
        _first_row_per_key(rows, "doc_id", "text_hash")
        .join(representatives, "doc_id", "left_semi")
        .select("row.*")
    )


def _first_row_per_key(rows: DataFrame, key: str, order: str) -> DataFrame:
    """Keep the first row per key. Spark applies this limit per task before the shuffle, so hot keys stay small."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(order))
    return rows.withColumn("place", row_number).filter("place = 1").drop("place")


def _candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return `bucket`, `node`, and the bucket's `size` and `first` node, for buckets with more than one member."""
    members = nodes.select(F.explode("buckets").alias("bucket"), "node")
    bucket_stats = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("first"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    return lookup_join(members, bucket_stats, "bucket", "inner")


def _links_to_first_members(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    pairs = (
        members.filter("node != first")
        .selectExpr("node", "first AS neighbor")
        .distinct()
    )
    pairs = lookup_join(
        pairs.join(texts, "node"),
        texts.selectExpr("node AS neighbor", "text AS other_text"),
        "neighbor",
    )
    return pairs.filter(
        apply_text_udf(
            pairs.sparkSession,
            similarity.confirm_pairs,
            "boolean",
            "text",
            "other_text",
        )
    )


def _unresolved_bucket_members(
    members: DataFrame, texts: DataFrame, components: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return `bucket` and `node` where the first pass may have missed matches. Buckets of two are already resolved."""
    large_bucket_members = members.filter(F.col("size") > _LARGE_BUCKET_THRESHOLD)
    is_mixed = F.expr(
        "min(coalesce(component, node)) < max(coalesce(component, node)) AS is_mixed"
    )
    mixed_buckets = (
        large_bucket_members.join(components, "node", "left")
        .groupBy("bucket")
        .agg(is_mixed)
        .filter("is_mixed")
    )
    texts_to_rebucket = texts.join(
        lookup_join(large_bucket_members, mixed_buckets, "bucket", "left_semi")
        .select("node")
        .distinct(),
        "node",
    )
    small_bucket_members = members.filter(
        F.col("size").between(3, _LARGE_BUCKET_THRESHOLD)
    ).select("bucket", "node")
    return materialize(
        small_bucket_members.union(
            rarest_shingle_buckets(texts_to_rebucket, similarity)
        )
    )


def rarest_shingle_buckets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return `bucket` and `node` such that any two matching texts share the bucket of their rarest common shingle.

    Neither text contains any of the other's `rarer` shingles, which gives an upper bound on their similarity. A text
    is assigned only to buckets where that bound still allows a match (prefix filtering). See Xiao et al., "Efficient
    similarity joins for near duplicate detection", WWW 2008.
    """

    def extract_shingles(batch: pa.Array) -> pa.Array:
        values, offsets = shingle_sets(batch, similarity.shingle_words)
        return to_list_array(values.view(np.int64), offsets)

    def can_match(other_size: Column) -> Column:
        return similarity.is_link(
            F.col("n_shingles") - F.col("rarer"), F.col("n_shingles"), other_size
        )

    with_shingles = texts.withColumn(
        "shingles",
        apply_text_udf(texts.sparkSession, extract_shingles, "array<long>", "text"),
    )
    shingles = with_shingles.select(
        "node", "n_shingles", F.explode("shingles").alias("bucket")
    )
    n_rarer = (
        F.row_number().over(Window.partitionBy("node").orderBy("count", "bucket")) - 1
    )
    ranked = lookup_join(
        shingles, shingles.groupBy("bucket").count(), "bucket"
    ).withColumn("rarer", n_rarer)
    prefixes = materialize(
        ranked.filter(
            (F.col("count") > 1) & can_match(F.col("n_shingles") - F.col("rarer"))
        )
    )
    min_sizes = prefixes.groupBy("bucket").agg(F.min("n_shingles").alias("smallest"))
    return (
        lookup_join(prefixes, min_sizes, "bucket")
        .filter(can_match(F.col("smallest")))
        .select("bucket", "node")
    )


def _links_between_components(
    members: DataFrame, texts: DataFrame, components: DataFrame, similarity: Similarity
) -> DataFrame:
    """Find edges between components by comparing each unresolved bucket in tiles.

    Blocks numbered below `stray_blocks` hold the members outside the bucket's largest component.
    """
    weight = F.col("n_shingles") / similarity.block_shingles + 1 / _MAX_BLOCK_DOCUMENTS
    labels = texts.join(components, "node", "left").select(
        "node",
        F.coalesce("component", "node").alias("component"),
        weight.cast("decimal(20, 8)").alias("weight"),
    )
    members = members.join(labels, "node")
    n_minor_blocks = F.col("stray_blocks")
    n_blocks = F.col("blocks")
    node_hash = F.xxhash64("node")
    block = F.when(
        F.col("component") != F.col("largest"), F.pmod(node_hash, n_minor_blocks)
    ).otherwise(n_minor_blocks + F.pmod(node_hash, n_blocks - n_minor_blocks))
    block_members = lookup_join(
        members, _unresolved_bucket_blocks(members), "bucket", "inner"
    ).withColumn("block", block)
    tile_members = block_members.join(texts, "node").select(
        "bucket", "component", "text", F.inline(_tiles_of_block())
    )
    tiles = tile_members.groupBy("bucket", "left", "right")
    return tiles.applyInArrow(
        lambda tile: similarity.confirm_tile(tile), "node long, neighbor long"
    )


def _unresolved_bucket_blocks(members: DataFrame) -> DataFrame:
    """Compute block counts for buckets with pairs left to compare, deduplicating buckets with identical members."""
    component_stats = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight"), F.bit_xor(F.xxhash64("node")).alias("roll")
    )
    buckets = component_stats.groupBy("bucket").agg(
        F.bit_xor("roll").alias("roll"),
        F.max(F.struct("weight", "component"))["component"].alias("largest"),
        F.ceil(F.sum("weight") - F.max("weight")).cast("long").alias("stray_blocks"),
        F.ceil(F.max("weight")).cast("long").alias("main_blocks"),
    )
    return (
        buckets.filter("stray_blocks > 0")
        .groupBy(
            "roll",
            "largest",
            "stray_blocks",
            F.expr("stray_blocks + main_blocks AS blocks"),
        )
        .agg(F.min("bucket").alias("bucket"))
    )


def _tiles_of_block() -> Column:
    """Return the tiles that a row's block belongs to.

    A minor block (one outside the largest component) is the left side against itself and all later blocks. Every
    block is the right side against the minor blocks up to and including its own index.
    """
    block = F.col("block")
    last_minor_block = F.col("stray_blocks") - 1

    def make_tile(left: Column, right: Column, on_left: bool) -> Column:
        return F.struct(
            left.alias("left"), right.alias("right"), F.lit(on_left).alias("on_left")
        )

    as_right = F.transform(
        F.sequence(F.lit(0), F.least(block, last_minor_block)),
        lambda left: make_tile(left, block, False),
    )
    as_left = F.transform(
        F.sequence(block, F.col("blocks") - 1),
        lambda right: make_tile(block, right, True),
    )
    return F.when(block <= last_minor_block, F.concat(as_left, as_right)).otherwise(
        as_right
    )


def _intersection_sizes(sides: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Compute pairwise intersection sizes between the two sides' shingle sets by multiplying indicator matrices."""
    common = np.intersect1d(
        *(distinct(shingles) for shingles, _ in sides), assume_unique=True
    )
    shingle_index = KeyHashTable(common)
    sparse_sides = []
    for shingles, offsets in sides:
        n_sets = len(offsets) - 1
        sparse_sides.append(
            (
                np.sort(
                    shingle_index.find(shingles) * n_sets
                    + offsets_to_row_indices(offsets)
                ),
                n_sets,
            )
        )

    sizes = np.zeros([n_sets for _, n_sets in sparse_sides], np.int64)
    for chunk_start in range(0, len(common), _SHINGLES_PER_PRODUCT):
        chunk_size = min(_SHINGLES_PER_PRODUCT, len(common) - chunk_start)
        matrices = []
        for flat_indices, n_sets in sparse_sides:
            start, stop = np.searchsorted(
                flat_indices,
                [chunk_start * n_sets, (chunk_start + chunk_size) * n_sets],
            )
            matrices.append(np.zeros((chunk_size, n_sets), np.float32))
            matrices[-1].put(flat_indices[start:stop] - chunk_start * n_sets, 1)
        sizes += (matrices[0].T @ matrices[1]).astype(np.int64)
    return sizes
