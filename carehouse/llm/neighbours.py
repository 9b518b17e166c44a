"""Approximate nearest neighbours by inner product.

A random-projection tree, fitted on a bounded sample, partitions vectors into regions by direction. Each row is routed
to its region, large regions are hash-partitioned into shards, and a forest is built per shard. A query is routed only
to its highest-priority regions. Each (shard, query block) pair is one task, which searches the forest, reranks the
leaf candidates by exact score and emits the top k.

Search parameters are tuned so that a sample of the queries reaches a target recall against brute-force search.
Clustered vectors need only a few regions; uniformly distributed vectors allow little pruning.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from carehouse.llm.common.batches import ship_library
from carehouse.llm.common.sampling import bounded_sample
from carehouse.llm.projection_forest import Forest
from carehouse.operators.frames import create_report_df, union_all
from carehouse.sources.scratch import materialize

_ROUTING_BATCH_SIZE = 512
_SAMPLES_PER_REGION = 8


class SearchParams(NamedTuple):
    """The number of regions to probe per query and the number of leaves to search per shard."""

    regions: int
    leaves: int


@dataclass(frozen=True)
class Regions:
    """A routing tree per vector dimension, whose leaves are the regions, and the row count of each region.

    The sample size bounds both the size of the trees and the number of regions.
    """

    routers: dict[int, Forest]
    sizes: dict[int, int] = field(default_factory=dict)

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the single region that each vector is assigned to."""
        return (
            vectors.shape[1] << 32
            | self.routers[vectors.shape[1]].home_leaves(vectors)[:, None]
        )

    def itineraries(
        self, queries: np.ndarray, regions: float = math.inf, rows: int = 0
    ) -> Iterator[list[int]]:
        """Yield each query's probe list: its top `regions` regions, extended until they hold more than `rows` rows."""
        router = self.routers.get(queries.shape[1])
        for query in queries:
            visited, row_count = [], 0
            for _, leaf in router.walk(query) if router else ():
                if len(visited) >= regions and row_count > rows:
                    break
                if (region := len(query) << 32 | leaf) in self.sizes:
                    visited.append(region)
                    row_count += self.sizes[region]
            yield visited


@dataclass(frozen=True)
class ForestIndex:
    regions: Regions
    # Columns: `region`, `shard` and `forest`.
    forests: DataFrame
    shard_rows: int


def build_index(
    embeddings: DataFrame,
    trees: int = 24,
    leaf_size: int = 64,
    shard_rows: int = 8192,
    sample_size: int = 32_768,
    seed: int = 0,
) -> ForestIndex:
    """Index every valid `embedding` by its `vec_id`. Regions are fitted on at most `sample_size` vectors.

    Rows with a null id are dropped, as are vectors that are null, all zero or contain a null or non-finite value.
    Rows are deduplicated by id, keeping the lexicographically smallest vector. Vectors are compared only with
    others of the same dimension.
    """
    if trees < 1 or leaf_size < 2:
        raise ValueError("a forest needs at least one tree and two rows per leaf")

    def fit_router(dim: int, count: int) -> Forest:
        n_regions = min(
            math.ceil(count / shard_rows), math.ceil(sample_size / _SAMPLES_PER_REGION)
        )
        sample = bounded_sample(
            vectors.filter(F.size("embedding") == dim),
            min(256 * n_regions, sample_size),
            "vec_id",
        )
        return Forest.router(_embedding_matrix(sample.toArrow()), n_regions, seed)

    def build_forest(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        forest = Forest.grow(
            shard["vec_id"].to_numpy(), _embedding_matrix(shard), trees, leaf_size, seed
        )
        return (
            shard.select(["region", "shard"])
            .slice(0, 1)
            .append_column("forest", [[forest.to_bytes()]])
        )

    ship_library(embeddings.sparkSession)
    vectors = materialize(_clean_embeddings(embeddings))
    dim_counts = vectors.groupBy(F.size("embedding")).count().collect()
    routers = {dim: fit_router(dim, count) for dim, count in dim_counts}
    routed = _route_to_regions(vectors, Regions(routers).homes)
    sizes = _region_sizes(routed)
    sharded = _with_partition_counts(routed, shard_rows, shards=sizes).withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), "shards")
    )
    shards = _repartition_and_group(
        sharded,
        sum(math.ceil(size / shard_rows) for size in sizes.values()),
        "region",
        "shard",
    )
    forests = materialize(
        shards.applyInArrow(build_forest, "region long, shard long, forest binary")
    )
    return ForestIndex(Regions(routers, sizes), forests, shard_rows)


def nearest_neighbours(
    index: ForestIndex,
    queries: DataFrame,
    k: int = 20,
    search_params: SearchParams | None = None,
) -> DataFrame:
    """Return each query's approximate top `k` as `query_id`, 1-based `rank`, `vec_id` and exact inner product `score`.

    `queries` has `vec_id` and `embedding`, cleaned as in `build_index`. A query's own id is excluded, and all
    candidates are returned if there are fewer than `k`. Ties are broken by the smaller id. Other columns are
    ignored, and an empty index or query set produces empty output. `search_params` defaults to the result of
    `tune_search_params`.
    """
    n_regions, n_leaves = search_params or tune_search_params(index, queries, k)
    routed_queries = _route_to_regions(
        _clean_embeddings(queries),
        partial(index.regions.itineraries, regions=n_regions, rows=k),
    )
    return _search_top_k(
        index,
        routed_queries,
        k,
        lambda forest, query_id, query: forest.search(query_id, query, k, n_leaves),
    )


def exact_neighbours(index: ForestIndex, queries: DataFrame, k: int = 20) -> DataFrame:
    """Return the exact top `k` by brute force, as ground truth for measuring the recall of `nearest_neighbours`."""

    def rerank_all(
        forest: Forest, query_id: int, query: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return forest.rerank(query_id, query, k, np.arange(len(forest.ids)))

    return _search_top_k(
        index,
        _route_to_regions(_clean_embeddings(queries), index.regions.itineraries),
        k,
        rerank_all,
    )


def tune_search_params(
    index: ForestIndex,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    sample_size: int = 128,
) -> SearchParams:
    """Return search parameters that achieve at least `recall` on a sample of `sample_size` queries.

    A quarter of the allowed recall loss is allocated to unprobed regions, and the rest to unsearched leaves.
    """

    def measure_search_depth(forest: Forest, block: pa.Table) -> pa.Table:
        leaf_counts = list(
            map(
                forest.leaves_to_reach,
                _embedding_matrix(block),
                block["neighbours"].to_numpy(),
            )
        )
        return pa.table(
            {
                "regions": block["turn"],
                "leaves": pa.array(leaf_counts, pa.list_(pa.int64())),
            }
        )

    sample = materialize(
        bounded_sample(_clean_embeddings(queries), sample_size, "vec_id")
    )
    ground_truth = (
        exact_neighbours(index, sample, k)
        .groupBy("query_id")
        .agg(F.collect_list("vec_id").alias("neighbours"))
    )
    routed_queries = _route_to_regions(
        sample.join(ground_truth.withColumnRenamed("query_id", "vec_id"), "vec_id"),
        index.regions.itineraries,
    )
    search_depths = _apply_per_tile(
        index, routed_queries, measure_search_depth, "regions long, leaves array<long>"
    )
    miss_rates = {"regions": (1 - recall) / 4, "leaves": 3 * (1 - recall) / 4}
    percentiles = [
        F.percentile(name, 1 - miss_rate) for name, miss_rate in miss_rates.items()
    ]
    required_depths = (
        search_depths.withColumn("leaves", F.explode("leaves"))
        .agg(*percentiles)
        .first()
    )
    return SearchParams(*[math.ceil(depth or 1) for depth in required_depths])


def _search_top_k(
    index: ForestIndex,
    routed_queries: DataFrame,
    k: int,
    search_fn: Callable[..., tuple],
) -> DataFrame:
    """Run `search_fn(forest, query_id, query)` on every shard a query probes, and keep the top `k` per query."""

    def search_block(forest: Forest, block: pa.Table) -> pa.Table:
        query_ids = block["vec_id"].to_numpy()
        ids, scores = zip(
            *(
                search_fn(forest, query_id, query)
                for query_id, query in zip(query_ids, _embedding_matrix(block))
            )
        )
        columns = [
            np.repeat(query_ids, list(map(len, ids))),
            np.concatenate(ids),
            np.concatenate(scores),
        ]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    candidates = _apply_per_tile(
        index, routed_queries, search_block, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _apply_per_tile(
    index: ForestIndex,
    routed_queries: DataFrame,
    tile_fn: Callable[[Forest, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `tile_fn` to every (shard, query block) pair in each region. Blocks and shards share one size limit."""

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        block, (serialized_forest,) = (
            tile.filter(tile["forest"].is_null()),
            tile["forest"].drop_null(),
        )
        if len(block):
            yield from tile_fn(
                Forest.from_bytes(serialized_forest.as_py()), block
            ).to_batches()

    routed_queries = materialize(routed_queries)
    shard_rows = index.shard_rows
    query_counts = _region_sizes(routed_queries)
    vector_counts = index.regions.sizes
    queries = _with_partition_counts(
        routed_queries, shard_rows, blocks=query_counts, shards=vector_counts
    ).selectExpr(
        "*",
        "pmod(xxhash64(vec_id), blocks) AS block",
        "explode(sequence(0, shards - 1)) AS shard",
    )
    forests = _with_partition_counts(
        index.forests, shard_rows, blocks=query_counts
    ).selectExpr("*", "explode(sequence(0, blocks - 1)) AS block")
    n_tiles = sum(
        math.ceil(query_counts[region] / shard_rows)
        * math.ceil(vector_counts[region] / shard_rows)
        for region in query_counts
    )
    return _repartition_and_group(
        union_all([queries, forests]), n_tiles, "region", "shard", "block"
    ).applyInArrow(process_tile, schema)


def _route_to_regions(
    vectors: DataFrame, route_fn: Callable[[np.ndarray], Iterable[Sequence[int]]]
) -> DataFrame:
    """Explode each row into one row per assigned `region`, with the region's 1-based probe order in `turn`."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["embedding"].value_lengths()
            for dim_batch in (
                batch.filter(pc.equal(dims, dim)) for dim in dims.unique()
            ):
                for chunk in (
                    dim_batch.slice(start, _ROUTING_BATCH_SIZE)
                    for start in range(0, len(dim_batch), _ROUTING_BATCH_SIZE)
                ):
                    regions = pa.array(
                        list(route_fn(_embedding_matrix(chunk))), pa.list_(pa.int64())
                    )
                    yield chunk.append_column("regions", regions)

    routed = vectors.mapInArrow(
        route_batches, f"{vectors.schema.toDDL()}, regions array<long>"
    )
    return routed.select(*vectors.columns, F.posexplode("regions")).selectExpr(
        *vectors.columns, "col AS region", "pos + 1L AS turn"
    )


def _region_sizes(rows: DataFrame) -> dict[int, int]:
    return dict(rows.groupBy("region").count().collect())


def _with_partition_counts(
    rows: DataFrame, rows_per_partition: int, **sizes: dict[int, int]
) -> DataFrame:
    """Add a column per `sizes` mapping with the region's partition count. Drop regions missing from any mapping."""
    regions = set.intersection(*map(set, sizes.values()))
    counts = [
        {"region": r}
        | {name: math.ceil(sizes[name][r] / rows_per_partition) for name in sizes}
        for r in regions
    ]
    counts_df = create_report_df(
        rows.sparkSession,
        counts,
        ", ".join(f"{name} long" for name in ["region", *sizes]),
    )
    return rows.join(F.broadcast(counts_df), "region")


def _repartition_and_group(rows: DataFrame, n_groups: int, *keys: str) -> GroupedData:
    """Group by `keys`, repartitioning explicitly so AQE does not coalesce these small but compute-heavy groups."""
    return rows.repartition(2 * n_groups + 1, *keys).groupBy(*keys)


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_vectors = vectors.filter(
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(rows["embedding"]).to_numpy().reshape(len(rows), -1)
