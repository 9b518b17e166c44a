"""Per-document token counts for flat, unindexed token files.

A token file contains only fixed-width token ids, with an end-of-document id after each document. Files are read in
parallel blocks, and each task records only the separator offsets. A prefix scan over per-block summaries then gives
each block the number of preceding documents and the start offset of the document that continues into it.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carehouse.llm.common.arrays import to_list_array
from carehouse.llm.common.batches import ship_library
from carehouse.operators.ordered import (
    running_max,
    running_total,
    with_running_aggregates,
)
from carehouse.sources.scratch import materialize

BLOCK_TOKENS = 1 << 23

_SEPARATORS_PER_ROW = 1024
_BLOCKS_PER_TASK = 8


def list_token_files(spark: SparkSession, location: str) -> DataFrame:
    """List the `path` and `length` of the files in a directory or matching a glob, without reading their content."""
    return (
        spark.read.format("binaryFile")
        .load(location)
        .select(F.col("_metadata.file_path").alias("path"), "length")
    )


def document_spans(
    files: DataFrame,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document: `path`, zero-based `ordinal`, `start` token offset, `n_tokens` and `terminated`.

    `files` has the schema of `list_token_files`. Its file system must support Arrow range reads: a shared mount,
    HDFS, S3 or GCS. `dtype` is the NumPy dtype of a token id. Separators are not counted, so consecutive separators
    produce an empty document. Tokens after the last separator form a document with `terminated` set to false, and a
    trailing partial id is ignored. Duplicate paths are read once. Empty files, rows with a null path or length, and
    empty input produce no documents.
    """
    chunks = materialize(
        _find_document_ends(files, separator, np.dtype(dtype), block_tokens)
    )

    # Exclusive prefix scan: each chunk's summary sorts after its marker, so the marker aggregates only earlier chunks.
    summaries = chunks.select(
        "path", (F.col("position") * 2 + 1).alias("turn"), "count", "last"
    )
    markers = chunks.select(
        "path",
        (F.col("position") * 2).alias("turn"),
        "position",
        F.lit(0).alias("count"),
    )
    prefix_stats = with_running_aggregates(
        markers.unionByName(summaries, allowMissingColumns=True),
        ["path"],
        ["turn"],
        earlier=running_total("count"),
        previous_end=running_max(F.coalesce("last", F.lit(-1))),
    ).select("path", "position", "earlier", "previous_end")

    previous_ends = F.array_prepend(
        F.slice("ends", 1, F.size("ends") - 1), F.col("previous_end")
    )
    exploded_spans = F.posexplode(
        F.arrays_zip(previous_ends.alias("before"), "ends")
    ).alias("place", "span")
    spans = chunks.join(prefix_stats, ["path", "position"]).select(
        "path", "earlier", "terminated", exploded_spans
    )
    return spans.selectExpr(
        "path",
        "earlier + place AS ordinal",
        "span.before + 1 AS start",
        "span.ends - start AS n_tokens",
        "terminated",
    )


def file_totals(spans: DataFrame) -> DataFrame:
    """Aggregate `document_spans` output by `path` into `n_documents`, total `n_tokens` and the `longest` length."""
    return spans.groupBy("path").agg(
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
        F.max("n_tokens").alias("longest"),
    )


def resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to an Arrow file system and a path within it."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))


def _find_document_ends(
    files: DataFrame, separator: int, dtype: np.dtype, block_tokens: int
) -> DataFrame:
    """Return small chunks of ascending end offsets (`ends`), each with its first (`position`), `count` and `last`."""

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            start = block["first"]
            stop = min(block["first"] + block_tokens, block["tokens"])
            token_ids = _read(block["path"], start, stop, dtype)
            yield _build_offsets_batch(
                block["path"],
                start + np.flatnonzero(token_ids == separator),
                terminated=True,
            )
            if stop == block["tokens"] and token_ids[-1] != separator:
                yield _build_offsets_batch(
                    block["path"], np.array([stop]), terminated=False
                )

    ship_library(files.sparkSession)
    sizes = (
        files.filter(F.isnotnull("path"))
        .groupBy("path")
        .agg(F.expr(f"max(length) div {dtype.itemsize} AS tokens"))
    )
    block_starts = F.sequence(F.lit(0), F.col("tokens") - 1, F.lit(block_tokens))
    blocks = materialize(
        sizes.filter("tokens > 0").withColumn("first", F.explode(block_starts))
    )
    num_partitions = max(
        blocks.count() // _BLOCKS_PER_TASK,
        files.sparkSession.sparkContext.defaultParallelism,
    )
    repartitioned = blocks.repartition(num_partitions, "path", "first")
    chunks = repartitioned.mapInArrow(
        scan_blocks, "path string, ends array<long>, terminated boolean"
    )
    return chunks.selectExpr(
        "*",
        "ends[0] AS position",
        "size(ends) AS count",
        "element_at(ends, -1) AS last",
    )


def _read(path: str, start: int, stop: int, dtype: np.dtype) -> np.ndarray:
    filesystem, file_path = resolve_filesystem(path)
    with filesystem.open_input_file(file_path) as source:
        content = source.read_at(
            (stop - start) * dtype.itemsize, start * dtype.itemsize
        )
    if len(content) < (stop - start) * dtype.itemsize:
        raise OSError(f"{path} is shorter than when it was listed")
    return np.frombuffer(content, dtype)


def _build_offsets_batch(
    path: str, ends: np.ndarray, terminated: bool
) -> pa.RecordBatch:
    chunks = to_list_array(
        ends, np.append(np.arange(0, len(ends), _SEPARATORS_PER_ROW), len(ends))
    )
    columns = [pa.repeat(path, len(chunks)), chunks, pa.repeat(terminated, len(chunks))]
    return pa.record_batch(columns, ["path", "ends", "terminated"])
