"""Run NumPy code over a text column in small Arrow batches.

Batches are sized by bytes rather than row count, so a task's memory usage depends on its longest text, not on
its partition size. A text is never split across batches.
"""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import carehouse
from carehouse.sources.files import qualify_path, write_bytes
from carehouse.sources.scratch import create_scratch_folder

BATCH_BYTES = 1 << 20

# Added to each row's text size so that batches of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 64

_shipped_contexts = WeakSet()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    sc = spark.sparkContext
    package_dir = Path(carehouse.__file__).parent
    with _ship_lock:
        # If the package is not a directory, it was loaded from an archive that Spark already distributes.
        if sc in _shipped_contexts or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        zip_path = f"{create_scratch_folder(spark, 'code')}/carehouse-for-executors.zip"
        write_bytes(spark, zip_path, zip_buffer.getvalue())
        sc.addPyFile(qualify_path(spark, zip_path))
        _shipped_contexts.add(sc)


def clean_text(text: Column | str = "text") -> Column:
    """Coerce text to valid UTF-8, which never contains the bytes 0xFE or 0xFF. Nulls become empty strings."""
    return F.coalesce(F.make_valid_utf8(text), F.lit("")).alias("text")


def apply_text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    result_type: str,
    text: Column | str,
    *extra_cols: Column | str,
) -> Column:
    """Apply `func(texts, *extra_cols)` as a UDF. `func` takes Arrow arrays and returns one value per text."""
    ship_library(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _split_batches_by_bytes(
            map(pa.RecordBatch.from_struct_array, batches)
        ):
            yield func(*batch.columns)

    # Mark the UDF nondeterministic so Spark does not inline it into a downstream filter and evaluate it twice.
    return F.arrow_udf(process_batches, result_type).asNondeterministic()(
        F.struct(clean_text(text), *extra_cols)
    )


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing any existing columns with the same names."""
    temp_name = f"record_{uuid4().hex}"
    struct_df = rows.withColumn(temp_name, struct_col)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.drop(*fields).select("*", f"{temp_name}.*").drop(temp_name)


def map_texts(
    docs: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    *extra_cols: Column | str,
) -> DataFrame:
    """Run `mapInArrow` over small batches of the cleaned `text` column and `extra_cols`."""
    ship_library(docs.sparkSession)
    return docs.select(clean_text(), *extra_cols).mapInArrow(
        lambda batches: transform(_split_batches_by_bytes(batches)), schema
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat bytes and offsets. Inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def packed_rows(matrix: np.ndarray) -> pa.Array:
    """Pack each matrix row into one binary value, which Spark transfers much faster than an array."""
    row_bytes = matrix.shape[1] * matrix.itemsize
    return to_binary_array(
        matrix.ravel().view(np.uint8), np.arange(len(matrix) + 1) * row_bytes
    )


def unpack_rows(
    rows: pa.Array | pa.ChunkedArray, dtype: type, width: int
) -> np.ndarray:
    """Unpack binary values into a matrix. Inverse of `packed_rows`."""
    data, _ = flatten_bytes(
        rows.combine_chunks() if isinstance(rows, pa.ChunkedArray) else rows
    )
    return data.view(dtype).reshape(len(rows), width)


def _split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        chunk_ids = (
            np.cumsum(
                pc.binary_length(batch.column(0)).to_numpy() + _ROW_OVERHEAD_BYTES
            )
            // BATCH_BYTES
        )
        for start, stop in pairwise(
            [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(batch)]
        ):
            yield batch.slice(start, stop - start)
