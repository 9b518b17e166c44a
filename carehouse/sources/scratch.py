"""Store intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from carehouse.sources.files import make_temporary_folder, short_lived_folder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared scratch folder that is deleted when the application exits."""
    return make_temporary_folder(spark, _checkpoint_root(spark), f"carehouse-{label}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data written by `materialize` within this context on context exit instead of application exit."""
    with short_lived_folder(
        spark, _checkpoint_root(spark), "carehouse-scope"
    ) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to Parquet and read them back, truncating lineage and giving the planner size statistics.

    The result is bound to `spark`, which defaults to the session of `rows`.
    """
    spark = spark or rows.sparkSession
    return _write_and_read_back(spark, rows, _new_location(spark))


def materialize_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `job` and delete its intermediate results."""
    location = _new_location(spark)
    with scratch_scope(spark):
        return _write_and_read_back(spark, job(), location)


def _write_and_read_back(
    spark: SparkSession, rows: DataFrame, location: str
) -> DataFrame:
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def _new_location(spark: SparkSession) -> str:
    return f"{make_temporary_folder(spark, _scope.get() or _checkpoint_root(spark), 'carehouse-rows')}/parquet"


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="carehouse-"))
    return sc.getCheckpointDir()
