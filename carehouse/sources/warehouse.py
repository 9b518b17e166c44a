"""Versioned Parquet tables with a write-audit-publish workflow.

Every write goes to a new folder. Publishing then appends a small journal entry that lists the
table's current files. Readers therefore never see a partial write, a failed job leaves the
previous version in place, and checks can run between writing and publishing. Nothing is deleted.

Upserts are merge-on-read: only the changed rows are written, to a change folder. Readers apply
them to the base rows with an anti-join and a union until `compact` rewrites the table.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from carehouse.operators.frames import union_all
from carehouse.operators.joins import choose_join_hint, lookup_join, sparse_lookup_join
from carehouse.session import run_concurrently
from carehouse.sources.files import Journal, list_names
from carehouse.sources.scratch import create_scratch_folder

# Maps each table name to a DataFrame, or to a callable that builds one and may run its own Spark jobs.
Builders = Mapping[str, DataFrame | Callable[[], DataFrame]]

_AREA_BY_PREFIX = {
    "bronze": "bronze",
    "silver": "silver",
    "dim": "gold",
    "fact": "gold",
    "quarantine": "quarantine",
}
_OTHER_AREA = "operations"
_CHANGE_METADATA_SCHEMA = (
    StructType().add("_change_no", "integer").add("_are_gone", "boolean")
)


def layer_of(table: str) -> str:
    """Return the layer for a table's prefix, or 'operations' for bookkeeping tables and running aggregates."""
    return _AREA_BY_PREFIX.get(table.partition("_")[0], _OTHER_AREA)


class MissingTableError(LookupError):
    """Raised when a required table has not been published."""


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its data folders, schema, job metadata (`notes`) and any uncompacted changes."""

    table: str
    paths: list[str]
    schema: dict
    notes: dict = field(default_factory=dict)
    keys: list[str] = field(default_factory=list)
    # Folders of added rows and tombstones (`_are_gone`). A tombstone deletes its key's rows from before its `_change_no`.
    changes: list[str] = field(default_factory=list)
    # Number of tombstones in each change folder.
    key_counts: list[int] = field(default_factory=list)

    @property
    def changed_keys(self) -> float:
        """Upper bound on the number of changed keys; infinite if any change was stored without a count."""
        return (
            sum(self.key_counts)
            if len(self.key_counts) == len(self.changes)
            else math.inf
        )


class Warehouse:
    """Manages the tables under one root folder. Each table supports a single writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared checkpoint folder that lasts until the application ends."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def tables(self) -> list[str]:
        """Return the names of all published tables."""
        layers = sorted({*_AREA_BY_PREFIX.values(), _OTHER_AREA})
        return [
            name
            for layer in layers
            for name in list_names(self.spark, f"{self.root}/{layer}")
            if self.exists(name)
        ]

    def create_views(self) -> None:
        """Register the current version of every table as a temporary view of the same name."""
        for table in self.tables():
            self.read(table).createOrReplaceTempView(table)

    def version(self, table: str) -> TableVersion | None:
        """Return the table's published version, or None if it has none."""
        entry = self._journal(table).latest()
        return TableVersion(**entry) if entry else None

    def exists(self, table: str) -> bool:
        return self.version(table) is not None

    def notes(self, table: str) -> dict:
        """Return the job metadata stored with the published version."""
        version = self.version(table)
        return version.notes if version else {}

    def read(self, table: str) -> DataFrame:
        """Read the currently published snapshot. Later writes do not affect the returned DataFrame."""
        return self.read_version(self._published(table))

    def read_all(self, tables: Iterable[str]) -> dict[str, DataFrame]:
        return {table: self.read(table) for table in tables}

    def read_version(self, version: TableVersion) -> DataFrame:
        base_df = self._read(version, version.paths)
        if not version.changes:
            return base_df
        changes = self._read(version, version.changes, *_CHANGE_METADATA_SCHEMA)
        tombstones = (
            changes.filter("_are_gone")
            .groupBy(*version.keys)
            .agg(F.max("_change_no").alias("_gone_at"))
        )
        added_df = lookup_join(
            changes.filter("_are_gone IS NULL"),
            tombstones.hint(choose_join_hint(version.changed_keys)),
            version.keys,
        )
        active_df = added_df.filter("_gone_at IS NULL OR _gone_at <= _change_no").drop(
            "_gone_at", *_CHANGE_METADATA_SCHEMA.names
        )
        return sparse_lookup_join(
            base_df,
            tombstones,
            version.keys,
            "left_anti",
            table_rows=version.changed_keys,
        ).union(active_df)

    def read_versions(self, versions: Iterable[TableVersion]) -> dict[str, DataFrame]:
        return {version.table: self.read_version(version) for version in versions}

    def stage(self, table: str, rows: DataFrame) -> TableVersion:
        """Write rows as an unpublished version, compressed with zstd unless the session configures a codec."""
        path = uuid4().hex
        codec = (
            self.spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"
        )
        rows.write.parquet(f"{self._folder(table)}/{path}", compression=codec)
        return TableVersion(table, [path], rows.schema.jsonValue())

    def stage_all(self, builders: Builders) -> list[TableVersion]:
        """Build and stage independent tables concurrently."""

        def build_and_stage(table: str) -> TableVersion:
            builder = builders[table]
            return self.stage(table, builder() if callable(builder) else builder)

        return list(
            run_concurrently(
                self.spark,
                {table: partial(build_and_stage, table) for table in builders},
            ).values()
        )

    def publish(self, version: TableVersion, **notes) -> None:
        """Make a staged version visible to readers, committing the `notes` metadata atomically with it."""
        self._journal(version.table).append(
            asdict(version) | {"notes": version.notes | notes}
        )

    def replace(self, table: str, rows: DataFrame, **notes) -> DataFrame:
        """Overwrite a table and return it as read back from storage."""
        version = self.stage(table, rows)
        self.publish(version, **notes)
        return self.read_version(version)

    def replace_all(self, builders: Builders, **notes) -> None:
        """Overwrite several tables, publishing only after all of them have been staged."""
        for version in self.stage_all(builders):
            self.publish(version, **notes)

    def append(self, table: str, rows: DataFrame, **notes) -> DataFrame:
        """Append rows without rewriting existing files, and return the new rows as read back from storage."""
        current = self.version(table)
        if current is None:
            return self.replace(table, rows, **notes)
        if current.changes:
            return self._add_change(
                current, rows.select(*current.keys).limit(0), rows, notes
            )
        staged = self.stage(table, rows.to(self.read_version(current).schema))
        self.publish(replace(current, paths=current.paths + staged.paths), **notes)
        return self.read_version(staged)

    def merge(
        self,
        table: str,
        changes: DataFrame,
        keys: Sequence[str],
        resolve: Callable[[DataFrame], DataFrame],
        **notes,
    ) -> None:
        """Upsert by non-null `keys`, writing only the rows for the changed keys.

        `resolve` receives the union of `changes` and the existing rows for those keys, and returns the rows to keep.
        `changes` is evaluated more than once, so it should be read directly from files.
        """
        if not self.exists(table):
            self.replace(table, resolve(changes), **notes)
            return
        changed_keys = changes.select(*keys).distinct()
        existing_df = sparse_lookup_join(
            self.read(table),
            changed_keys,
            keys,
            "left_semi",
            table_rows=changes.count(),
        )
        self.replace_keys(
            table, changed_keys, resolve(existing_df.unionByName(changes)), **notes
        )

    def replace_keys(
        self, table: str, keys: DataFrame, rows: DataFrame, **notes
    ) -> None:
        """Atomically delete all rows matching the non-null `keys` and insert `rows`."""
        if self._published(table).keys not in ([], keys.columns):
            self.compact(table)
        self._add_change(self._published(table), keys, rows, notes)

    def compact(self, table: str) -> None:
        """Rewrite a table to consolidate small files from appends and remove merge-on-read overhead from upserts."""
        current = self._published(table)
        self.replace(table, self.read_version(current), **current.notes)

    def unused_folders(self, table: str) -> list[str]:
        """List the folders of superseded and unpublished versions. Delete them only while no job is running."""
        current = self._published(table)
        folder = self._folder(table)
        in_use = {path.partition("/")[0] for path in current.paths + current.changes}
        return [
            f"{folder}/{name}"
            for name in list_names(self.spark, folder)
            if name not in in_use
        ]

    def _add_change(
        self,
        current: TableVersion,
        deleted_keys: DataFrame,
        rows: DataFrame,
        notes: dict,
    ) -> DataFrame:
        aligned_df = rows.to(self._read(current, current.paths).schema)
        change_df = union_all(
            [aligned_df, deleted_keys.withColumn("_are_gone", F.lit(True))]
        )
        staged = self.stage(
            current.table,
            change_df.withColumn("_change_no", F.lit(len(current.changes))),
        )
        staged_df = self.read_version(staged)
        change_paths = current.changes + staged.paths
        key_counts = [*current.key_counts, staged_df.filter("_are_gone").count()]
        self.publish(
            replace(
                current,
                keys=deleted_keys.columns,
                changes=change_paths,
                key_counts=key_counts,
            ),
            **notes,
        )
        return staged_df.filter("_are_gone IS NULL").drop(
            *_CHANGE_METADATA_SCHEMA.names
        )

    def _read(
        self, version: TableVersion, paths: list[str], *extra_fields: StructField
    ) -> DataFrame:
        locations = [f"{self._folder(version.table)}/{path}" for path in paths]
        return self.spark.read.schema(
            StructType([*StructType.fromJson(version.schema), *extra_fields])
        ).parquet(*locations)

    def _published(self, table: str) -> TableVersion:
        version = self.version(table)
        if version is None:
            raise MissingTableError(
                f"{table} is not in the warehouse at {self.root}; build it first"
            )
        return version

    def _folder(self, table: str) -> str:
        return f"{self.root}/{layer_of(table)}/{table}"

    def _journal(self, table: str) -> Journal:
        return Journal(self.spark, f"{self._folder(table)}/_published")
