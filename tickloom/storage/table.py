"""Versioned Parquet tables with atomic commits.

Every write is an ordinary Spark write into a new version folder, and becomes visible once a commit marker is published
next to that folder. An upsert joins a batch with the partitions it affects and rewrites only those, so each partition
is read from the latest committed version that contains it. In large partitions, only rows that pass a prefilter on the
batch's keys are joined; the rest are copied without a shuffle.

A table supports only one writer at a time. Files are never deleted: `unused_folders` lists what can be cleaned up.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.types import StructType

from tickloom.concurrency import run_concurrently
from tickloom.folders import Folder
from tickloom.functions.series import quoted
from tickloom.operators.joins import build_key_prefilter
from tickloom.operators.layout import create_small_dataframe
from tickloom.storage.partitioning import Partitioning

_PARTITION, _CODEC = "partition", "zstd"

# An upsert fully shuffles any partition whose mean file size is below this threshold, which compacts its files.
MIN_COPIED_FILE_BYTES = 128 * 1024


class Table:
    """A versioned Parquet table stored in `folder`.

    Writers specify the `partitioning`, plus a non-null `key` for upserts or no key for appends. If a `schema` is given,
    a table that was never written reads as empty. Readers need none of these.

    A `label` makes a write idempotent: if the label is already committed, the write is skipped and returns the original
    batch. This gives exactly-once semantics when an interrupted job is rerun.
    """

    def __init__(
        self,
        folder: Folder,
        key: Sequence[str] = (),
        schema: str | None = None,
        partitioning: Partitioning = Partitioning(),
    ) -> None:
        self.folder = folder
        self.key = list(key)
        self._declared_schema = schema
        self._markers = {}
        self._labelled = {}
        self._paths = {}
        self._file_sizes = {}
        for version, marker in folder.published():
            self._count_in(version, marker)
        stored_spec = (
            self._markers[self.version]["partitioning"] if self.exists else None
        )
        if self.exists and self.key and not stored_spec:
            raise ValueError(
                f"{folder.path} holds a table that is written whole, and cannot be upserted"
            )
        self._partitioning = (
            Partitioning(**stored_spec)
            if stored_spec
            else partitioning.as_set_in(folder.spark)
        )

    @property
    def exists(self) -> bool:
        """Whether any write has been committed."""
        return bool(self._markers)

    @property
    def version(self) -> str | None:
        """The folder name of the latest committed version, if any."""
        return next(reversed(self._markers), None)

    @property
    def next_version(self) -> str:
        """The folder name that the next write will use."""
        return self.folder.next_version(self.version)

    @property
    def n_buckets(self) -> int:
        """The number of hash buckets in the table's partitioning."""
        return self._partitioning.n_buckets

    def has_label(self, label: str | None) -> bool:
        """Return whether a write has been committed with this label."""
        return label is not None and label in self._labelled

    def read(self) -> DataFrame:
        """Read the table as of the latest commit. Later writes do not affect the result."""
        return self._read(self._paths)

    def read_for(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that may contain `rows`, based on the partitioning columns they have."""
        return self._read(
            self._partitioning.matching(self._paths, rows) if self._paths else ()
        )

    def read_near(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Read a superset of the stored rows that match `rows` on `keys`, prefiltered if any partition is large."""
        partitions = (
            self._partitioning.matching(self._paths, rows) if self._paths else ()
        )
        stored_df = self._read(partitions)
        return (
            build_key_prefilter(rows, keys, by_month=True)(stored_df)
            if any(map(self._is_large, partitions))
            else stored_df
        )

    def batch(self, label: str | None = None) -> DataFrame:
        """Read the input batch of the latest write, or of the one with `label`. Empty once its folder is deleted."""
        version = self.version if label is None else self._labelled[label]
        schema = StructType.fromJson(self._markers[version]["schema"])
        folder = self.folder / version
        # A write with nothing to merge or exclude has no separate `batch` folder, so fall back to `rows`.
        paths = [
            (folder / name).path
            for name in ("batch", "rows")
            if name in folder.entries()
        ]
        return (
            self.folder.spark.read.schema(schema).parquet(*paths[:1]).drop(_PARTITION)
        )

    def with_stored(self, rows: DataFrame) -> DataFrame:
        """Add a `stored` struct column with the table's current row for each key, or null if there is none."""
        stored_df = self.read_near(rows, self.key).select(
            *self.key, struct("*").alias("stored")
        )
        return rows.join(stored_df, self.key, "left")

    def without_stored(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Anti-join `rows` against the table, returning those whose `keys` are not stored yet."""
        if not self._paths:
            return rows
        return rows.join(
            build_key_prefilter(rows, keys)(self.read_for(rows)),
            list(keys),
            "left_anti",
        ).select(*rows.columns)

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append `rows` without rewriting existing files, and return them read back from storage."""
        if not self.has_label(label):
            self._write(self.next_version, [rows], [], rows.schema, label, appends=True)
        return self.batch(label)

    def task_count(self, min_tasks: float) -> int:
        """Round `min_tasks` up so that repartitioning by the hashed column gives each task a single bucket."""
        return self._partitioning.n_buckets * max(
            1, math.ceil(min_tasks / self._partitioning.n_buckets)
        )

    def upsert(
        self,
        rows: DataFrame,
        label: str | None = None,
        keep: Column | None = None,
        is_dealt: bool = False,
    ) -> DataFrame:
        """Upsert `rows`, replacing all stored rows with the same key, and return them read back from storage.

        Rows that fail the `keep` predicate act as deletes. Columns prefixed with an underscore are returned but left
        out of the table schema. Set `is_dealt` to skip the shuffle for a batch already repartitioned to `task_count`.
        """
        if self.has_label(label):
            return self.batch(label)
        version = self.next_version
        columns = _get_persisted_schema(rows.schema).names
        affected_partitions = set()
        inserts_df = rows
        unpartitioned_dfs = []
        partitioned_dfs = []
        if self.exists or keep is not None or columns != rows.columns:
            batch_df = (self.folder / version / "batch").write_parquet(
                rows, compression=_CODEC
            )
            inserts_df = (batch_df if keep is None else batch_df.filter(keep)).select(
                *columns
            )
            if self._paths and (
                affected_partitions := self._partitioning.matching(
                    self._paths, batch_df
                )
            ):
                unpartitioned_dfs, partitioned_dfs = self._not_replaced(
                    affected_partitions, batch_df.select(*self.key)
                )
        (partitioned_dfs if is_dealt else unpartitioned_dfs).insert(0, inserts_df)
        self._write(
            version,
            unpartitioned_dfs,
            partitioned_dfs,
            rows.schema,
            label,
            rewritten=affected_partitions,
        )
        return self.batch()

    def unused_folders(self) -> list[str]:
        """List the paths of superseded and uncommitted versions, which are safe to delete once the writer finishes."""
        live_versions = {
            self.version,
            *(
                path.partition("/")[0]
                for paths in self._paths.values()
                for path in paths
            ),
        }
        return [
            (self.folder / name).path
            for name in self.folder.entries()
            if name.isdigit() and name not in live_versions
        ]

    def _is_large(self, partition: str) -> bool:
        if (path := self._paths[partition][-1]) not in self._file_sizes:
            self._file_sizes[path] = (self.folder / path).mean_file_size()
        return self._file_sizes[path] >= MIN_COPIED_FILE_BYTES

    def _not_replaced(
        self, partitions: set[str], keys_df: DataFrame
    ) -> tuple[list[DataFrame], list[DataFrame]]:
        """Return the rows in `partitions` with no match in `keys_df`, as (anti-joined rows, rows that skip the join)."""
        large_partitions = set(filter(self._is_large, partitions))
        candidates_df = self._read(partitions - large_partitions)
        passthrough_dfs = []
        if large_partitions:
            prefilter = build_key_prefilter(keys_df, self.key, by_month=True)
            stored_df = self._read(large_partitions)
            candidates_df = candidates_df.unionByName(prefilter(stored_df))
            passthrough_dfs = [prefilter.rest(stored_df)]
        return [
            candidates_df.join(keys_df.distinct(), self.key, "left_anti")
        ], passthrough_dfs

    def _read(self, partitions: Collection[str]) -> DataFrame:
        if not self.exists:
            if self._declared_schema:
                return create_small_dataframe(
                    self.folder.spark, [], self._declared_schema
                )
            raise FileNotFoundError(f"no table has been written to {self.folder.path}")
        schema = _get_persisted_schema(
            StructType.fromJson(self._markers[self.version]["schema"])
        )
        paths = [
            (self.folder / path).path
            for name in sorted(partitions)
            for path in self._paths[name]
        ]
        return self.folder.spark.read.schema(schema).parquet(*paths)

    def _write(
        self,
        version: str,
        unpartitioned_dfs: Sequence[DataFrame],
        partitioned_dfs: Sequence[DataFrame],
        schema: StructType,
        label: str | None,
        rewritten: Collection[str] = (),
        appends: bool = False,
    ) -> None:
        """Write and commit a version, rebalancing `unpartitioned_dfs` and writing `partitioned_dfs` with no shuffle."""
        target = self.folder / version / "rows"
        partition_expr = self._partitioning.name()
        dfs = [df.withColumn(_PARTITION, partition_expr) for df in partitioned_dfs]
        if unpartitioned_dfs:
            # Rebalancing writes a small partition as one file and splits a large one across many tasks.
            combined_df = reduce(DataFrame.unionByName, unpartitioned_dfs)
            dfs.append(
                combined_df.withColumn(_PARTITION, partition_expr).hint(
                    "rebalance", _PARTITION
                )
            )
        output_df = reduce(DataFrame.unionByName, dfs).select(
            *map(quoted, _get_persisted_schema(schema).names), _PARTITION
        )
        target.save_parquet(
            output_df.sortWithinPartitions(_PARTITION, *self.key),
            [_PARTITION],
            compression=_CODEC,
        )
        for empty_partition in set(rewritten) - set(_list_partitions(target)):
            (target / f"{_PARTITION}={empty_partition}").create()
        marker = _build_initial_marker(schema) | {
            "label": label,
            "appends": appends,
            "partitioning": asdict(self._partitioning),
        }
        self.folder.publish(version, marker)
        self._count_in(version, marker)

    def _count_in(self, version: str, marker: dict) -> None:
        self._markers[version], self._labelled[marker["label"]] = marker, version
        if not marker["partitioning"]:
            self._paths = {"": [version]}
            return
        for name in _list_partitions(self.folder / version / "rows"):
            existing_paths = self._paths.get(name, []) if marker["appends"] else []
            self._paths[name] = [*existing_paths, f"{version}/rows/{_PARTITION}={name}"]


def _list_partitions(folder: Folder) -> list[str]:
    return [
        name.partition("=")[2]
        for name in folder.entries()
        if name.startswith(f"{_PARTITION}=")
    ]


def _get_persisted_schema(schema: StructType) -> StructType:
    return StructType([field for field in schema if not field.name.startswith("_")])


def _build_initial_marker(schema: StructType) -> dict:
    return {"schema": schema.jsonValue(), "label": None, "partitioning": None}


def is_newer_than_stored(sequence_col: str) -> Column:
    """Test whether `sequence_col` exceeds its stored value, or either is null. Use after `Table.with_stored`."""
    return coalesce(col(sequence_col) > col(f"stored.{sequence_col}"), lit(True))


def add_stored_counts(*count_cols: str) -> dict[str, Column]:
    """Return expressions that add each column to its stored value. Use after `Table.with_stored`."""
    return {name: col(name) + coalesce(f"stored.{name}", lit(0)) for name in count_cols}


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of any table written by a job."""
    return Table(Folder(spark, str(path))).read()


def write_table(folder: Folder, rows: DataFrame) -> DataFrame:
    """Overwrite a table with `rows`, without repartitioning, and return them read back. It cannot be upserted later."""
    version = folder.next_version()
    written_df = (folder / version).write_parquet(rows)
    folder.publish(version, _build_initial_marker(rows.schema))
    return written_df


def write_tables(
    folder: Folder, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Run `write_table` concurrently for several tables, writing each to a subfolder named after it."""
    writes = (partial(write_table, folder / name, df) for name, df in tables.items())
    return dict(zip(tables, run_concurrently(folder.spark, writes), strict=True))
