"""Utilities for Hadoop-compatible file systems and intermediate results. This module never deletes files."""

from __future__ import annotations

import itertools
import json
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

# Subfolder for intermediate results, which are safe to expire once the session that wrote them has ended.
SCRATCH_DIR_NAME = "tickloom-scratch"


@dataclass(frozen=True)
class Folder:
    """A path accessed through the session's Hadoop file system and credentials."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self):
        context = self.spark.sparkContext
        path = getattr(context._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(context._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        fs, path = self._resolve()
        return fs.isFile(path)

    def entries(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        fs, path = self._resolve()
        return (
            sorted(entry.getPath().getName() for entry in fs.listStatus(path))
            if fs.exists(path)
            else []
        )

    def create(self) -> None:
        """Create the folder if it does not exist."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def size(self) -> int:
        """Return the total size of the folder in bytes."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def mean_file_size(self) -> float:
        """Return the mean size of the folder's files in bytes."""
        fs, path = self._resolve()
        summary = fs.getContentSummary(path)
        return summary.getLength() / max(summary.getFileCount(), 1)

    def last_modified(self) -> int:
        """Return the latest modification time (epoch milliseconds) of any file at or under this path, or 0 if none."""
        fs, path = self._resolve()
        files, latest_mtime = fs.listFiles(path, True), 0
        while files.hasNext():
            latest_mtime = max(latest_mtime, files.next().getModificationTime())
        return latest_mtime

    def save_parquet(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        append: bool = False,
        **options,
    ) -> None:
        """Write `df` as Parquet to this folder, which must not already exist unless `append` is set."""
        # Disable dictionary encoding for doubles: they rarely repeat, and it takes as long as the rest of the write.
        encoding_options = {
            f"parquet.enable.dictionary#{name}": "false"
            for name, dtype in df.dtypes
            if dtype == "double"
        }
        writer = df.write.options(**encoding_options, **options)
        writer.parquet(
            self.path, "append" if append else "error", list(partition_by) or None
        )

    def write_parquet(
        self, df: DataFrame, partition_by: Sequence[str] = (), **options
    ) -> DataFrame:
        """Write `df` as Parquet to this folder, which must not already exist, and read it back."""
        self.save_parquet(df, partition_by, **options)
        return self.read_parquet(df.schema)

    def read_parquet(self, schema: StructType | str) -> DataFrame:
        """Read the Parquet files at this path with an explicit schema."""
        return self.spark.read.schema(schema).parquet(self.path)

    def next_version(self, latest_version: str | None = None) -> str:
        """Return the next version after all committed ones, skipping any used by uncommitted writes.

        Pass the latest committed version as `latest_version` to avoid listing an ever-growing folder.
        """
        latest_number = int(
            latest_version or max(self._described_versions(), default=0)
        )
        names = (f"{candidate:08d}" for candidate in itertools.count(latest_number + 1))
        return next(
            name
            for name in names
            if not ((self / name).exists() or (self / f"{name}.json").exists())
        )

    def publish(self, version: str, metadata: dict) -> None:
        """Commit a version by writing its metadata file next to it. Fails if another writer has already done so."""
        fs, path = (self / f"{version}.json")._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(bytearray(json.dumps(metadata), "utf-8"))
        finally:
            stream.close()

    def published(self) -> list[tuple[str, dict]]:
        """Return all committed versions with their metadata, oldest first."""
        return [
            (version, metadata)
            for version in self._described_versions()
            if (metadata := self._description(version))
        ]

    def last_published(self) -> dict | None:
        """Return the metadata of the latest committed version, if any. Truncated metadata files are skipped."""
        return next(
            filter(None, map(self._description, reversed(self._described_versions()))),
            None,
        )

    def _described_versions(self) -> list[str]:
        return [
            match[1]
            for name in self.entries()
            if (match := re.fullmatch(r"([0-9]+)\.json", name))
        ]

    def _description(self, version: str) -> dict | None:
        fs, path = (self / f"{version}.json")._resolve()
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except ValueError:
            return None
        except Py4JJavaError as error:
            # Other errors may be transient; swallowing them would make an older version look like the latest.
            if error.java_exception.getClass().getSimpleName() == "ChecksumException":
                return None
            raise
        finally:
            stream.close()


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or context.getCheckpointDir()
    if not path:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_CONF_KEY} to a folder that every executor can reach"
            )
        path = _get_local_temp_folder()
    return Folder(spark, path)


@cache
def _get_local_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='tickloom-')}"


def resolve_output_folder(spark: SparkSession, path: str | None = None) -> Folder:
    """Return the folder at `path`, defaulting to a unique subfolder of the shared folder."""
    return (
        Folder(spark, str(path))
        if path
        else get_shared_folder(spark) / f"tickloom-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` to `SCRATCH_DIR_NAME` in the shared folder and read it back, so plans can reuse the result.

    Unlike a cache, the copy survives executor loss and uses no memory after the job ends.
    """
    return (
        get_shared_folder(df.sparkSession) / SCRATCH_DIR_NAME / uuid.uuid4().hex
    ).write_parquet(df, partition_by)


@contextmanager
def while_cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
