"""Persistent result cache, keyed by the parameters that produced each result."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from tickloom.folders import Folder

logger = logging.getLogger(__name__)

# When `true`, a snapshot is verified with a full scan before every reuse.
VERIFY_SNAPSHOTS_KEY = "spark.tickloom.verifySnapshots"


def get_or_create_snapshot(
    cache: Folder, identity: str, df: DataFrame, force_refresh: bool = False
) -> DataFrame:
    """Return the snapshot for the cache key `identity`.

    `df` is computed and written only on a forced refresh, or if the snapshot is missing, partial, empty or unreadable.
    """
    folder = cache / _hash_cache_key(identity)
    if (
        not force_refresh
        and (marker := folder.last_published())
        and _has_all_files(folder, marker)
    ):
        cached_df = (folder / marker["version"]).read_parquet(df.schema)
        if _is_readable(folder, marker["version"], cached_df):
            return cached_df
    version = folder.next_version()
    written_df = (folder / version).write_parquet(df)
    folder.publish(version, {"version": version, "bytes": (folder / version).size()})
    return written_df


def remembered(
    cache: Folder,
    identity: str,
    compute: Callable[[], str],
    force_refresh: bool = False,
) -> str:
    """Return the value for the cache key `identity`, computing it only on a cache miss or a forced refresh."""
    folder = cache / "values" / _hash_cache_key(identity)
    if not force_refresh and (marker := folder.last_published()):
        return marker["value"]
    version, value = folder.next_version(), compute()
    try:
        folder.publish(version, {"value": value})
    except Py4JJavaError:
        # Jobs with different snapshots can share a value, so a concurrent job may have published it first.
        if not (folder / f"{version}.json").exists():
            raise
    return value


def _hash_cache_key(identity: str) -> str:
    return uuid.uuid5(uuid.NAMESPACE_OID, identity).hex


def _has_all_files(folder: Folder, marker: dict) -> bool:
    return (
        marker.get("version") in folder.entries()
        and (folder / marker["version"]).size() == marker["bytes"]
    )


def _is_readable(folder: Folder, version: str, df: DataFrame) -> bool:
    """Check that a snapshot has a readable first row. Scan it fully if configured, or if a file postdates its marker.

    Otherwise, corruption that changes neither file sizes nor mtimes is left to checksums, which fail the reading job.
    """
    verify_enabled = (
        folder.spark.conf.get(VERIFY_SNAPSHOTS_KEY, "false").lower() == "true"
    )
    try:
        if (
            verify_enabled
            or (folder / version).last_modified()
            > (folder / f"{version}.json").last_modified()
        ):
            df.write.format("noop").mode("append").save()
        return not df.isEmpty()
    except (PySparkException, Py4JJavaError):
        logger.warning(
            "the snapshot in %s is unreadable and will be rebuilt", folder.path
        )
        return False
