"""Keyed upserts into snapshot tables.

Parquet has no MERGE.  ``upsert`` reads the published snapshot, unions the
change batch, keeps the latest row per key (``latest_per_key``: an
aggregate, so the order of batches and repeats does not matter), and writes
the result as the next snapshot; readers keep seeing the previous snapshot
until the new one commits.  ``upsert_buckets`` is for streams, where a
replayed batch is harmless: it writes only the hash buckets a batch touches, so
its cost follows the batch rather than the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from govtables.operators.latest import latest_per_key
from govtables.sources.snapshots import SnapshotStore


def merge_latest(current: DataFrame | None, changes: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The table after applying ``changes``: latest row per key wins."""
    both = changes if current is None else current.unionByName(changes.select(*current.columns))
    return latest_per_key(both, key, order)


def upsert(store: SnapshotStore, table: str, changes: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Apply ``changes`` to ``table`` and return the newly published snapshot."""
    current = store.read(table, schema=changes.schema)
    merged = merge_latest(current, changes, key, order)
    path = store.write(table, merged)
    return store.spark.read.schema(changes.schema).parquet(path)


def upsert_buckets(
    store: SnapshotStore,
    table: str,
    changes: DataFrame,
    key: Sequence[str],
    merge: Callable[[DataFrame], DataFrame],
    buckets: int,
    schema: T.StructType,
) -> None:
    """Upsert ``changes`` into a table kept in hash buckets of ``key``.

    Only the buckets the changes fall in are read, merged (``merge`` gets the
    union of their current rows and the changes, and must be idempotent) and
    written, to a new folder; then a pointer moves readers to the new buckets
    at once.  A run that dies before that leaves the old ones in use, whole.
    Large buckets are written by several tasks.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in key]), F.lit(buckets)).cast("int")
    keyed = changes.select(schema.fieldNames())
    touched = [str(r[0]) for r in keyed.select(bucket).distinct().collect()]  # at most `buckets` values
    if not touched:
        return
    held = store.pointed(table)
    old = [held[b] for b in touched if b in held]
    if old:
        keyed = store.spark.read.schema(schema).parquet(*[f"{store.root}/{path}" for path in old]).unionByName(keyed)
    folder = f"{table}/{uuid.uuid4().hex}"
    merged = merge(keyed).withColumn("bucket", bucket).hint("rebalance", "bucket")
    store.write_part(f"{store.root}/{folder}", merged, "bucket")
    store.point(table, held | {b: f"{folder}/bucket={b}" for b in touched})
    store.retire(table, [f"{store.root}/{path}" for path in old])


def read_buckets(store: SnapshotStore, table: str, schema: T.StructType) -> DataFrame:
    """Read a bucketed table written by ``upsert_buckets`` (empty if absent)."""
    paths = [f"{store.root}/{path}" for path in store.pointed(table).values()]
    return store.spark.read.schema(schema).parquet(*paths) if paths else store.spark.createDataFrame([], schema)
