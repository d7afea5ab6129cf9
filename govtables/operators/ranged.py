"""Numbered tables whose numbers survive small changes.

A row number depends on every row before it, so one added row would mean
writing the whole table again.  Here the table is kept in ranges of its key.
Rows store only their rank inside their range, and readers add the number of
rows in the ranges below.  A change rewrites the ranges that hold changed keys;
all others keep their files, although their rows get new numbers.

The list of ranges is the only thing that passes through Spark's driver: one
entry for about ``range_rows`` rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from govtables.operators.numbering import number_rows
from govtables.sources.snapshots import SnapshotStore

#: Rows that one task sorts while ranks are given.
TASK_ROWS = 100_000
#: A range is divided into at most this many at once; larger ones go on when they change again.
MOST_PIECES = 10_000
LOWEST = -(1 << 63)
RANGE_SCHEMA = "range_id bigint, low bigint, row_count bigint, path string"


class KeyRange(NamedTuple):
    """Keys from ``low`` up to the next range, and the folder of their rows (None without rows)."""

    range_id: int
    low: int
    row_count: int
    path: str | None


def locate(df: DataFrame, key: str, ranges: Sequence[KeyRange]) -> DataFrame:
    """``df`` with the ``range_id`` of each row's integer ``key``, found by binary search."""
    ordered = sorted(ranges, key=lambda r: r.low)
    splits = [float("-inf"), *(float(r.low) for r in ordered), float("inf")]
    found = Bucketizer(splits=splits, inputCol=key, outputCol="__place").transform(df)
    places = df.sparkSession.createDataFrame(
        [(float(i), r.range_id) for i, r in enumerate(ordered, 1)], "__place double, range_id bigint"
    )
    return found.join(F.broadcast(places), "__place").drop("__place")


def replace_rows(
    store: SnapshotStore,
    table: str,
    ranges: Sequence[KeyRange],
    keys: DataFrame | None,
    fresh: DataFrame,
    order_by: Sequence[str],
    range_rows: int,
) -> list[KeyRange]:
    """Put ``fresh`` in place of all rows that have one of ``keys``; returns the new list of ranges.

    ``order_by`` starts with the key, an integer that is never NULL.  Without
    ``keys`` the whole table is replaced.  Ranges of more than twice
    ``range_rows`` rows are divided between keys; one key's rows always share a
    range, which many tasks sort and write.  Readers of the old list aren't
    disturbed, as the rows go to a new folder.
    """
    key, spark = order_by[0], store.spark
    if keys is None:
        touched, rows = [KeyRange(0, LOWEST, 0, None)], fresh
        ranges = touched
    else:
        hit = {r.range_id for r in locate(keys, key, ranges).select("range_id").distinct().collect()}
        touched = [r for r in ranges if r.range_id in hit]
        held = [f"{store.root}/{r.path}" for r in touched if r.path]
        rows = fresh
        if held:
            rows = spark.read.schema(fresh.schema).parquet(*held).join(keys, key, "left_anti").unionByName(fresh)
    if not touched:
        return list(ranges)
    rows = rows.checkpoint()
    next_id = max(r.range_id for r in ranges) + 1
    divided = _divide(rows, key, touched, next_id, range_rows)
    located = locate(rows, key, divided)
    counts = _counts(located)
    folder = f"{table}/{uuid.uuid4().hex}"
    if counts:
        ranked = number_rows(
            located, order_by, name="rank", partition_by=["range_id"], stable_input=True,
            num_partitions=max(2, -(-sum(counts.values()) // TASK_ROWS)),
        )
        store.write_part(f"{store.root}/{folder}", ranked.withColumn("part", F.col("range_id")).hint("rebalance", "part"), "part")
    written = [
        r._replace(row_count=counts.get(r.range_id, 0), path=f"{folder}/part={r.range_id}" if r.range_id in counts else None)
        for r in divided
    ]
    return sorted([r for r in ranges if r not in touched] + written, key=lambda r: r.low)


def _counts(located: DataFrame) -> dict[int, int]:
    return {r[0]: r[1] for r in located.groupBy("range_id").count().collect()}


def _divide(rows: DataFrame, key: str, ranges: list[KeyRange], next_id: int, range_rows: int) -> list[KeyRange]:
    """``ranges`` with those that became too large cut at quantiles of their keys."""
    located = locate(rows, key, ranges)
    pieces = {i: min(MOST_PIECES, -(-n // range_rows)) for i, n in _counts(located).items() if n > 2 * range_rows}
    if not pieces:
        return ranges
    most = max(pieces.values())
    quantiles = F.percentile_approx(key, [i / most for i in range(1, most)], 10 * most)
    cuts = located.where(F.col("range_id").isin(list(pieces))).groupBy("range_id").agg(quantiles.alias("cuts")).collect()
    out = list(ranges)
    known = {float(r.low) for r in ranges}
    for range_id, values in cuts:
        n = pieces[range_id]
        for low in sorted({values[round(most * i / n) - 1] for i in range(1, n)}):
            if float(low) not in known:  # ranges are told apart as floating point numbers
                known.add(float(low))
                out.append(KeyRange(next_id, low, 0, None))
                next_id += 1
    return out


def read_numbered(store: SnapshotStore, ranges: Sequence[KeyRange], schema: T.StructType, name: str) -> DataFrame:
    """All rows with their gap-free number ``name``, from 1 in the order they were ranked in."""
    bases, below = [], 0
    for r in sorted(ranges, key=lambda r: r.low):
        bases.append((r.range_id, below))
        below += r.row_count
    paths = [f"{store.root}/{r.path}" for r in ranges if r.path]
    stored = T.StructType([*schema.fields, T.StructField("range_id", T.LongType()), T.StructField("rank", T.LongType())])
    rows = store.spark.read.schema(stored).parquet(*paths) if paths else store.spark.createDataFrame([], stored)
    below_each = store.spark.createDataFrame(bases, "range_id bigint, below bigint")
    return rows.join(F.broadcast(below_each), "range_id").select(
        (F.col("below") + F.col("rank")).alias(name), *schema.fieldNames()
    )
