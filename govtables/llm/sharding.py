"""A uniform shuffle of a table into shards of exact sizes.

Which rows go where is drawn before any row moves.  The *communication matrix*
says how many rows each input partition sends to each shard: a multivariate
hypergeometric draw, so it is distributed as if all rows had been permuted
together.  Each partition permutes its rows' destinations locally, the rows are
exchanged once, and each shard is permuted again.  Shards may be larger than a
task should hold, so their rows are ordered in slices of a random key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from govtables.llm.tables import corpus_table


def communication_matrix(counts: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Rows that each of the partitions, of ``counts`` rows, sends to each of ``shards``.

    Column sums are the shard sizes, which differ by one at most.
    """
    random = np.random.default_rng(seed)
    total = int(counts.sum())
    room = np.full(shards, total // shards)
    room[: total % shards] += 1
    matrix = np.zeros((len(counts), shards), np.int64)
    for i, count in enumerate(counts):
        matrix[i] = deal(random, room, int(count))
        room -= matrix[i]
    return matrix


def deal(random: np.random.Generator, room: np.ndarray, count: int) -> np.ndarray:
    """How many of ``count`` places, drawn from all without replacement, lie in each shard's ``room``.

    Taking every place with the same chance gives a uniform choice of nearly
    as many.  Places drawn from those taken, or from the rest, make up for the
    difference, which grows with the square root of ``count`` only.
    """
    if not count:
        return np.zeros_like(room)
    taken = random.binomial(room, min(1.0, count / room.sum()))
    extra = int(taken.sum()) - count
    return taken - _distinct_places(random, taken, extra) if extra > 0 else taken + _distinct_places(random, room - taken, -extra)


def _distinct_places(random: np.random.Generator, room: np.ndarray, count: int) -> np.ndarray:
    ends, places = room.cumsum(), np.zeros(0, np.int64)
    while len(places) < count:
        places = np.unique(np.append(places, random.integers(0, ends[-1], count - len(places))))
    return np.bincount(np.searchsorted(ends, places, side="right"), minlength=len(room))


def _draw(row: np.ndarray, seed: int, partition: int) -> tuple[np.ndarray, np.ndarray]:
    """Shard and random key of each row of a partition, in the order of its rows."""
    random = np.random.default_rng([seed, partition])
    shards = random.permutation(np.repeat(np.arange(len(row)), row))
    return shards, random.integers(0, 1 << 62, len(shards))


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0, slice_rows: int = 200_000) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, its gapless place there.

    ``rows`` must come in the same partitions and order each time it is read,
    as tables in files do; checkpoint anything else first.  A partition that
    has changed fails the job.  Columns named ``shard`` or ``slot`` are replaced.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    partitions = rows.select(F.spark_partition_id().alias("partition")).groupBy("partition").count().toPandas()
    counts = np.zeros(partitions["partition"].max() + 1 if len(partitions) else 0, np.int64)
    counts[partitions["partition"]] = partitions["count"]
    matrix = communication_matrix(counts, shards, seed)
    slices = max(1, -(-int(counts.sum()) // (shards * slice_rows)))
    width = -(-(1 << 62) // slices)
    # a few numbers per partition and per slice, never rows
    sent = spark.sparkContext.broadcast(matrix)

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for partition in batch.column(0).to_pylist():
                shard, key = _draw(sent.value[partition], seed, partition)
                place, count = np.unique(shard * slices + key // width, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(count)], ["place", "n"])

    drawn = spark.range(len(counts)).mapInArrow(sizes, "place bigint, n bigint").groupBy("place").sum("n").toPandas()
    inside = np.zeros(shards * slices, np.int64)
    inside[drawn["place"]] = drawn["sum(n)"]
    inside = inside.reshape(shards, slices)
    before = spark.sparkContext.broadcast((inside.cumsum(axis=1) - inside).ravel())

    names = rows.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)

    def address(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, at = TaskContext.get().partitionId(), 0
        own = sent.value[partition] if partition < len(sent.value) else np.zeros(shards, np.int64)
        shard, key = _draw(own, seed, partition)
        for batch in batches:
            end = at + batch.num_rows
            if end > len(shard):
                raise RuntimeError("the rows' partitions have changed since they were counted")
            place = shard[at:end] * slices + key[at:end] // width
            added = [pa.array(place), pa.array(key[at:end]), pa.array(before.value[place])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*names, "__place", "__key", "__before"])
            at = end
        if at != len(shard):
            raise RuntimeError("the rows' partitions have changed since they were counted")

    sent_rows = rows.mapInArrow(address, f"{schema}, __place bigint, __key bigint, __before bigint")
    again = F.row_number().over(Window.partitionBy("__place").orderBy("__key"))
    return sent_rows.select(
        *[f"`{n}`" for n in names],
        F.expr(f"cast(__place div {slices} as int)").alias("shard"),
        (F.col("__before") + again - 1).alias("slot"),
    )


def document_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Every document's shard and slot, with the size and checksum of its text."""
    placed = shuffle_into_shards(corpus_table(spark, root, "documents"), shards)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
