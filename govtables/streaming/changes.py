"""Streaming upkeep of current tables from change feeds.

Each job reads a raw table as a file stream and applies every micro-batch with
``foreachBatch`` as a keyed upsert into a table.  The upserts are
idempotent (latest row per key, or the greatest running count per key), so a
micro-batch replayed after a failure leaves the same table; the stream's
checkpoint in the shared checkpoint folder records which files were consumed,
so a restart neither skips nor repeats input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from govtables.operators.latest import review_version_order
from govtables.operators.upsert import merge_latest, read_buckets, upsert_buckets
from govtables.sources.snapshots import SnapshotStore
from govtables.sources.tables import stream_table

CURRENT_REVIEWS = "reviews_current"
STATUS_COUNTS = "assignment_status_user_counts"


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def review_change_stream(spark: SparkSession, root: str, store: SnapshotStore, checkpoint: str | None = None,
                         max_files_per_trigger: int | None = None, buckets: int = 64) -> DataFrame:
    """Keep the current review table up to date from the review feed; returns it.

    The table is kept in ``buckets`` by a hash of ``dsr_id``.  A micro-batch
    reads and writes only the buckets its keys fall in, so its cost follows the
    batch, not the table.  Readers move to the new buckets together, once they
    are complete.  Merging is idempotent (latest version per key), so a batch
    replayed after a crash leaves the same table.
    """
    feed = stream_table(spark, root, "reviews", max_files_per_trigger)
    def apply(batch: DataFrame, batch_id: int) -> None:
        def merge(rows: DataFrame) -> DataFrame:
            return merge_latest(None, rows, ["dsr_id"], review_version_order())

        upsert_buckets(store, CURRENT_REVIEWS, batch, ["dsr_id"], merge, buckets, feed.schema)

    _run(feed.writeStream.foreachBatch(apply), checkpoint or f"{store.root}/_checkpoints/review-stream")
    return read_buckets(store, CURRENT_REVIEWS, feed.schema)


def assignment_status_stream(spark: SparkSession, root: str, store: SnapshotStore, checkpoint: str | None = None,
                             max_files_per_trigger: int | None = None, buckets: int = 64) -> DataFrame:
    """Daily assignment events per status from the assignment feed.

    The stream keeps a running count per (day, status, user) in its state
    store (no watermark: late rows still count).  Each micro-batch upserts the
    changed counts; the final report aggregates them per (day, status).
    """
    feed = stream_table(spark, root, "task_assignments", max_files_per_trigger)
    counts = feed.select(
        F.to_date("assigned_date_time").alias("day"), F.lower(F.trim("status")).alias("status"), "user_id"
    ).groupBy("day", "status", "user_id").count()

    schema = T.StructType([
        T.StructField("day", T.DateType()), T.StructField("status", T.StringType()),
        T.StructField("user_id", T.LongType()), T.StructField("count", T.LongType()),
    ])

    def merge(rows: DataFrame) -> DataFrame:
        # counts only grow, so the greatest count per key is the latest
        return rows.groupBy("day", "status", "user_id").agg(F.max("count").alias("count"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_buckets(store, STATUS_COUNTS, batch, ["day", "status", "user_id"], merge, buckets, schema)

    _run(counts.writeStream.outputMode("update").foreachBatch(apply), checkpoint or f"{store.root}/_checkpoints/status-stream")
    table = read_buckets(store, STATUS_COUNTS, schema)
    return table.groupBy("day", "status").agg(
        F.sum("count").cast("long").alias("events"), F.count("user_id").alias("users")
    )
