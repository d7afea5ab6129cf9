"""Streaming jobs equal their batch definitions, across micro-batches and restarts."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from govtables.operators.latest import latest_reviews
from govtables.sources.snapshots import SnapshotStore
from govtables.sources.tables import read_table
from govtables.streaming import batches, changes


def _split(spark, src_root, name, out_root, parts):
    """Write a raw table as several files of a folder, to drive several micro-batches."""
    df = read_table(spark, src_root, name)
    df.repartition(parts).write.parquet(os.path.join(out_root, f"{name}.parquet"))


def test_review_stream_over_many_batches_and_restart(spark, sf001, scratch):
    feed_root = os.path.join(scratch, "feed")
    _split(spark, sf001, "reviews", feed_root, 4)
    store = SnapshotStore(spark, os.path.join(scratch, "store"))
    ckpt = os.path.join(scratch, "ckpt")
    got = changes.review_change_stream(spark, feed_root, store, checkpoint=ckpt, max_files_per_trigger=1)
    want = latest_reviews(read_table(spark, sf001, "reviews"))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
    # a restart over the same checkpoint consumes nothing new and changes nothing
    again = changes.review_change_stream(spark, feed_root, store, checkpoint=ckpt, max_files_per_trigger=1)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in want.collect())
    # replaying every batch from scratch into the same table is harmless
    replay = changes.review_change_stream(spark, feed_root, store, checkpoint=os.path.join(scratch, "ckpt2"))
    assert sorted(tuple(r) for r in replay.collect()) == sorted(tuple(r) for r in want.collect())


def test_status_stream_counts_every_row(spark, sf001, scratch):
    feed_root = os.path.join(scratch, "feed")
    _split(spark, sf001, "task_assignments", feed_root, 3)
    store = SnapshotStore(spark, os.path.join(scratch, "store"))
    got = changes.assignment_status_stream(spark, feed_root, store, max_files_per_trigger=1)
    raw = read_table(spark, sf001, "task_assignments")
    want = raw.groupBy(F.to_date("assigned_date_time").alias("day"), F.lower(F.trim("status")).alias("status")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")
    )
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_batch_stream_is_split_invariant(spark, sf001, scratch):
    whole = batches.batch_stream_load(spark, sf001, SnapshotStore(spark, os.path.join(scratch, "a")))
    # the same listing arriving in three files, in modified_at order
    feed_root = os.path.join(scratch, "feed")
    df = read_table(spark, sf001, "batch_files")
    for name in ["load_requests", "load_marks"]:
        read_table(spark, sf001, name).write.parquet(os.path.join(feed_root, f"{name}.parquet"))
    ordered = df.withColumn("bucket", F.ntile(3).over(Window.orderBy("modified_at", "path")))
    out = os.path.join(feed_root, "batch_files.parquet")
    for b in (1, 2, 3):
        ordered.where(F.col("bucket") == b).drop("bucket").coalesce(1).write.mode("append").parquet(out)
    split = batches.batch_stream_load(spark, feed_root, SnapshotStore(spark, os.path.join(scratch, "b")),
                                      max_files_per_trigger=1)
    assert sorted(tuple(r) for r in split.collect()) == sorted(tuple(r) for r in whole.collect())


def test_batch_redone_after_crash_between_writes(spark, sf001, scratch, monkeypatch):
    from govtables.sources.snapshots import SnapshotStore as Store

    whole = batches.batch_stream_load(spark, sf001, SnapshotStore(spark, os.path.join(scratch, "a")))
    store = SnapshotStore(spark, os.path.join(scratch, "b"))
    original = Store.write

    def crash_before_state(self, name, df, partition_by=None):
        if name == batches.STATE and self.exists(batches.SEEN):
            raise RuntimeError("driver lost before the state was published")
        return original(self, name, df, partition_by)

    ckpt = os.path.join(scratch, "ckpt")
    monkeypatch.setattr(Store, "write", crash_before_state)
    try:
        batches.batch_stream_load(spark, sf001, store, checkpoint=ckpt)
    except Exception:
        pass
    monkeypatch.setattr(Store, "write", original)
    again = batches.batch_stream_load(spark, sf001, store, checkpoint=ckpt)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in whole.collect())


def test_later_call_loads_only_new_files(spark, sf001, scratch):
    whole = batches.batch_stream_load(spark, sf001, SnapshotStore(spark, os.path.join(scratch, "a")))
    feed_root = os.path.join(scratch, "feed")
    for name in ["load_requests", "load_marks"]:
        read_table(spark, sf001, name).write.parquet(os.path.join(feed_root, f"{name}.parquet"))
    ordered = read_table(spark, sf001, "batch_files").withColumn(
        "part", F.ntile(2).over(Window.orderBy("modified_at", "path"))
    )
    store = SnapshotStore(spark, os.path.join(scratch, "b"))
    for part in (1, 2):  # the second half arrives after the first call has ended
        arrived = ordered.where(F.col("part") == part).drop("part").coalesce(1)
        arrived.write.mode("append").parquet(os.path.join(feed_root, "batch_files.parquet"))
        got = batches.batch_stream_load(spark, feed_root, store)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in whole.collect())
