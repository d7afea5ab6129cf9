"""Tables published together, freed and updated in buckets, also when a run fails on the way."""

import os

import pytest
from pyspark.sql import functions as F

from govtables import jobs
from govtables.operators.upsert import read_buckets, upsert_buckets
from govtables.plans import governance_refresh as refresh
from govtables.plans import loading
from govtables.sources.snapshots import SnapshotStore
from govtables.sources.tables import read_table
from govtables.streaming import batches
from tests.helpers import assert_same


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "n int")


def test_a_release_moves_all_its_tables_at_once(spark, scratch):
    store = SnapshotStore(spark, scratch)
    assert store.released("both") == {}
    store.release("both", {name: store.write(name, numbers(spark, 1)) for name in "ab"})
    store.write("a", numbers(spark, 2))  # published alone: no part of the release
    assert {name: rows_of(t) for name, t in store.released("both").items()} == {"a": [(1,)], "b": [(1,)]}
    later = SnapshotStore(spark, scratch)
    later.release("both", {name: later.write(name, numbers(spark, 3)) for name in "ab"})
    assert {name: rows_of(t) for name, t in store.released("both").items()} == {"a": [(3,)], "b": [(3,)]}


def test_cleanup_spares_what_readers_use(spark, scratch):
    SnapshotStore(spark, scratch).write("t", numbers(spark, 0))
    store = SnapshotStore(spark, scratch)
    paths = [store.write("t", numbers(spark, n)) for n in (1, 2, 3)]
    store.release("pinned", {"t": paths[0]})
    with pytest.raises(Exception):
        store.write("t", numbers(spark, 4).select(F.raise_error(F.lit("lost on the way"))))
    store.write("t", numbers(spark, 5))
    assert store.cleanup("t", keep=2) == [3, 5]  # superseded, and left by the failed write
    assert store.versions("t") == [1, 2, 4, 6]  # 1 is another run's, 2 belongs to the release
    assert rows_of(store.read("t")) == [(5,)] and rows_of(store.released("pinned")["t"]) == [(1,)]
    assert store.cleanup("t", keep=2) == []
    with pytest.raises(ValueError):
        store.cleanup("t", keep=0)


def test_years_are_published_and_all_but_the_newest_freed(spark, sf001):
    reviews = read_table(spark, sf001, "reviews")
    expected = reviews.groupBy(F.year("audit_created_date_time").alias("y")).count().orderBy("y").collect()
    got = [tuple(r) for r in jobs.snapshot_cleanup(spark, sf001, keep=3).orderBy("snapshot_no").collect()]
    last = len(expected)
    assert got == [(i, y, n, i > last - 3) for i, (y, n) in enumerate(expected, 1)]


def test_refresh_publishes_current_tables_and_their_reports(spark, sf0001, scratch, monkeypatch):
    names = ["submissions", "ref_records", "tasks", *refresh.CONFORMED, "people", "task_assignments"]
    raw = {name: read_table(spark, sf0001, name) for name in names}
    too_long = raw["reviews"].limit(1).withColumn("dsr_title", F.repeat(F.lit("x"), 501))
    raw["reviews"] = raw["reviews"].union(too_long)
    store = SnapshotStore(spark, scratch)

    def run():
        return {r.table_name: tuple(r)[1:] for r in refresh.refresh_governance(store, raw).collect()}

    summary, tables = run(), store.released(refresh.RELEASE)
    before = {name: rows_of(t) for name, t in tables.items()}
    assert {name: own[2] for name, own in summary.items()} == {name: len(rows) for name, rows in before.items()}
    assert summary["DSR_VIEW"][:2] == summary["TASK_DETAILS"][:2] == (None, None)
    for name in set(summary) - {"DSR_VIEW", "TASK_DETAILS"}:
        assert summary[name][0] == raw[name].count()
        if name in refresh.CURRENT:
            (key,), _ = refresh.CURRENT[name]
            assert tables[name].select(key).distinct().count() == summary[name][2]
    broken = store.read("reviews_quarantine").collect()
    assert len(broken) == summary["reviews"][1] and ["length:dsr_title"] in [r.broken_rules for r in broken]

    def fails(*_):
        raise RuntimeError("lost on the way")

    with monkeypatch.context() as m:
        m.setattr(refresh, "build_task_report", fails)
        with pytest.raises(RuntimeError):
            run()
    assert {name: rows_of(t) for name, t in store.released(refresh.RELEASE).items()} == before
    assert run() == summary


def test_a_crash_between_buckets_and_pointer_loses_no_row(spark, scratch, monkeypatch):
    store, schema = SnapshotStore(spark, scratch), spark.createDataFrame([], "k int, v int").schema

    def put(*rows):
        def merge(both):
            return both.groupBy("k").agg(F.max("v").alias("v"))

        upsert_buckets(store, "t", spark.createDataFrame(rows, schema), ["k"], merge, 4, schema)

    put(*[(k, 0) for k in range(20)])
    put((3, 1), (4, 1))
    expected = [(k, int(k in (3, 4))) for k in range(20)]
    assert sorted(read_buckets(store, "t", schema).collect()) == expected
    with monkeypatch.context() as m:
        m.setattr(SnapshotStore, "point", lambda *_: (_ for _ in ()).throw(RuntimeError("lost")))
        with pytest.raises(RuntimeError):
            put((3, 2), (5, 2))
    assert sorted(read_buckets(store, "t", schema).collect()) == expected
    put((3, 2), (5, 2))
    put((6, 3))
    changed = {3: 2, 4: 1, 5: 2, 6: 3}
    assert sorted(read_buckets(SnapshotStore(spark, scratch), "t", schema).collect()) == [(k, changed.get(k, 0)) for k in range(20)]


def test_a_load_after_the_stream_adds_nothing(spark, sf001, scratch):
    store = SnapshotStore(spark, os.path.join(scratch, "shared"))
    streamed = batches.batch_stream_load(spark, sf001, store)
    assert streamed.count() > 0
    assert jobs.incremental_load(spark, sf001, store.root).count() == 0


def test_a_stream_after_a_load_continues_at_its_marks(spark, sf001, scratch):
    store = SnapshotStore(spark, scratch)
    loaded = jobs.incremental_load(spark, sf001, scratch)
    paths = {r.path for r in loaded.select("path").distinct().collect()}
    assert paths and not paths & {r.path for r in batches.batch_stream_load(spark, sf001, store).collect()}


def test_identity_keys_follow_the_given_maximum(spark, sf001, scratch):
    plain = jobs.incremental_load(spark, sf001, os.path.join(scratch, "a"))
    raised = jobs.incremental_load(spark, sf001, os.path.join(scratch, "b"), existing_max=500)
    assert_same(raised.withColumn("user_id", F.col("user_id") - 500), plain.columns, [tuple(r) for r in plain.collect()])
    assert loading.read_users(SnapshotStore(spark, os.path.join(scratch, "b"))).agg(F.min("user_id")).first()[0] == 501


def test_repair_adds_lost_rows_once_and_keeps_identities_apart(spark, sf0001, scratch):
    jobs.incremental_load(spark, sf0001, store_root=scratch)
    store = SnapshotStore(spark, scratch)
    loaded = loading.read_users(store).count()
    added = jobs.load_repair(spark, sf0001, store_root=scratch).count()
    users = loading.read_users(store)
    assert added > 0 and users.count() == loaded + added == users.select("target", "user_id").distinct().count()
    assert jobs.load_repair(spark, sf0001, store_root=scratch).isEmpty()
