"""Snapshot tables, schema evolution, conforming and the batch manifest."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from govtables.operators.constraints import conform
from govtables.plans import loading as ld
from govtables.plans.task_analytics import approx_task_users
from govtables.plans.review_analytics import deployment_delay_quantiles
from govtables.operators.latest import latest_reviews
from govtables.functions import fractional_days_between
from govtables.schemas import SPECS
from govtables.sources import manifest
from govtables.sources.snapshots import SnapshotStore
from govtables.sources.tables import read_table
from tests.helpers import frame


def test_failed_write_keeps_the_published_snapshot(spark, scratch):
    store = SnapshotStore(spark, scratch)
    store.write("t", spark.range(3))
    bad = spark.range(5).withColumn("x", F.when(F.col("id") == 4, F.raise_error(F.lit("boom"))).otherwise(1))
    with pytest.raises(Exception):
        store.write("t", bad)
    assert store.read("t").count() == 3
    store.write("t", spark.range(7))
    assert store.read("t").count() == 7


def test_add_column_without_rewriting(spark, scratch):
    store = SnapshotStore(spark, scratch)
    old = spark.createDataFrame([(1, "Closed")], "submission_id long, submission_status string")
    path = store.write("submissions", old)
    files_before = sorted(os.listdir(path))
    assert store.add_column("submissions", "dsr_acknowledged", T.StringType())
    assert not store.add_column("submissions", "dsr_acknowledged", T.StringType())
    store.append("submissions", spark.createDataFrame([(2, "Approved", "Y")], "submission_id long, submission_status string, dsr_acknowledged string"))
    got = sorted(tuple(r) for r in store.read_declared("submissions").collect())
    assert got == [(1, "Closed", None), (2, "Approved", "Y")]
    assert set(files_before) <= set(os.listdir(path))


def test_conform_quarantines_and_rounds(spark):
    rows = [
        dict(id=1, dsr_id=1, is_active="1", association_date=dt.datetime(2024, 1, 1, 0, 0, 0, 500000)),
        dict(id=2, dsr_id=1, is_active=" 1"),
        dict(id=None, dsr_id=1, is_active="1", entity_type="x" * 51),
    ]
    passing, quarantine = conform(frame(spark, "review_links", rows), SPECS["review_links"])
    assert [(r["id"], r["association_date"]) for r in passing.collect()] == [(1, dt.datetime(2024, 1, 1, 0, 0, 1))]
    bad = {r["id"]: sorted(r["broken_rules"]) for r in quarantine.collect()}
    assert bad == {2: ["length:is_active"], None: ["length:entity_type", "not_null:id"]}


def test_manifest_round_trip(spark, sf0001, scratch):
    files = read_table(spark, sf0001, "batch_files")
    manifest.write_batch_files(files, scratch).count()
    listed = manifest.list_batch_files(spark, scratch)
    want = {(r["path"],) for r in files.select("path").distinct().collect()}
    assert {(r["path"],) for r in listed.collect()} == want
    one = listed.where(F.col("path").endswith(".parquet")).first()
    payload = spark.read.parquet(os.path.join(scratch, one["path"]))
    assert payload.columns == ["first_name", "last_name", "email_id"]
    assert one["path"] == f"batches/{one['target']}/{one['folder']}/{one['file_name']}"


def test_listing_finds_every_file_without_gathering_names(spark, scratch):
    paths = ["top.parquet", "batches/t %20/version-1.0.0/1-a b.parquet", "batches/t %20/version-1.0.0/_2", "batches/é/x/y/3"]
    for path in paths:
        os.makedirs(os.path.dirname(f"{scratch}/{path}"), exist_ok=True)
        open(f"{scratch}/{path}", "w").close()
    os.makedirs(f"{scratch}/batches/empty")
    listed = manifest.list_batch_files(spark, scratch)
    assert listed.inputFiles() == []  # what a file source would list on the driver
    assert sorted(tuple(r) for r in listed.collect()) == sorted([
        ("top.parquet", None, None, "top.parquet"),
        (paths[1], "t %20", "version-1.0.0", "1-a b.parquet"),
        (paths[2], "t %20", "version-1.0.0", "_2"),
        (paths[3], "é", "x", "3"),
    ])


def test_initial_state_and_stamp_parse(spark):
    reqs = frame(spark, "load_requests", [dict(request_id=1, target="a", requested_at=dt.datetime(2024, 1, 1), version="1"),
                                          dict(request_id=2, target="b", requested_at=dt.datetime(2024, 1, 1), version="1")])
    marks = frame(spark, "load_marks", [dict(target="a", kind="state", version="1", mark="3", stamped="Jul  8 2022 12:17AM")])
    new = ld.initial_load_state(reqs, marks, now=dt.datetime(2022, 7, 8, 15, 17, 59)).collect()
    assert [tuple(r) for r in new] == [("b", "0", "0", "0", "Jul  8 2022  3:17PM", "")]
    parsed = ld.state_stamp_parse(marks).collect()[0]
    assert (parsed["stamp"], parsed["ok"]) == (dt.datetime(2022, 7, 8, 0, 17), True)


def test_approximate_queries_within_tolerance(spark, sf001):
    asg, tasks = read_table(spark, sf001, "task_assignments"), read_table(spark, sf001, "tasks")
    exact = {r[0]: r[1] for r in asg.join(tasks, "task_id").groupBy("task_type_id").agg(F.count_distinct("user_id")).collect()}
    for r in approx_task_users(asg, tasks).collect():
        assert abs(r["users"] - exact[r["task_type_id"]]) <= 0.05 * exact[r["task_type_id"]]
    reviews = read_table(spark, sf001, "reviews")
    cur = latest_reviews(reviews).where(F.col("target_deployment_date").isNotNull() & F.col("actual_deployment_date").isNotNull())
    delays = {}
    for r in cur.select(F.year("target_deployment_date").alias("y"),
                        fractional_days_between("target_deployment_date", "actual_deployment_date").alias("d")).collect():
        delays.setdefault(r["y"], []).append(r["d"])
    for r in deployment_delay_quantiles(reviews).collect():
        values = sorted(delays[r["year"]])
        n = len(values)
        assert r["reviews"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(i + 1 - q * n) for i in ranks) <= max(1, 0.01 * n) + 1


def test_update_add_append_and_stamp(spark):
    from govtables.operators.tables import add_column, append_rows, stamp_audit, update

    df = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    got = update(df, {"v": "z"}, where=F.col("id") == 2).orderBy("id").collect()
    assert [tuple(r) for r in got] == [(1, "a"), (2, "z")]
    assert add_column(df, "w", T.StringType()).columns == ["id", "v", "w"]
    both = append_rows(df, spark.createDataFrame([(1, "a")], "id long, v string"))
    assert both.count() == 3
    stamped = stamp_audit(df.withColumn("audit_created_date_time", F.lit(None)), -4, dt.datetime(2022, 7, 8, 1, 2, 3, 999))
    row = stamped.first()
    assert (row["audit_created_by"], row["updated_date_time"]) == (-4, dt.datetime(2022, 7, 8, 1, 2, 3))


def test_reviewer_turnaround_within_tolerance(spark, sf001):
    from govtables.plans.review_analytics import reviewer_turnaround

    reviews = read_table(spark, sf001, "reviews")
    cur = latest_reviews(reviews).where(
        F.col("dsr_submission_date").isNotNull() & F.col("dsr_reviewer_approval_date").isNotNull()
    )
    days = {}
    for r in cur.select("dsr_reviewer_id", fractional_days_between("dsr_submission_date", "dsr_reviewer_approval_date").alias("d")).collect():
        days.setdefault(r["dsr_reviewer_id"], []).append(r["d"])
    got = reviewer_turnaround(reviews).collect()
    assert {r["dsr_reviewer_id"] for r in got} == set(days)
    for r in got:
        values = sorted(days[r["dsr_reviewer_id"]])
        assert r["approved_reviews"] == len(values)
        assert abs(r["mean_days"] - sum(values) / len(values)) < 1e-9
        for q, v in ((0.5, r["median_days"]), (0.9, r["p90_days"])):
            assert v in values
            rank = values.index(v) + 1
            last = len(values) - values[::-1].index(v)
            assert rank - 1 <= q * len(values) + 1 and last + 1 >= q * len(values) - 1
