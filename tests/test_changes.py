"""Changes that must see every row and column of a table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from govtables.operators.numbering import number_rows
from govtables.operators.tables import append_rows, stamp_audit, update


def test_null_groups_are_numbered(spark):
    rows = spark.createDataFrame([(None, 1), (None, 2), ("a", 3)], "g string, v int")
    got = number_rows(rows, ["v"], name="n", partition_by=["g"]).collect()
    assert sorted((r.g or "", r.v, r.n) for r in got) == [("", 1, 1), ("", 2, 2), ("a", 3, 1)]


def test_update_sees_old_values(spark):
    rows = spark.createDataFrame([(1, 10), (2, 20)], "a int, b int")
    got = update(rows, {"a": 5, "b": F.col("a") + 1}, where=F.col("a") == 1).collect()
    assert sorted(map(tuple, got)) == [(2, 20), (5, 2)]


def test_unknown_columns_are_refused(spark):
    table = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError, match="no column b"):
        append_rows(table, spark.createDataFrame([(1, 2)], "a int, b int"))


def test_audit_time_is_rounded(spark):
    row = stamp_audit(spark.range(1), 7, dt.datetime(2024, 1, 1, 0, 0, 0, 500_000)).first()
    assert row.updated_date_time == dt.datetime(2024, 1, 1, 0, 0, 1)


def test_tool_resolution_ignores_records_its_route_does_not_read(spark):
    from govtables.plans.task_report import task_tool_resolution
    from tests.helpers import frame

    tasks = frame(spark, "tasks", [{"task_id": 1, "generic_type": "RAI", "generic_id": 5, "tool_id": 9}])
    refs = [{"record_type": "RAI", "record_id": 5}] * 2 + [{"record_type": "MODEL", "record_id": 9, "name": "m"}]
    assert task_tool_resolution(tasks, frame(spark, "ref_records", refs)).first().tool_name == "m"


def test_current_tables_hold_one_run_only(spark, sf001, sf0001):
    from govtables import jobs

    jobs.review_latest_versions(spark, sf001).count()
    got = jobs.review_latest_versions(spark, sf0001)
    assert got.count() == spark.read.parquet(f"{sf0001}/reviews.parquet").select("dsr_id").distinct().count()
