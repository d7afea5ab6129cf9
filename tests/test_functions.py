"""Column expressions: codes, names, time stamps."""

import datetime as dt


from govtables.functions import (
    code_in, format_stamp, is_active, parse_stamp, person_name, round_to_seconds, strip_whitespace,
)


def test_active_flags(spark):
    df = spark.createDataFrame([("1",), ("Y",), ("y ",), (" 1",), ("0",), ("N",), (None,)], "f string")
    got = [r[0] for r in df.select(is_active("f")).collect()]
    assert got == [True, True, True, False, False, False, False]


def test_code_in_ignores_case_and_trailing_spaces(spark):
    df = spark.createDataFrame([("CUS RAI ",), ("cus rai",), (" cus rai",), (None,)], "g string")
    assert [r[0] for r in df.select(code_in("g", ["CUS RAI"])).collect()] == [True, True, False, False]


def test_person_name(spark):
    # made-up names for the test
    df = spark.createDataFrame(
        [("A&B", "x", "y"), (None, "Doe", "Sam"), (None, "Doe", None), ("  pad ", "a", "b")],
        "d string, l string, f string",
    )
    assert [r[0] for r in df.select(person_name("d", "l", "f")).collect()] == ["A&B", "Doe Sam", None, "  pad "]


def test_round_half_up_to_seconds(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (timestamp_ntz'2022-07-08 15:17:42.5'), (timestamp_ntz'2022-07-08 15:17:42.499999'),"
        " (timestamp_ntz'1969-12-31 23:59:59.5'), (CAST(NULL AS timestamp_ntz)) AS t(ts)"
    )
    got = [r[0] for r in df.select(round_to_seconds("ts")).collect()]
    assert got == [dt.datetime(2022, 7, 8, 15, 17, 43), dt.datetime(2022, 7, 8, 15, 17, 42),
                   dt.datetime(1970, 1, 1, 0, 0, 0), None]


def test_stamp_round_trip(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (timestamp_ntz'2022-07-08 15:17:00'), (timestamp_ntz'2023-01-01 00:05:00'),"
        " (timestamp_ntz'2024-12-31 12:59:00') AS t(ts)"
    )
    out = df.select("ts", format_stamp("ts").alias("s")).select("ts", "s", parse_stamp("s").alias("back")).collect()
    assert [r["s"] for r in out] == ["Jul  8 2022  3:17PM", "Jan  1 2023 12:05AM", "Dec 31 2024 12:59PM"]
    assert all(r["ts"] == r["back"] for r in out)


def test_bad_stamps_give_null(spark):
    df = spark.createDataFrame([("Feb 30 2022  3:17PM",), ("Jul 8 2022 3:17PM",), ("Jul  8 2022 13:17PM",), (None,)], "s string")
    assert [r[0] for r in df.select(parse_stamp("s")).collect()] == [None, None, None, None]


def test_strip_whitespace(spark):
    df = spark.createDataFrame([(" 2.6.9\r\n",), ("2.6.\t10",)], "v string")
    assert [r[0] for r in df.select(strip_whitespace("v")).collect()] == ["2.6.9", "2.6.10"]


def test_no_python_udf_in_report_plans(spark, sf001):
    from govtables.plans.common import status_seed, task_type_seed
    from govtables.plans.review_report import build_review_report, review_inputs
    from govtables.plans.task_report import build_task_report
    from govtables.sources.tables import read_table

    t = review_inputs(spark, sf001)
    rr = build_review_report(t["reviews"], t["review_children"], t["review_links"], t["review_platforms"],
                             t["submissions"], t["people"], t["ref_records"], status_seed(spark), numbered=False)
    tr = build_task_report(read_table(spark, sf001, "task_assignments"), read_table(spark, sf001, "tasks"),
                           t["people"], t["ref_records"], task_type_seed(spark))
    for df in (rr, tr):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
