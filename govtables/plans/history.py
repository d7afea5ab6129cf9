"""What happened over time: backlog per month, one trail per review, changes of the report."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from govtables.functions import code_in, is_active
from govtables.operators.latest import latest_reviews
from govtables.operators.numbering import number_rows
from govtables.plans.review_analytics import timestamp_literal
from govtables.plans.review_report import REPORT_COLUMNS, build_review_report

DEFAULT_SINCE = dt.datetime(2026, 7, 1)


def backlog_trend(reviews: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per kind of work and month: items begun, ended, open and overdue at its end.

    Each item becomes a few +1 and -1 entries that are summed per month before
    anything is ordered, so the running sums see one row per month.
    """
    current = latest_reviews(reviews, "is_active", "audit_created_date_time", "dsr_closure_date").where(is_active("is_active"))
    items = current.select(
        F.lit("review").alias("kind"), F.col("audit_created_date_time").alias("begin"), F.col("dsr_closure_date").alias("end"),
        F.lit(None).cast("timestamp_ntz").alias("due"),
    ).unionByName(tasks.select(
        F.lit("task").alias("kind"), F.col("start_date").alias("begin"), F.col("end_date").alias("end"), F.col("due_date").alias("due"),
    )).where("begin IS NOT NULL")
    begin = F.trunc("begin", "month")
    end = F.when(F.col("end").isNotNull(), F.trunc(F.greatest("begin", "end"), "month"))
    late = F.when(F.col("due").isNotNull(), F.greatest(begin, F.trunc("due", "month")))  # first month that could end overdue
    is_late = late.isNotNull() & (end.isNull() | (end > late))

    def entry(when, month, begun=0, ended=0, overdue=0):
        parts = {"begun": begun, "ended": ended, "overdue": overdue}
        return F.when(when, F.struct(month.alias("month"), *[F.lit(v).alias(k) for k, v in parts.items()]))

    entries = F.array_compact(F.array(
        entry(F.lit(True), begin, begun=1), entry(end.isNotNull(), end, ended=1),
        entry(is_late, late, overdue=1), entry(is_late & end.isNotNull(), end, overdue=-1),
    ))
    monthly = items.select("kind", F.explode(entries).alias("e")).groupBy("kind", "e.month").agg(
        *[F.sum(f"e.{c}").alias(c) for c in ("begun", "ended", "overdue")]
    )
    known = monthly.where("begun > 0 OR ended > 0").groupBy("kind").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    months = known.select("kind", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    so_far = Window.partitionBy("kind").orderBy("month")
    begun, ended, overdue = (F.coalesce(c, F.lit(0)).cast("long") for c in ("begun", "ended", "overdue"))
    return months.join(monthly, ["kind", "month"], "left").select(
        "kind", "month", begun.alias("begun"), ended.alias("ended"), F.sum(begun - ended).over(so_far).alias("open"),
        F.when(F.col("kind") == "task", F.sum(overdue).over(so_far)).alias("overdue"),
    )


#: Events of a row: name, time column, and the column naming who did it.
CREATED_UPDATED = [("audit_created_date_time", "audit_created_by"), ("updated_date_time", "updated_by")]
REVIEW_EVENTS = [
    ("created", *CREATED_UPDATED[0]), ("updated", *CREATED_UPDATED[1]),
    ("submitted", "dsr_submission_date", "dsr_submitter_id"), ("approved", "dsr_reviewer_approval_date", "dsr_reviewer_id"),
    ("deployed", "actual_deployment_date", None), ("closed", "dsr_closure_date", None),
]
LINK_EVENTS = [("entity_linked", "association_date", None)]
PLATFORM_EVENTS = [("platform_linked", *CREATED_UPDATED[0]), ("platform_updated", *CREATED_UPDATED[1])]
CHILD_EVENTS = [("model_linked", *CREATED_UPDATED[0]), ("model_updated", *CREATED_UPDATED[1])]
TASK_EVENTS = [("task_started", "start_date", None), ("task_ended", "end_date", None)]
ASSIGNMENT_EVENTS = [("task_assigned", "assigned_date_time", "user_id")]


def _events(rows: DataFrame, record: str, events: list[tuple[str, str, str | None]]) -> DataFrame:
    made = [
        F.struct(F.col(at).alias("happened_at"), F.lit(name).alias("event"), F.col(record).alias("record_id"),
                 (F.col(who) if who else F.lit(None).cast("long")).alias("user_id"))
        for name, at, who in events
    ]
    return rows.select("dsr_id", F.explode(F.array(*made)).alias("e")).select("dsr_id", "e.*").where("happened_at IS NOT NULL")


def review_audit_trail(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Everything that happened to each review, in order, with who did it.

    Events are numbered per review over ranges, so a review with a very long
    history is spread over several tasks.
    """
    tasks = tables["tasks"].where(code_in("generic_type", ["dsr"])).withColumnRenamed("generic_id", "dsr_id")
    columns = ["task_user_id", "task_id", "user_id", "assigned_date_time"]
    assigned = tables["task_assignments"].select(columns).unionByName(tables["assignment_changes"].select(columns))
    trail = _events(tables["reviews"], "dsr_id", REVIEW_EVENTS)
    for rows, record, events in [
        (tables["review_links"], "id", LINK_EVENTS), (tables["review_platforms"], "id", PLATFORM_EVENTS),
        (tables["review_children"], "dsr_ims_association_id", CHILD_EVENTS), (tasks, "task_id", TASK_EVENTS),
        (assigned.join(tasks.select("task_id", "dsr_id"), "task_id"), "task_user_id", ASSIGNMENT_EVENTS),
    ]:
        trail = trail.unionByName(_events(rows, record, events))
    order = ["happened_at", "event", "record_id", "user_id"]
    numbered = number_rows(trail.where("dsr_id IS NOT NULL").distinct(), order, name="event_no", partition_by=["dsr_id"])
    return numbered.select("dsr_id", "event_no", *order)


def report_changes(tables: Mapping[str, DataFrame], statuses: DataFrame, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Rows that the review report has gained and lost since a given time.

    Only reviews with a version of that time or later can differ, so both
    reports are built for these alone and compared by one count per row.
    """
    reviews = tables["reviews"]
    is_new = F.coalesce(F.col("updated_date_time") >= timestamp_literal(since), F.lit(False))
    changed = reviews.where(is_new).select("dsr_id").distinct()
    facts = {n: tables[n].join(changed, "dsr_id", "left_semi") for n in ("reviews", "review_children", "review_links", "review_platforms")}

    def report(versions: DataFrame, sign: int) -> DataFrame:
        built = build_review_report(
            latest_reviews(versions), facts["review_children"], facts["review_links"], facts["review_platforms"],
            tables["submissions"], tables["people"], tables["ref_records"], statuses, numbered=False,
        )
        return built.withColumn("sign", F.lit(sign))

    both = report(facts["reviews"], 1).unionByName(report(facts["reviews"].where(~is_new), -1))
    columns = REPORT_COLUMNS[1:]
    differing = both.groupBy(columns).agg(F.sum("sign").alias("more")).where("more != 0")
    return differing.select(
        F.when(F.col("more") > 0, "added").otherwise("removed").alias("change"), F.abs("more").alias("copies"), *columns
    )
