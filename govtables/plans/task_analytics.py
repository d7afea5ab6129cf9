"""Task and assignment analytics, and the current user base.

Assignment rows are replayed (the same ``task_user_id`` arrives again, some
with a later status), and one queue account holds about a tenth of all
assignments.  Deduplication is therefore an aggregate with map-side combine,
and per-user counts aggregate partially before the shuffle, so the hot account
never forces one task to hold its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govtables.functions import code_in, fractional_days_between, person_name, whole_days_between
from govtables.operators.latest import latest_per_key
from govtables.operators.numbering import number_rows, with_previous

DEFAULT_AS_OF = dt.datetime(2027, 1, 1)


def _ts(value: dt.datetime):
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def task_type_durations(tasks: DataFrame) -> DataFrame:
    """Per task type: tasks, completed, mean days start-to-end, finished late."""
    done = F.col("end_date").isNotNull()
    span = F.when(done & F.col("start_date").isNotNull(), fractional_days_between("start_date", "end_date"))
    late = done & F.col("due_date").isNotNull() & (F.col("end_date") > F.col("due_date"))
    return tasks.groupBy("task_type_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count("end_date").alias("completed"),
        F.avg(span).alias("mean_days"),
        F.count(F.when(late, 1)).alias("late"),
    )


def overdue_tasks(tasks: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Tasks still open past their due date at ``as_of``, or finished late."""
    now = _ts(as_of)
    is_open = F.col("end_date").isNull() & (F.col("due_date") < now)
    is_late = F.col("end_date") > F.col("due_date")
    kept = tasks.where(F.col("due_date").isNotNull() & (is_open | is_late))
    return kept.select(
        "task_id", "task_type_id", "due_date", "end_date",
        F.when(is_open, F.lit("open")).otherwise(F.lit("late")).alias("state"),
        whole_days_between(F.col("due_date"), F.coalesce(F.col("end_date"), now)).alias("days_over"),
    )


def approx_task_users(assignments: DataFrame, tasks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per task type: approximate distinct assignees (HyperLogLog++) and exact assignments."""
    joined = assignments.select("task_id", "user_id").join(tasks.select("task_id", "task_type_id"), "task_id", "inner")
    return joined.groupBy("task_type_id").agg(
        F.approx_count_distinct("user_id", rsd).alias("users"), F.count(F.lit(1)).alias("assignments")
    )


def assignment_order():
    """Latest assignment record: greatest time, then a 'Completed' status."""
    return [F.col("assigned_date_time"), code_in("status", ["completed"])]


def task_assignment_latest(assignments: DataFrame) -> DataFrame:
    """One current row per task assignment."""
    return latest_per_key(assignments, ["task_user_id"], assignment_order())


def user_open_workload(assignments: DataFrame) -> DataFrame:
    """Per assignee: open, total and distinct open tasks on latest assignment records."""
    current = task_assignment_latest(assignments).where(F.col("user_id").isNotNull())
    is_open = ~code_in("status", ["completed", "cancelled"])
    return current.groupBy("user_id").agg(
        F.count(F.when(is_open, 1)).alias("open"),
        F.count(F.lit(1)).alias("total"),
        F.count_distinct(F.when(is_open, F.col("task_id"))).alias("tasks"),
    )


def people_current(people: DataFrame) -> DataFrame:
    """One row per user: the most recently updated record, with a display name."""
    latest = latest_per_key(people, ["user_id"], [F.col("updated_date_time"), F.col("display_name")])
    return latest.select(
        "user_id", "display_name", "last_name", "first_name", "updated_date_time",
        person_name(F.trim(F.col("display_name")), F.col("last_name"), F.col("first_name")).alias("name"),
    )


def task_timeline_breaches(tasks: DataFrame, task_types: DataFrame) -> DataFrame:
    """Per seeded task type: completed tasks, those that took longer than the
    type's timeline (whole days from start to end above ``timeline_days``), and
    those finished after their own due date."""
    types = F.broadcast(task_types.select("task_type_id", "task_type_name", "timeline_days"))
    done = tasks.where(F.col("end_date").isNotNull()).join(types, "task_type_id", "inner")
    span = whole_days_between("start_date", "end_date")
    return done.groupBy("task_type_id", "task_type_name", "timeline_days").agg(
        F.count(F.lit(1)).alias("completed"),
        F.count(F.when(span > F.col("timeline_days"), 1)).alias("over_timeline"),
        F.count(F.when(F.col("end_date") > F.col("due_date"), 1)).alias("late"),
    )


def assignment_reassignments(assignments: DataFrame, changes: DataFrame) -> DataFrame:
    """Each time an assignment passes from one user to another (NULL is nobody), numbered per assignment.

    Only the records that pass an assignment on are numbered, after each has
    been compared with the one before it.
    """
    columns = ["task_user_id", "assigned_date_time", "user_id", "task_id"]
    records = assignments.select(columns).unionByName(changes.select(columns))
    compared = with_previous(records, "task_user_id", columns[1:], ["user_id"], "k")
    passed = compared.where("k > 1 AND NOT user_id <=> previous.user_id").select(
        *columns, "k", F.col("previous.user_id").alias("user_before")
    )
    return number_rows(passed, ["k"], name="change_no", partition_by=["task_user_id"]).select(
        "task_user_id", "change_no", "task_id", F.col("assigned_date_time").alias("changed_at"),
        "user_before", F.col("user_id").alias("user_after"),
    )
