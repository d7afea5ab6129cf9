"""What needs attention or planning, per review and per model.

All of these start from current review versions.  Joins and groupings run on
review, model or system ids; names come from catalogue rows reduced to one per
id first, so repeated catalogue rows never multiply results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govtables.functions import code_in, is_active
from govtables.operators.graph import model_edges, search, transitive_closure
from govtables.operators.latest import latest_reviews
from govtables.operators.lookups import records_of
from govtables.operators.numbering import number_rows
from govtables.plans.review_analytics import DEFAULT_AS_OF, platform_systems, timestamp_literal
from govtables.plans.review_report import production_platforms, review_models
from govtables.plans.task_report import task_tool_resolution
from govtables.schemas import COMPLETE_STATUS_ID, READY_STATUS_ID, TASK_TYPES
from govtables.session import checkpoint_dir
from govtables.sources.snapshots import SnapshotStore

TASKS_TABLE = "tasks"

#: The open task type that each review status calls for.
STATUS_TASKS = {1: 103, 4: 104, 5: 105, 6: 106, 7: 107}


def _names(ref_records: DataFrame, record_type: str, key: str, name: str) -> DataFrame:
    return records_of(ref_records, record_type).groupBy(F.col("record_id").alias(key)).agg(F.min("name").alias(name))


def signoff_control_breaches(reviews: DataFrame) -> DataFrame:
    """Active current reviews against the signoff controls, one row per control broken.

    ``same_person``: two of submitter, reviewer and acknowledger are one person.
    ``undeclared_early``: deployed before approval without saying so.
    ``no_rationale``, ``rationale_not_accepted``: said so, but without a reason or its acceptance.
    """
    declared = code_in("deployment_prior_to_approval", ["y"])
    approved = F.col("dsr_reviewer_approval_date")
    deployed = F.col("actual_deployment_date")
    pairs = ("dsr_submitter_id = dsr_reviewer_id", "dsr_submitter_id = dsr_acknowledge_by", "dsr_reviewer_id = dsr_acknowledge_by")
    controls = {
        "same_person": F.expr(" OR ".join(f"coalesce({p}, false)" for p in pairs)),
        "undeclared_early": deployed.isNotNull() & (approved.isNull() | (approved > deployed)) & ~declared,
        "no_rationale": declared & (F.coalesce(F.trim("rationale"), F.lit("")) == ""),
        "rationale_not_accepted": declared & ~code_in("mrm_acceptance_of_rationale", ["y"]),
    }
    broken = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in controls.items()]))
    fields = ["is_active", "model_id", "dsr_submitter_id", "dsr_reviewer_id", "dsr_acknowledge_by", "rationale",
              "deployment_prior_to_approval", "mrm_acceptance_of_rationale", "dsr_reviewer_approval_date", "actual_deployment_date"]
    return latest_reviews(reviews, *fields).where(is_active("is_active")).select(
        "dsr_id", F.explode(broken).alias("control"), "model_id", "dsr_reviewer_id"
    )


def review_task_gaps(reviews: DataFrame, tasks: DataFrame) -> DataFrame:
    """Reviews and task types where the review's status and the open tasks disagree.

    ``missing``: the status calls for a task that isn't open.  ``stray``: tasks
    are open that the status (or an unknown review) doesn't call for.
    """
    current = latest_reviews(reviews, "dsr_status_id", "is_active")
    wanted = F.create_map(*[F.lit(x).cast("long") for pair in STATUS_TASKS.items() for x in pair])
    calls = current.where(is_active("is_active") & F.col("dsr_status_id").isin(list(STATUS_TASKS))).select(
        "dsr_id", wanted[F.col("dsr_status_id")].alias("task_type_id"), F.lit(True).alias("called")
    )
    dsr_tasks = F.col("task_type_id").between(103, 107) & code_in("generic_type", ["dsr"]) & F.col("generic_id").isNotNull()
    still_open = tasks.where(F.col("end_date").isNull() & dsr_tasks).groupBy(
        F.col("generic_id").alias("dsr_id"), "task_type_id"
    ).agg(F.count(F.lit(1)).alias("open_tasks"))
    gaps = calls.join(still_open, ["dsr_id", "task_type_id"], "full").where("called IS NULL OR open_tasks IS NULL")
    return gaps.join(current.select("dsr_id", "dsr_status_id"), "dsr_id", "left").select(
        "dsr_id", "task_type_id", F.when(F.col("called"), "missing").otherwise("stray").alias("gap"),
        F.coalesce("open_tasks", F.lit(0)).cast("long").alias("open_tasks"), "dsr_status_id",
    )


def model_deployment_timeline(
    reviews: DataFrame, children: DataFrame, platforms: DataFrame, ref_records: DataFrame
) -> DataFrame:
    """Per model and active current review covering it: deployment dates and platforms reached."""
    fields = ["model_id", "target_deployment_date", "actual_deployment_date"]
    dates = latest_reviews(reviews, "is_active", *fields).where(is_active("is_active")).select("dsr_id", *fields)
    models = review_models(dates, children).where(F.col("model_id").isNotNull())
    reached = production_platforms(platforms, ref_records).groupBy("dsr_id").agg(
        F.array_sort(F.collect_set("production_platform")).alias("platforms")
    )
    per_review = dates.drop("model_id").join(reached, "dsr_id", "left")
    return models.join(per_review, "dsr_id").join(_names(ref_records, "MODEL", "model_id", "model_name"), "model_id", "left").select(
        "model_id", "dsr_id", "model_name", "target_deployment_date", "actual_deployment_date",
        F.coalesce("platforms", F.array().cast("array<string>")).alias("platforms"),
    )


def model_open_items(
    reviews: DataFrame, children: DataFrame, tasks: DataFrame, ref_records: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Per model with anything outstanding: open reviews, open tasks, those overdue at ``as_of``."""
    current = latest_reviews(reviews, "is_active", "dsr_closure_date", "model_id").where(
        is_active("is_active") & F.col("dsr_closure_date").isNull()
    )
    current = current.select("dsr_id", "model_id")
    covered = review_models(current, children).join(current.select("dsr_id"), "dsr_id", "left_semi")
    open_reviews = covered.where(F.col("model_id").isNotNull()).groupBy("model_id").agg(F.count(F.lit(1)).alias("open_reviews"))
    # all tasks are resolved, so an ambiguous lookup of a finished one fails the job too
    resolved = task_tool_resolution(tasks, ref_records).select("task_id", "model_id")
    due = tasks.select("task_id", F.col("end_date").isNull().alias("is_open"), "due_date")
    open_tasks = resolved.join(due, "task_id").groupBy("model_id").agg(
        F.count_if("is_open").alias("open_tasks"),
        F.count_if(F.col("is_open") & (F.col("due_date") < timestamp_literal(as_of))).alias("overdue_tasks"),
        F.min(F.when(F.col("is_open"), F.col("due_date"))).alias("earliest_due"),
    ).where("model_id IS NOT NULL AND open_tasks > 0")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("open_reviews", "open_tasks", "overdue_tasks")]
    both = open_reviews.join(open_tasks, "model_id", "full")
    return both.join(_names(ref_records, "MODEL", "model_id", "model_name"), "model_id", "left").select(
        "model_id", "model_name", *counts, "earliest_due"
    )


def model_change_impact(
    reviews: DataFrame, children: DataFrame, platforms: DataFrame, ref_records: DataFrame
) -> DataFrame:
    """Per model: the systems that run it or a model below it, how many of these run there, and the least depth."""
    systems = platform_systems(platforms.select("dsr_id", "fact_sys_id"), ref_records).select("dsr_id", "sys_id").distinct()
    runs = review_models(reviews, children).where(F.col("model_id").isNotNull()).join(systems, "dsr_id")
    runs = runs.select("model_id", "sys_id").distinct()
    below = transitive_closure(model_edges(children)).where("ancestor != descendant")
    inherited = below.join(runs, F.col("descendant") == F.col("model_id")).select(F.col("ancestor").alias("model_id"), "sys_id", "depth")
    touched = runs.withColumn("depth", F.lit(0)).unionByName(inherited).groupBy("model_id", "sys_id").agg(
        F.count(F.lit(1)).alias("models"), F.min("depth").alias("depth")
    )
    return touched.join(_names(ref_records, "SYSTEM", "sys_id", "system_name"), "sys_id").select(
        "model_id", "sys_id", "system_name", "models", "depth"
    )


def unattended_tasks(tasks: DataFrame, assignments: DataFrame, changes: DataFrame, people: DataFrame) -> DataFrame:
    """Open tasks that no active person holds, with those who hold them.

    The latest rows of an assignment decide: it is finished if one of them says
    so, otherwise each names a holder.  Holders are gathered only for the tasks
    listed, so a busy task with an active holder costs no list.
    """
    columns = ["task_user_id", "assigned_date_time", "task_id", "user_id", "status"]
    rows = assignments.select(columns).unionByName(changes.select(columns))
    finished = code_in("status", ["completed", "cancelled"]).alias("finished")
    last = rows.groupBy("task_user_id").agg(F.max(F.struct("assigned_date_time", finished)).alias("last"))
    unfinished = last.where("NOT last.finished").select(F.col("task_user_id").alias("id"), F.col("last.assigned_date_time").alias("at"))
    latest = (F.col("task_user_id") == F.col("id")) & F.col("assigned_date_time").eqNullSafe(F.col("at"))
    held = rows.where("user_id IS NOT NULL").join(unfinished, latest, "left_semi").select("task_id", "user_id").distinct()
    active = people.groupBy("user_id").agg(
        F.max(F.struct("updated_date_time", is_active("is_active").alias("active"))).alias("last")
    ).where("last.active")
    attended = held.join(active, "user_id", "left_semi").select("task_id").distinct()
    left = tasks.where("end_date IS NULL").join(attended, "task_id", "left_anti").select("task_id", "task_type_id", "due_date")
    holders = held.join(left, "task_id", "left_semi").groupBy("task_id").agg(F.array_sort(F.collect_list("user_id")).alias("holders"))
    return left.join(holders, "task_id", "left").withColumn("holders", F.coalesce("holders", F.array().cast("array<bigint>")))


def deployment_blockers(reviews: DataFrame, children: DataFrame) -> DataFrame:
    """Reviews ready for deployment and the models below theirs that no completed review covers.

    The search starts from the models of these reviews only, all at once, so
    the depth of a model is that below the nearest one the review covers.
    """
    current = latest_reviews(reviews, "is_active", "model_id", "dsr_status_id", "target_deployment_date").where(is_active("is_active"))
    ready, complete = (current.where(F.col("dsr_status_id") == s) for s in (READY_STATUS_ID, COMPLETE_STATUS_ID))

    def covered(chosen: DataFrame) -> DataFrame:
        return review_models(chosen, children.join(chosen, "dsr_id", "left_semi")).where("model_id IS NOT NULL")

    starts = covered(ready).select(F.col("dsr_id").alias("origin"), F.col("model_id").alias("node"))
    below = search(starts, model_edges(children)).where("depth > 0")
    unsigned = below.join(covered(complete), F.col("node") == F.col("model_id"), "left_anti")
    return unsigned.join(ready, F.col("origin") == F.col("dsr_id")).select(
        "dsr_id", F.col("node").alias("blocking_model_id"), "depth", "target_deployment_date"
    )


def missing_review_tasks(reviews: DataFrame, tasks: DataFrame, now: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """A new task row, with its recipient, for each task that a review calls for and nobody has.

    New ids follow the greatest one in ``tasks``, in the order of the reviews.
    """
    types = {row[0]: row for row in TASK_TYPES}
    days = F.create_map(*[F.lit(x) for key, row in types.items() for x in (key, row[6])])[F.col("task_type_id").cast("int")]
    recipient = F.create_map(*[F.lit(x) for key, row in types.items() for x in (key, row[5])])[F.col("task_type_id").cast("int")]
    missing = review_task_gaps(reviews, tasks).where("gap = 'missing'").select("task_type_id", F.col("dsr_id").alias("generic_id"))
    models = latest_reviews(reviews, "model_id").select(F.col("dsr_id").alias("generic_id"), F.col("model_id").alias("tool_id"))
    numbered = number_rows(missing.join(models, "generic_id"), ["generic_id"], name="rank")
    greatest = tasks.agg(F.coalesce(F.max("task_id"), F.lit(0))).first()[0]
    begun = timestamp_literal(now)
    return numbered.select(
        (F.lit(greatest) + F.col("rank")).cast("long").alias("task_id"), "task_type_id", F.lit("DSR").alias("generic_type"),
        "generic_id", "tool_id", begun.alias("start_date"), F.when(days > 0, F.timestamp_add("DAY", days, begun)).alias("due_date"),
        F.lit(None).cast("timestamp_ntz").alias("end_date"), recipient.alias("task_recipient"),
    )


def raise_review_tasks(store: SnapshotStore, reviews: DataFrame, tasks: DataFrame, now: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Add the missing review tasks to the store's task table, which begins as ``tasks``.

    The table changes in one step, so a run that fails adds nothing and another
    one after it finds nothing missing.
    """
    store.ensure(TASKS_TABLE, tasks.withColumn("task_recipient", F.lit(None).cast("string")))
    known = store.read(TASKS_TABLE)
    checkpoint_dir(store.spark)
    new = missing_review_tasks(reviews, known, now).checkpoint(eager=True)
    if not new.isEmpty():
        store.write(TASKS_TABLE, known.unionByName(new))
    return new
