"""Job catalogue: every published result as a function of (spark, root).

``root`` is the folder holding the raw extract tables (``<root>/<table>.parquet``).
Jobs that publish tables write snapshots below ``store_root`` (default: the
session's warehouse folder); the rest return a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govtables.operators import graph
from govtables.operators import loading as L
from govtables.operators.latest import review_version_order
from govtables.operators.numbering import number_rows
from govtables.operators.upsert import upsert
from govtables.plans import governance_refresh as gr
from govtables.plans import history as hs
from govtables.plans import loading as ld
from govtables.plans import maintenance as mt
from govtables.plans import quality as q
from govtables.plans import review_analytics as ra
from govtables.plans import review_refresh
from govtables.plans import review_report as rr
from govtables.plans import task_analytics as ta
from govtables.plans import task_report as tr
from govtables.plans import worklists as wl
from govtables.plans.common import default_store_root, now_literal, seeded_table, status_seed, store_for, task_type_seed
from govtables.session import scratch_path
from govtables.sources import manifest
from govtables.sources.tables import read_table
from govtables.streaming import batches, changes


#: Jobs that publish whole rows return these columns of the published table.
RETURNED_COLUMNS = {
    "reviews": ["dsr_id", "model_id", "dsr_title", "is_active", "rationale", "release_identifier",
                "updated_date_time", "audit_created_date_time"],
    "review_links": ["id", "dsr_id", "entity_type", "entity_in_progress", "is_active", "association_date"],
    "review_platforms": ["id", "dsr_id", "ait", "platform", "is_active", "association_date"],
    "review_children": ["dsr_ims_association_id", "dsr_id", "ims_model_number_parent", "ims_model_number_child",
                        "is_active", "association_date"],
    "task_assignments_current": ["task_user_id", "task_id", "user_id", "status", "assigned_date_time"],
    "review_stream": ["dsr_id", "updated_date_time", "dsr_status_id"],
}


# -- review report ------------------------------------------------------------
def review_report(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Build the review report, publish it as a table snapshot and as view ``DSR_VIEW``."""
    t = rr.review_inputs(spark, root)
    store = store_for(spark, store_root)
    statuses = seeded_table(spark, store, "ref_dsr_status", status_seed(spark))
    report = rr.build_review_report(
        t["reviews"], t["review_children"], t["review_links"], t["review_platforms"],
        t["submissions"], t["people"], t["ref_records"], statuses,
    )
    published = spark.read.parquet(store.write("dsr_view", report))
    published.createOrReplaceTempView("DSR_VIEW")
    return published


def review_models(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (model, review) pairs: each review's own model and its child models."""
    return rr.review_models(read_table(spark, root, "reviews"), read_table(spark, root, "review_children"))


def active_associations(spark: SparkSession, root: str) -> DataFrame:
    """Active review-to-entity links, repeats kept."""
    return rr.active_associations(read_table(spark, root, "review_links"))


def review_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per review version: seeded status name and approval, acknowledgement and active flags."""
    return rr.review_flags(read_table(spark, root, "reviews"), status_seed(spark))


def production_platforms(spark: SparkSession, root: str) -> DataFrame:
    """Each platform link with the production platform of its implementation system."""
    return rr.production_platforms(read_table(spark, root, "review_platforms"), read_table(spark, root, "ref_records"))


# -- task report --------------------------------------------------------------
def task_report(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Build the task report, publish it as a table snapshot and as view ``TASK_DETAILS``."""
    store = store_for(spark, store_root)
    types = seeded_table(spark, store, "ref_task_type", task_type_seed(spark))
    report = tr.build_task_report(
        read_table(spark, root, "task_assignments"), read_table(spark, root, "tasks"),
        read_table(spark, root, "people"), read_table(spark, root, "ref_records"), types,
    )
    published = spark.read.parquet(store.write("task_details", report))
    published.createOrReplaceTempView("TASK_DETAILS")
    return published


def task_assignment_join(spark: SparkSession, root: str) -> DataFrame:
    """Assignments with a user joined to their task when its type is seeded."""
    return tr.task_assignment_join(read_table(spark, root, "task_assignments"), read_table(spark, root, "tasks"))


def assigned_users(spark: SparkSession, root: str) -> DataFrame:
    """Per assigned user: distinct names, sorted and joined by ' | '."""
    return tr.assigned_users(read_table(spark, root, "task_assignments"), read_table(spark, root, "people"))


def task_tool_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Each task's tool name and model, by the route its generic type selects."""
    return tr.task_tool_resolution(read_table(spark, root, "tasks"), read_table(spark, root, "ref_records"))


def cus_rai_tool_lookup(spark: SparkSession, root: str) -> DataFrame:
    """For CUS RAI tasks: the CUS tool reached through the RAI record."""
    return tr.cus_rai_tool_lookup(read_table(spark, root, "tasks"), read_table(spark, root, "ref_records"))


def oi_first_model(spark: SparkSession, root: str) -> DataFrame:
    """Per submission referenced by OI tasks: the least linked model and its name."""
    return tr.oi_first_model(read_table(spark, root, "tasks"), read_table(spark, root, "ref_records"))


def mrf_sources(spark: SparkSession, root: str) -> DataFrame:
    """For RAI and RM tasks: source id and type of the finding they point to."""
    return tr.mrf_sources(read_table(spark, root, "tasks"), read_table(spark, root, "ref_records"))


# -- review analytics ---------------------------------------------------------
def _reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "reviews")


def review_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Active current reviews per seeded status (plus Unknown), zeros kept."""
    return ra.review_status_summary(_reviews(spark, root), status_seed(spark))


def reviewer_workload(spark: SparkSession, root: str) -> DataFrame:
    """Per reviewer and creation year: active current reviews, approved and open."""
    return ra.reviewer_workload(_reviews(spark, root))


def deployment_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 deployment delay per target year."""
    return ra.deployment_delay_quantiles(_reviews(spark, root))


def stale_reviews(spark: SparkSession, root: str, as_of: dt.datetime = ra.DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Active, unclosed current reviews not updated for ``days`` before ``as_of``."""
    return ra.stale_reviews(_reviews(spark, root), as_of, days)


def submission_review_status(spark: SparkSession, root: str) -> DataFrame:
    """Per submission: current reviews citing it, any complete, in progress."""
    return ra.submission_review_status(_reviews(spark, root), read_table(spark, root, "submissions"))


def system_deployments(spark: SparkSession, root: str) -> DataFrame:
    """Per system: distinct reviews and models deployed on it, and link rows."""
    return ra.system_deployments(
        read_table(spark, root, "review_platforms"), read_table(spark, root, "ref_records"), _reviews(spark, root)
    )


def model_review_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per covered model: name, reviews, platform links and systems reached."""
    return ra.model_review_coverage(
        _reviews(spark, root), read_table(spark, root, "review_children"),
        read_table(spark, root, "review_platforms"), read_table(spark, root, "ref_records"),
    )


def review_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Per review: report rows, distinct models and rows with a production platform."""
    t = rr.review_inputs(spark, root)
    report = rr.build_review_report(
        t["reviews"], t["review_children"], t["review_links"], t["review_platforms"],
        t["submissions"], t["people"], t["ref_records"], status_seed(spark), numbered=False,
    )
    return ra.review_fanout(report)


def review_row_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free row numbers over all review rows by id, update time and title."""
    rows = _reviews(spark, root).select("dsr_id", "updated_date_time", "dsr_title")
    numbered = number_rows(rows, ["dsr_id", "updated_date_time", "dsr_title"], name="row_no", stable_input=True)
    return numbered.select("row_no", "dsr_id", "updated_date_time", "dsr_title")


# -- task analytics -----------------------------------------------------------
def task_type_durations(spark: SparkSession, root: str) -> DataFrame:
    """Per task type: tasks, completed, mean days start to end, late."""
    return ta.task_type_durations(read_table(spark, root, "tasks"))


def overdue_tasks(spark: SparkSession, root: str, as_of: dt.datetime = ra.DEFAULT_AS_OF) -> DataFrame:
    """Tasks open past due at ``as_of``, or finished after their due date."""
    return ta.overdue_tasks(read_table(spark, root, "tasks"), as_of)


def approx_task_users(spark: SparkSession, root: str) -> DataFrame:
    """Per task type: approximate distinct assignees and exact assignments."""
    return ta.approx_task_users(read_table(spark, root, "task_assignments"), read_table(spark, root, "tasks"))


def user_open_workload(spark: SparkSession, root: str) -> DataFrame:
    """Per assignee: open, total and distinct open tasks on latest records."""
    return ta.user_open_workload(read_table(spark, root, "task_assignments"))


def people_current(spark: SparkSession, root: str) -> DataFrame:
    """One current row per user with a display name."""
    return ta.people_current(read_table(spark, root, "people"))


# -- data quality -------------------------------------------------------------
def _all(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def code_variants(spark: SparkSession, root: str) -> DataFrame:
    """Raw spellings of each code under its case- and trailing-space-free form."""
    names = sorted({t for t, _ in q.CODE_COLUMNS})
    return q.code_variants(_all(spark, root, names))


DUPLICATE_REPORT_TABLES = [
    "reviews", "review_links", "review_platforms", "review_children", "submissions", "people",
    "tasks", "task_assignments", "batch_files",
]


def duplicate_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Per raw table: rows, distinct rows and repeated first-column values."""
    return q.duplicate_row_report(_all(spark, root, DUPLICATE_REPORT_TABLES))


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Key values held by more than one row, per keyed table."""
    return q.key_violations(_all(spark, root, list(q.TABLE_KEYS)))


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Per referencing column: references that point to no row."""
    names = ["reviews", "review_links", "review_platforms", "review_children", "submissions", "people",
             "ref_records", "tasks", "task_assignments"]
    return q.orphan_references(_all(spark, root, names))


def lookup_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue keys with several records."""
    return q.lookup_key_conflicts(read_table(spark, root, "ref_records"))


# -- current tables (upserts) -------------------------------------------------
def review_latest_versions(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Merge the review feed into the current review table (one row per review).

    The table is kept in ``store_root``; without it the merge starts afresh.
    """
    store = _fresh_store(spark, store_root, "reviews-current")
    return upsert(store, "reviews_current", _reviews(spark, root), ["dsr_id"], review_version_order())


def task_assignment_latest(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Merge replayed assignment rows into the current assignment table.

    The table is kept in ``store_root``; without it the merge starts afresh.
    """
    store = _fresh_store(spark, store_root, "assignments-current")
    changes = read_table(spark, root, "task_assignments")
    current = upsert(store, "task_assignments_current", changes, ["task_user_id"], ta.assignment_order())
    return current.select(*RETURNED_COLUMNS["task_assignments_current"])


# -- incremental loading ------------------------------------------------------
def _load_inputs(spark: SparkSession, root: str):
    return (
        read_table(spark, root, "batch_files"), read_table(spark, root, "load_requests"),
        read_table(spark, root, "load_marks"),
    )


def _plan(spark: SparkSession, root: str) -> ld.LoadPlan:
    return ld.plan_load(*_load_inputs(spark, root))


def _fresh_store(spark: SparkSession, store_root: str | None, name: str):
    """The given store, or a new empty one below the warehouse for this run."""
    if store_root:
        return store_for(spark, store_root)
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return store_for(spark, f"{base}/govtables-runs/{name}-{uuid.uuid4().hex}")


def batch_manifest(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the batches as files below a new folder, then list that folder."""
    target = out_root or scratch_path(spark, "batches")
    manifest.write_batch_files(read_table(spark, root, "batch_files"), target).count()
    listed = manifest.list_batch_files(spark, target)
    return listed.checkpoint(eager=True)


def manifest_parse(spark: SparkSession, root: str) -> DataFrame:
    """Version, sequence and naming checks per batch path."""
    return _plan(spark, root).parsed


def naming_issues(spark: SparkSession, root: str) -> DataFrame:
    """Batch folders and files whose names break the naming rules."""
    return _plan(spark, root).issues


def version_selection(spark: SparkSession, root: str) -> DataFrame:
    """Batch files of exactly each target's requested version."""
    return _plan(spark, root).selection.select("target", "version", "path", "file_name", "sequence")


def missing_versions(spark: SparkSession, root: str) -> DataFrame:
    """Current requests whose version has no folder for the target."""
    return _plan(spark, root).missing


def version_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Version rotation over each target's request history."""
    return L.version_transitions(read_table(spark, root, "load_requests"))


def resume_marks(spark: SparkSession, root: str) -> DataFrame:
    """Where each requesting target resumes: state, ledger or zero."""
    return _plan(spark, root).resume


def pending_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Pending batches under numeric ordering, numbered in apply order."""
    return _plan(spark, root).pending("numeric").drop("seq_num")


def pending_lexical(spark: SparkSession, root: str) -> DataFrame:
    """Pending batches when sequence and mark compare as text."""
    return _plan(spark, root).pending("lexical").drop("seq_num")


def load_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of each pending batch and the last outcome per target."""
    return _plan(spark, root).outcomes("numeric").select(
        "target", "path", "apply_order", "outcome", "failed", "last_message"
    )


def _ledger_job(spark: SparkSession, root: str, rule: str, store_root: str | None) -> DataFrame:
    batch_files, requests, marks0 = _load_inputs(spark, root)
    store = _fresh_store(spark, store_root, f"ledger-{rule}")
    marks = ld.current_marks(store, marks0)
    update = ld.plan_load(batch_files, requests, marks).ledger(rule).checkpoint(eager=True)
    state, ledger = L.new_state_and_ledger(update, marks, now_literal(None))
    store.write(ld.MARKS_TABLE, state.unionByName(ledger))
    return update


def ledger_stop(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """New state and ledger under the stop-at-first-failure rule, published."""
    return _ledger_job(spark, root, "stop", store_root)


def ledger_continue(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """New state and ledger under the attempt-everything rule, published."""
    return _ledger_job(spark, root, "continue", store_root)


def incremental_load(
    spark: SparkSession, root: str, store_root: str | None = None, existing_max: int = 0
) -> DataFrame:
    """Load pending batches into the users tables; returns the appended rows."""
    store = _fresh_store(spark, store_root, "load")
    return ld.run_load(store, *_load_inputs(spark, root), existing_max=existing_max)["rows"]


def loaded_user_duplicates(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Per target: appended rows, distinct people and shared emails."""
    return ld.loaded_user_duplicates(incremental_load(spark, root, store_root))


def load_history_replay(spark: SparkSession, root: str) -> DataFrame:
    """Replay every request of each target in time order from an empty state."""
    batch_files, requests, _ = _load_inputs(spark, root)
    arrivals = L.first_arrivals(batch_files.drop("payload"))
    return L.replay_history(requests, L.parse_manifest(arrivals), arrivals, batch_files)


def first_bootstrap_file(spark: SparkSession, root: str) -> DataFrame:
    """Per target: least file name in its bootstrap folder."""
    return L.first_bootstrap_file(read_table(spark, root, "batch_files"))


def batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per target and folder: files, distinct paths, payload rows, last change."""
    return L.batch_counts(read_table(spark, root, "batch_files"))


def identity_append(spark: SparkSession, root: str, existing_max: int = 0) -> DataFrame:
    """Every payload row of every batch with the next identity integers."""
    return ld.identity_append(read_table(spark, root, "batch_files"), existing_max)


def initial_load_state(
    spark: SparkSession, root: str, store_root: str | None = None, now: dt.datetime | None = None
) -> DataFrame:
    """Bootstrap state rows for requesting targets without one; appended to the state table."""
    _, requests, marks0 = _load_inputs(spark, root)
    store = _fresh_store(spark, store_root, "state")
    marks = ld.current_marks(store, marks0)
    new = ld.initial_load_state(requests, marks, now).checkpoint(eager=True)
    rows = new.select(
        "target", F.lit("state").alias("kind"), "version", "previous_version", "mark", "stamped", "message"
    )
    store.write(ld.MARKS_TABLE, marks.unionByName(rows))
    return new


def state_stamp_parse(spark: SparkSession, root: str) -> DataFrame:
    """State rows with their text stamp parsed back to a timestamp."""
    return ld.state_stamp_parse(read_table(spark, root, "load_marks"))


# -- table maintenance --------------------------------------------------------
def _conform(spark: SparkSession, root: str, name: str, store_root: str | None) -> DataFrame:
    store = _fresh_store(spark, store_root, f"conform-{name}")
    return mt.conform_table(store, name, read_table(spark, root, name)).select(*RETURNED_COLUMNS[name])


def conform_reviews(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Publish conforming review rows; quarantine the rest with rule names."""
    return _conform(spark, root, "reviews", store_root)


def conform_review_links(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Publish conforming review link rows; quarantine the rest."""
    return _conform(spark, root, "review_links", store_root)


def conform_review_platforms(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Publish conforming platform link rows; quarantine the rest."""
    return _conform(spark, root, "review_platforms", store_root)


def conform_review_children(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Publish conforming child link rows; quarantine the rest."""
    return _conform(spark, root, "review_children", store_root)


def row_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every broken NOT NULL or length rule of the review table."""
    return mt.review_row_violations(_reviews(spark, root))


def backfill_pre_dsr(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Set the pre-review flag on every implementation system record."""
    store = _fresh_store(spark, store_root, "backfill")
    return mt.backfill_pre_dsr(store, read_table(spark, root, "ref_records"))


def add_acknowledged_column(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Add the acknowledgement flag to submissions without rewriting files."""
    store = _fresh_store(spark, store_root, "evolve")
    return mt.add_acknowledged_column(store, read_table(spark, root, "submissions"))


def sequence_keys(
    spark: SparkSession, root: str, store_root: str | None = None, start: int = 1, step: int = 1
) -> DataFrame:
    """Key review links from a bounded sequence and store its next value."""
    store = _fresh_store(spark, store_root, "sequence")
    return mt.sequence_keys(store, read_table(spark, root, "review_links"), start, step)


def apply_schema_version(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Apply the review-workflow schema version as one job."""
    store = _fresh_store(spark, store_root, "schema-version")
    summary = mt.apply_schema_version(
        spark, store, read_table(spark, root, "ref_records"), read_table(spark, root, "submissions")
    )
    t = rr.review_inputs(spark, root)
    rr.build_review_report(
        t["reviews"], t["review_children"], t["review_links"], t["review_platforms"], t["submissions"],
        t["people"], t["ref_records"], store.read("ref_dsr_status"),
    ).createOrReplaceTempView("DSR_VIEW")
    tr.build_task_report(
        read_table(spark, root, "task_assignments"), read_table(spark, root, "tasks"), t["people"],
        t["ref_records"], store.read("ref_task_type"),
    ).createOrReplaceTempView("TASK_DETAILS")
    return summary


def governance_refresh(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Clean the extracts, keep current records, and publish them with both reports at once."""
    raw = _all(spark, root, ["reviews", "review_links", "review_platforms", "review_children", "submissions",
                             "people", "ref_records", "tasks", "task_assignments"])
    return gr.refresh_governance(_fresh_store(spark, store_root, "governance"), raw)


def snapshot_cleanup(spark: SparkSession, root: str, keep: int = 2) -> DataFrame:
    """Publish reviews year by year in a new store and free all but the newest snapshots."""
    return mt.publish_by_year(_fresh_store(spark, None, "retention"), _reviews(spark, root), keep)


# -- model lineage ------------------------------------------------------------
def _edges(spark: SparkSession, root: str) -> DataFrame:
    return graph.model_edges(read_table(spark, root, "review_children"))


def model_descendants(spark: SparkSession, root: str) -> DataFrame:
    """All models reachable from each parent model, with the shortest depth."""
    return graph.transitive_closure(_edges(spark, root))


def lineage_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Models that are their own ancestors, with the shortest cycle."""
    return graph.cycles(graph.transitive_closure(graph.cyclic_part(_edges(spark, root))))


def lineage_roots(spark: SparkSession, root: str) -> DataFrame:
    """Each model's top-most ancestors and its depth below them."""
    return graph.roots(_edges(spark, root))


# -- streaming ----------------------------------------------------------------
def review_change_stream(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Current reviews maintained from the review feed read as a stream."""
    current = changes.review_change_stream(spark, root, _fresh_store(spark, store_root, "review-stream"))
    return current.select(*RETURNED_COLUMNS["review_stream"])


def assignment_status_stream(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Daily assignment events per status from the assignment feed read as a stream."""
    return changes.assignment_status_stream(spark, root, _fresh_store(spark, store_root, "status-stream"))


def batch_stream_load(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Batch files loaded as they arrive, against each target's current version."""
    return batches.batch_stream_load(spark, root, _fresh_store(spark, store_root, "batch-stream"))


def review_report_incremental(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Refresh the published review report for changed reviews only.

    Without ``store_root``, every extract folder has a store of its own below the warehouse.
    """
    own = hashlib.sha256(root.encode()).hexdigest()[:16]
    store = store_for(spark, store_root or f"{default_store_root(spark)}/review-refresh-{own}")
    statuses = seeded_table(spark, store, "ref_dsr_status", status_seed(spark))
    return review_refresh.refresh_review_report(store, rr.review_inputs(spark, root), statuses)["report"]


def review_platform_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Deployed, active current reviews without an active platform link."""
    return ra.review_platform_gaps(_reviews(spark, root), read_table(spark, root, "review_platforms"), status_seed(spark))


def reviewer_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """Per reviewer: approved current reviews and days from submission to approval."""
    return ra.reviewer_turnaround(_reviews(spark, root))


def task_timeline_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Per seeded task type: completed tasks over the type's timeline or past due."""
    return ta.task_timeline_breaches(read_table(spark, root, "tasks"), task_type_seed(spark))


def review_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Status changes between consecutive versions of each review."""
    return ra.review_status_history(_reviews(spark, root))


# -- worklists ----------------------------------------------------------------
def signoff_control_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Active current reviews and the signoff controls they break."""
    return wl.signoff_control_breaches(
        read_table(spark, root, "reviews")
    )


def review_task_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Where the status of reviews and the open workflow tasks disagree."""
    return wl.review_task_gaps(
        read_table(spark, root, "reviews"), read_table(spark, root, "tasks")
    )


def model_deployment_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per model and review: deployment dates and the platforms reached."""
    return wl.model_deployment_timeline(
        read_table(spark, root, "reviews"), read_table(spark, root, "review_children"), read_table(spark, root, "review_platforms"), read_table(spark, root, "ref_records")
    )


def model_change_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per model: the systems that run it or any model below it."""
    return wl.model_change_impact(
        read_table(spark, root, "reviews"), read_table(spark, root, "review_children"), read_table(spark, root, "review_platforms"), read_table(spark, root, "ref_records")
    )


def assignment_reassignments(spark: SparkSession, root: str) -> DataFrame:
    """Each time a task assignment passes from one user to another."""
    return ta.assignment_reassignments(
        read_table(spark, root, "task_assignments"), read_table(spark, root, "assignment_changes")
    )


def model_open_items(spark: SparkSession, root: str, as_of: dt.datetime = ra.DEFAULT_AS_OF) -> DataFrame:
    """Per model: open reviews and tasks, and those overdue at ``as_of``."""
    t = _all(spark, root, ["reviews", "review_children", "tasks", "ref_records"])
    return wl.model_open_items(t["reviews"], t["review_children"], t["tasks"], t["ref_records"], as_of)


def batch_preflight(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Stored batches checked against the users table; bad rows go to a quarantine table."""
    return ld.batch_preflight(_fresh_store(spark, store_root, "preflight"), read_table(spark, root, "batch_files"))


def unattended_tasks(spark: SparkSession, root: str) -> DataFrame:
    """Open tasks that no active person holds."""
    t = _all(spark, root, ["tasks", "task_assignments", "assignment_changes", "people"])
    return wl.unattended_tasks(t["tasks"], t["task_assignments"], t["assignment_changes"], t["people"])


def deployment_blockers(spark: SparkSession, root: str) -> DataFrame:
    """Reviews ready for deployment that rest on models nobody has signed off."""
    return wl.deployment_blockers(_reviews(spark, root), read_table(spark, root, "review_children"))


def raise_review_tasks(
    spark: SparkSession, root: str, store_root: str | None = None, now: dt.datetime = ra.DEFAULT_AS_OF
) -> DataFrame:
    """Add the workflow tasks that current reviews call for and nobody has."""
    store = _fresh_store(spark, store_root, "review-tasks")
    return wl.raise_review_tasks(store, _reviews(spark, root), read_table(spark, root, "tasks"), now)


# -- history --------------------------------------------------------------------
def backlog_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per month: reviews and tasks begun, ended, open and overdue."""
    return hs.backlog_trend(_reviews(spark, root), read_table(spark, root, "tasks"))


def review_audit_trail(spark: SparkSession, root: str) -> DataFrame:
    """Everything that happened to each review, in order."""
    return hs.review_audit_trail(_all(spark, root, [
        "reviews", "review_links", "review_platforms", "review_children", "tasks", "task_assignments", "assignment_changes",
    ]))


def report_changes(spark: SparkSession, root: str, since: dt.datetime = hs.DEFAULT_SINCE) -> DataFrame:
    """Rows that the review report gained and lost since a given time."""
    return hs.report_changes(rr.review_inputs(spark, root), status_seed(spark), since)


def load_repair(spark: SparkSession, root: str, store_root: str | None = None, existing_max: int = 0) -> DataFrame:
    """Load what failed although the ledger moved past it."""
    store = _fresh_store(spark, store_root, "repair")
    return ld.repair_load(store, read_table(spark, root, "batch_files"), read_table(spark, root, "load_marks"), existing_max)
