"""Plan shape of every lazily planned job: no Cartesian products or nested-loop
joins, no row-at-a-time Python, and nothing but partial aggregates or
per-partition counts ever gathered into a single partition."""

import pytest

from govtables import jobs
from tests.helpers import data_dir

LAZY_JOBS = [
    "review_models", "active_associations", "review_flags", "production_platforms", "review_fanout",
    "review_row_numbers", "review_status_summary", "reviewer_workload", "deployment_delay_quantiles",
    "stale_reviews", "submission_review_status", "system_deployments", "model_review_coverage",
    "review_platform_gaps", "reviewer_turnaround", "review_status_history", "task_assignment_join", "assigned_users", "task_tool_resolution",
    "cus_rai_tool_lookup", "oi_first_model", "mrf_sources", "task_type_durations", "task_timeline_breaches", "overdue_tasks",
    "approx_task_users", "user_open_workload", "people_current", "code_variants", "duplicate_row_report",
    "key_violations", "orphan_references", "lookup_key_conflicts", "row_violations", "manifest_parse",
    "naming_issues", "version_selection", "missing_versions", "version_transitions", "resume_marks",
    "pending_numeric", "pending_lexical", "load_outcomes", "first_bootstrap_file", "batch_counts",
    "identity_append", "state_stamp_parse", "model_descendants", "lineage_cycles", "lineage_roots",
    "load_history_replay", "unattended_tasks", "deployment_blockers", "backlog_trend", "review_audit_trail", "report_changes",
]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_shape(spark, name):
    plan = getattr(jobs, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for forbidden in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]:
        assert forbidden not in plan, forbidden
    lines = [ln.strip(" +-:") for ln in plan.splitlines()]
    for i, ln in enumerate(lines):
        if "Exchange SinglePartition" in ln:
            nxt = lines[i + 1]
            assert "HashAggregate(keys=[]" in nxt or "HashAggregate(keys=[__part" in nxt, nxt


def _formatted(df):
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_catalogue_filters_reach_the_scan(spark):
    plan = _formatted(jobs.task_tool_resolution(spark, data_dir("sf0.001")))
    for record_type in ["CUS", "CUS_RAI", "MODEL", "OI", "RAI", "RM"]:
        assert f"EqualTo(record_type,{record_type})" in plan or f"In(record_type" in plan


def test_review_scan_reads_only_needed_columns(spark):
    plan = _formatted(jobs.review_flags(spark, data_dir("sf0.001")))
    schemas = [ln for ln in plan.splitlines() if ln.startswith("ReadSchema") and "dsr_id" in ln]
    assert schemas and all("rationale" not in ln and "dsr_title" not in ln for ln in schemas)


def test_key_checks_move_no_whole_rows(spark):
    plan = _formatted(jobs.key_violations(spark, data_dir("sf0.001")))
    exchanges = [part for part in plan.split("\n\n") if " Exchange" in part.split("\n")[0]]
    assert exchanges and all("rationale" not in part and "dsr_title" not in part for part in exchanges)
