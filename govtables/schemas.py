"""Declared schemas, table rules and seed rows.

Raw extracts are read with the schemas below rather than inferred ones, so a
file with a drifted column type fails at the scan instead of deep inside a
join.  Table specs add what Parquet cannot enforce: keys, NOT NULL columns and
character limits of the governed tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
TS = T.TimestampNTZType()
I = T.IntegerType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


PAYLOAD_ROW = _struct(("first_name", S), ("last_name", S), ("email_id", S))

RAW_SCHEMAS: dict[str, T.StructType] = {
    "reviews": _struct(
        ("dsr_id", L), ("model_id", L), ("dsr_title", S), ("deployment_prior_to_approval", S),
        ("rationale", S), ("mrm_acceptance_of_rationale", S), ("impl_testing_due_date", TS),
        ("target_deployment_date", TS), ("actual_deployment_date", TS), ("release_identifier", S),
        ("dsr_reviewer_id", L), ("source_type", S), ("source_id", L), ("dsr_status", S),
        ("audit_created_date_time", TS), ("audit_created_by", L), ("updated_date_time", TS),
        ("updated_by", L), ("dsr_closure_date", TS), ("is_active", S), ("dsr_submitter_id", L),
        ("dsr_status_id", L), ("dsr_approve_comments", S), ("dsr_reject_comments", S),
        ("acknowledgement_approve_comments", S), ("dsr_submission_date", TS),
        ("dsr_acknowledge_by", L), ("dsr_reviewer_approval_date", TS),
    ),
    "review_links": _struct(
        ("id", L), ("dsr_id", L), ("entity_type", S), ("entity_id", L), ("model_id", L),
        ("association_date", TS), ("entity_in_progress", S), ("is_active", S),
    ),
    "review_platforms": _struct(
        ("id", L), ("dsr_id", L), ("platform_id", L), ("model_id", L), ("ait", S), ("platform", S),
        ("fact_sys_id", L), ("association_date", TS), ("is_active", S),
        ("audit_created_date_time", TS), ("audit_created_by", L), ("updated_date_time", TS),
        ("updated_by", L),
    ),
    "review_children": _struct(
        ("dsr_ims_association_id", L), ("dsr_id", L), ("ims_model_number_parent", L),
        ("ims_model_number_child", L), ("association_date", TS), ("is_active", S),
        ("audit_created_date_time", TS), ("audit_created_by", L), ("updated_date_time", TS),
        ("updated_by", L),
    ),
    "submissions": _struct(
        ("submission_id", L), ("model_id", L), ("submission_status", S), ("created_date_time", TS),
        ("dsr_acknowledged", S),
    ),
    "people": _struct(
        ("user_id", L), ("full_name", S), ("display_name", S), ("last_name", S), ("first_name", S),
        ("email_id", S), ("is_active", S), ("updated_date_time", TS),
    ),
    "ref_records": _struct(
        ("record_type", S), ("record_id", L), ("name", S), ("model_id", L), ("parent_id", L),
        ("source_id", L), ("source_type", S), ("flag", S),
    ),
    "tasks": _struct(
        ("task_id", L), ("task_type_id", L), ("start_date", TS), ("end_date", TS), ("due_date", TS),
        ("generic_id", L), ("generic_type", S), ("tool_id", L),
    ),
    "task_assignments": _struct(
        ("task_user_id", L), ("task_id", L), ("user_id", L), ("status", S), ("role_type_code", S),
        ("task_user_status", S), ("assigned_date_time", TS),
    ),
    "batch_files": _struct(
        ("path", S), ("target", S), ("folder", S), ("file_name", S), ("modified_at", TS),
        ("attempt_output", S), ("payload", T.ArrayType(PAYLOAD_ROW, True)),
    ),
    "load_requests": _struct(("request_id", L), ("target", S), ("requested_at", TS), ("version", S)),
    "load_marks": _struct(
        ("target", S), ("kind", S), ("version", S), ("previous_version", S), ("mark", S),
        ("stamped", S), ("message", S),
    ),
}
#: The later feed of assignments repeats their layout.
RAW_SCHEMAS["assignment_changes"] = RAW_SCHEMAS["task_assignments"]


@dataclass(frozen=True)
class Rule:
    """One column rule of a governed table."""

    column: str
    not_null: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """A governed table: its typed schema, key and column rules."""

    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    rules: tuple[Rule, ...] = field(default_factory=tuple)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _rules(not_null: list[str], lengths: dict[str, int], order: list[str]) -> tuple[Rule, ...]:
    out = []
    for c in order:
        if c in not_null or c in lengths:
            out.append(Rule(c, c in not_null, lengths.get(c)))
    return tuple(out)


# Declared NOT NULL columns and character limits of the review workflow tables.
REVIEW_NOT_NULL = ["dsr_id", "model_id", "dsr_title", "is_active"]
REVIEW_LENGTHS = {
    "dsr_title": 500, "rationale": 1000, "dsr_approve_comments": 1000, "dsr_reject_comments": 1000,
    "acknowledgement_approve_comments": 1000, "release_identifier": 50, "source_type": 50,
    "dsr_status": 50, "deployment_prior_to_approval": 1, "mrm_acceptance_of_rationale": 1,
    "is_active": 1,
}
LINK_NOT_NULL = ["id", "dsr_id", "is_active"]
LINK_LENGTHS = {"entity_type": 50, "entity_in_progress": 1, "is_active": 1}
PLATFORM_NOT_NULL = ["id", "dsr_id", "ait", "is_active"]
PLATFORM_LENGTHS = {"ait": 1, "platform": 100, "is_active": 1}
CHILD_NOT_NULL = ["dsr_ims_association_id", "dsr_id", "is_active"]
CHILD_LENGTHS = {"is_active": 1}

SPECS: dict[str, TableSpec] = {
    "reviews": TableSpec(
        "reviews", RAW_SCHEMAS["reviews"], ("dsr_id",),
        _rules(REVIEW_NOT_NULL, REVIEW_LENGTHS, RAW_SCHEMAS["reviews"].fieldNames()),
    ),
    "review_links": TableSpec(
        "review_links", RAW_SCHEMAS["review_links"], ("id",),
        _rules(LINK_NOT_NULL, LINK_LENGTHS, RAW_SCHEMAS["review_links"].fieldNames()),
    ),
    "review_platforms": TableSpec(
        "review_platforms", RAW_SCHEMAS["review_platforms"], ("id",),
        _rules(PLATFORM_NOT_NULL, PLATFORM_LENGTHS, RAW_SCHEMAS["review_platforms"].fieldNames()),
    ),
    "review_children": TableSpec(
        "review_children", RAW_SCHEMAS["review_children"], ("dsr_ims_association_id",),
        _rules(CHILD_NOT_NULL, CHILD_LENGTHS, RAW_SCHEMAS["review_children"].fieldNames()),
    ),
    "submissions": TableSpec("submissions", RAW_SCHEMAS["submissions"], ("submission_id",)),
    "tasks": TableSpec("tasks", RAW_SCHEMAS["tasks"], ("task_id",)),
    "task_assignments": TableSpec("task_assignments", RAW_SCHEMAS["task_assignments"], ("task_user_id",)),
    "people": TableSpec("people", RAW_SCHEMAS["people"], ("user_id",)),
    "load_requests": TableSpec("load_requests", RAW_SCHEMAS["load_requests"], ("request_id",)),
    "users": TableSpec(
        "users",
        T.StructType([
            T.StructField("user_id", I, False), T.StructField("first_name", S, True),
            T.StructField("last_name", S, True), T.StructField("email_id", S, True),
        ]),
        ("user_id",),
        (Rule("user_id", True), Rule("first_name", True, 250), Rule("last_name", True, 250),
         Rule("email_id", True, 250)),
    ),
}

# Review statuses seeded by the schema version, numbered 1..8 by a fresh sequence.
STATUS_NAMES = [
    "Draft",
    "Cancelled",
    "Model Retired",
    "Ready for Deployment",
    "Deployed - Pending FLU Review",
    "Deployed - Pending MRM Review",
    "Ready for Deployment - Returned",
    "Complete",
]
#: Status ids that count as approved by the reviewer, and as acknowledged.
APPROVED_STATUS_IDS = (6, 8)
COMPLETE_STATUS_ID = 8
READY_STATUS_ID = 4

STATUS_SCHEMA = _struct(
    ("dsr_status_id", L), ("dsr_status", S), ("is_active", S), ("audit_created_date_time", TS),
    ("audit_created_by", L), ("updated_date_time", TS), ("updated_by", L),
)

# Task types seeded by the schema version:
# (id, tool type, workflow type, workflow name, name, recipient, timeline days, description, computed)
TASK_TYPES = [
    (103, "Model", "DSR", "Deployment Signoff Review", "Complete DSR", "MD, BA", 5,
     "When DSR is first created", "N"),
    (104, "Model", "DSR", "Deployment Signoff Review", "Submit Implementation Evidence", "MD, BA", 0,
     "When DSR form is accepted", "Y"),
    (105, "Model", "DSR", "Deployment Signoff Review", "Review Implementation Evidence", "DSR Reviewer", 5,
     "When deployed and implementation evidence is submitted", "N"),
    (106, "Model", "DSR", "Deployment Signoff Review", "Acknowledge Implementation Evidence", "MVL", 5,
     "When DSR Reviewer approves the implementation evidence", "N"),
    (107, "Model", "DSR", "Deployment Signoff Review", "Returned - Submit Implementation Evidence", "MD, BA", 0,
     "If DSR Reviewer or MVL returns the implementation evidence", "Y"),
]
TASK_TYPE_SCHEMA = _struct(
    ("task_type_id", L), ("tool_type", S), ("workflow_type", S), ("workflow_name", S),
    ("task_type_name", S), ("task_recipient", S), ("timeline_days", I), ("task_type_desc", S),
    ("is_computed", S),
)

# Submission statuses during which the reviewed entity is still in progress.
IN_PROGRESS_STATUSES = ["initial assessment", "model development", "model validation"]

#: The actor id that stamps rows written by setup jobs.
SETUP_ACTOR = -4

#: Inclusive bound of a declared sequence: +/- (10^18 - 1).
SEQUENCE_LIMIT = 10**18 - 1
