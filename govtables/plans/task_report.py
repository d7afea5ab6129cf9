"""The task report: each task assignment with its task, task type, assignee
names, resolved tool name and model, and finding source.

A task's ``GENERIC_TYPE`` decides which catalogue table its ids point to
(a polymorphic reference).  Each route is a left join against the catalogue
reduced to one row per key with a record count; a single projection then picks
the route's values.  Lookups are resolved once per task and only then joined to
the (much larger) assignment table.  A route whose key has several records
fails the job, but only for rows that take that route, mirroring a scalar
subquery evaluated inside the chosen CASE arm.

Routes by type (case and trailing spaces ignored); DEF is the MODEL record of
``TOOL_ID``:

=============================  ==========================  ====================
type                           tool_name                   MODEL_ID
=============================  ==========================  ====================
CUS, CUS Submission            CUS record of TOOL_ID       its model
CUS CR                         CUS record of TOOL_ID       DEF id
CUS RAI                        CUS of the CUS_RAI record   its model
                               of GENERIC_ID
Attestation / EST MIDC         cycle of TOOL_ID            DEF id
OI                             name of the least OI model  least OI model
DSR                            DEF name                    DEF id
other or NULL, no TOOL_ID      'N/A'                       NULL
other or NULL                  DEF name                    DEF id
=============================  ==========================  ====================
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from govtables.functions import code_key, person_name
from govtables.operators.lookups import (
    ambiguity, fail_on, first_per_key, keyed, keyed_types, left_lookup, records_of, require_unambiguous,
)

SEEDED_TASK_TYPES = [103, 104, 105, 106, 107]

REPORT_COLUMNS = [
    "START_DATE", "END_DATE", "DUE_DATE", "GENERIC_ID", "GENERIC_TYPE", "TOOL_ID", "STATUS",
    "TASK_TYPE_ID1", "TOOL_TYPE", "WORKFLOW_NAME", "WORKFLOW_TYPE", "TASK_TYPE_NAME",
    "TASK_RECIPIENT", "TIMELINE_DAYS", "TASK_TYPE_DESC", "USER_ID", "Assigned_user",
    "ROLE_TYPE_CODE", "TASK_USER_STATUS", "TASK_ID", "TASK_TYPE_ID", "TASK_USER_ID", "tool_name",
    "MODEL_ID", "MRF_SOURCE_ID", "MRF_SOURCE_TYPE",
]


def assigned_users(assignments: DataFrame, people: DataFrame) -> DataFrame:
    """Per assigned user id, the sorted distinct names of that user joined by ' | '."""
    users = assignments.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return users.join(user_names(people), "user_id", "left")


def user_names(people: DataFrame) -> DataFrame:
    """Per user id: distinct non-NULL names (display name, else 'last first'),
    sorted by code point and joined with ' | '.  Values are never trimmed."""
    named = people.select("user_id", person_name("display_name", "last_name", "first_name").alias("name"))
    return (
        named.where(F.col("name").isNotNull())
        .groupBy("user_id")
        .agg(F.array_join(F.array_sort(F.collect_set("name")), " | ").alias("assigned_user"))
    )


def _catalogue_lookups(tasks: DataFrame, ref: DataFrame) -> DataFrame:
    """Left-join every catalogue route a task may take (one row per task).

    Routes keyed by ``tool_id`` (CUS, cycles, MODEL, OI) share one pivoted
    lookup, as do those keyed by ``generic_id`` (CUS_RAI, RAI, RM), so the
    task rows are shuffled once per key rather than once per record type.
    """
    by_tool, tool_key = keyed_types(ref, {
        "cus": ("CUS", {"name": "name", "model_id": "model_id"}),
        "att": ("ATTESTATION_CYCLE", {"name": "name"}),
        "midc": ("MIDC_CYCLE", {"name": "name"}),
        "def": ("MODEL", {"name": "name"}),
    })
    by_generic, generic_key = keyed_types(ref, {
        "crai": ("CUS_RAI", {"parent": "parent_id"}),
        "rai": ("RAI", {"source_id": "source_id", "source_type": "source_type"}),
        "rm": ("RM", {"source_id": "source_id", "source_type": "source_type"}),
    })
    cus_via_rai = keyed(records_of(ref, "CUS"), "record_id", {"name": "name", "model_id": "model_id"}, "cus2")
    names = records_of(ref, "MODEL").groupBy(F.col("record_id").alias("id")).agg(F.min("name").alias("name"))
    known = records_of(ref, "OI").join(names, F.col("model_id") == F.col("id")).groupBy(F.col("record_id").alias("oi_key"))
    first_known = known.agg(F.min(F.struct("id", names["name"])).alias("m"))
    oi_model = first_known.select("oi_key", F.col("m.id").alias("oi_model_id"), F.col("m.name").alias("oim_name"))

    t = tasks.withColumn("_g", code_key("generic_type"))
    t = t.join(by_tool, F.col("tool_id") == F.col(tool_key), "left").drop(tool_key)
    t = t.join(by_generic, F.col("generic_id") == F.col(generic_key), "left").drop(generic_key)
    t = left_lookup(t, cus_via_rai, "crai_parent", "cus2")
    t = left_lookup(t, oi_model, "tool_id", "oi")
    return t


def _route(g: Column, values: dict[str, Column], default: Column) -> Column:
    out = None
    for types, value in values.items():
        cond = g.isin(list(types)) if isinstance(types, tuple) else (g == F.lit(types))
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return out.otherwise(default)


def _resolved_columns(t_tool_id: Column, sources: bool = True) -> dict[str, Column]:
    """tool_name, MODEL_ID, MRF source and the conflict message of each task."""
    g = F.col("_g")
    no_tool = t_tool_id.isNull()
    def_id = F.col("def_key")
    tool_name = _route(
        g,
        {
            ("cus", "cus submission"): F.col("cus_name"),
            "cus cr": F.col("cus_name"),
            "cus rai": F.col("cus2_name"),
            "attestation": F.col("att_name"),
            "est midc": F.col("midc_name"),
            "oi": F.col("oim_name"),
            "dsr": F.col("def_name"),
        },
        F.when(no_tool, F.lit("N/A")).otherwise(F.col("def_name")),
    )
    model_id = _route(
        g,
        {
            ("cus", "cus submission"): F.col("cus_model_id"),
            "cus cr": def_id,
            "cus rai": F.col("cus2_model_id"),
            "attestation": def_id,
            "est midc": def_id,
            "oi": F.col("oi_model_id"),
            "dsr": def_id,
        },
        F.when(no_tool, F.lit(None).cast("long")).otherwise(def_id),
    )
    named = ["cus", "cus submission", "cus cr", "cus rai", "attestation", "est midc", "oi", "dsr"]
    other = g.isNull() | ~g.isin(named)
    conflict = F.coalesce(
        ambiguity(g.isin("cus", "cus submission", "cus cr"), "cus", "CUS"),
        ambiguity(g == "cus rai", "crai", "CUS_RAI"),
        ambiguity(g == "cus rai", "cus2", "CUS"),
        ambiguity(g == "attestation", "att", "ATTESTATION_CYCLE"),
        ambiguity(g == "est midc", "midc", "MIDC_CYCLE"),
        ambiguity(g.isin("cus cr", "attestation", "est midc", "dsr") | other, "def", "MODEL"),
        *([ambiguity(g == "rai", "rai", "RAI"), ambiguity(g == "rm", "rm", "RM")] if sources else []),
    )
    mrf_id = F.when(g == "rai", F.col("rai_source_id")).when(g == "rm", F.col("rm_source_id"))
    mrf_type = F.when(g == "rai", F.col("rai_source_type")).when(g == "rm", F.col("rm_source_type"))
    return {
        "tool_name": tool_name, "MODEL_ID": model_id, "MRF_SOURCE_ID": mrf_id,
        "MRF_SOURCE_TYPE": mrf_type, "_conflict": conflict,
    }


def resolve_tasks(tasks: DataFrame, ref_records: DataFrame, sources: bool = True) -> DataFrame:
    """All task columns plus tool_name, MODEL_ID, MRF source and ``_conflict``.

    Without ``sources``, ambiguous RAI and RM records are no conflict, as only
    the MRF source reads them.
    """
    t = _catalogue_lookups(tasks, ref_records)
    cols = _resolved_columns(F.col("tool_id"), sources)
    return t.select(*tasks.columns, *[c.alias(n) for n, c in cols.items()])


def task_tool_resolution(tasks: DataFrame, ref_records: DataFrame) -> DataFrame:
    """Each task's tool name and model id by its generic type; ambiguous taken
    lookups fail the job."""
    r = resolve_tasks(tasks, ref_records, sources=False)
    msg = F.col("_conflict")
    return require_unambiguous(r, msg).select(
        "task_id", "generic_type", "generic_id", "tool_id",
        fail_on(msg, F.col("tool_name"), "string").alias("tool_name"),
        fail_on(msg, F.col("MODEL_ID"), "bigint").alias("model_id"),
    )


def cus_rai_tool_lookup(tasks: DataFrame, ref_records: DataFrame) -> DataFrame:
    """For CUS RAI tasks: the CUS tool reached through the RAI record."""
    crai = keyed(records_of(ref_records, "CUS_RAI"), "record_id", {"parent": "parent_id"}, "crai")
    cus = keyed(records_of(ref_records, "CUS"), "record_id", {"name": "name", "model_id": "model_id"}, "cus")
    t = tasks.where(code_key("generic_type") == "cus rai").select("task_id", "generic_id")
    t = left_lookup(t, crai, "generic_id", "crai")
    t = left_lookup(t, cus, "crai_parent", "cus")
    msg = F.coalesce(ambiguity(F.lit(True), "crai", "CUS_RAI"), ambiguity(F.lit(True), "cus", "CUS"))
    return require_unambiguous(t, msg).select(
        "task_id", "generic_id",
        fail_on(msg, F.col("crai_parent"), "bigint").alias("cus_id"),
        fail_on(msg, F.col("cus_name"), "string").alias("tool_name"),
        fail_on(msg, F.col("cus_model_id"), "bigint").alias("model_id"),
    )


def oi_first_model(tasks: DataFrame, ref_records: DataFrame) -> DataFrame:
    """Per submission referenced by OI tasks: least linked model id and its name."""
    tools = (
        tasks.where((code_key("generic_type") == "oi") & F.col("tool_id").isNotNull())
        .select("tool_id").distinct()
    )
    oi = first_per_key(records_of(ref_records, "OI"), "record_id", "model_id", "oi")
    model = keyed(records_of(ref_records, "MODEL"), "record_id", {"name": "name"}, "oim")
    t = left_lookup(tools, oi, "tool_id", "oi")
    t = left_lookup(t, model, "oi_model_id", "oim")
    msg = ambiguity(F.lit(True), "oim", "MODEL")
    return require_unambiguous(t, msg).select(
        "tool_id",
        F.col("oi_model_id").alias("model_id"),
        fail_on(msg, F.col("oim_name"), "string").alias("model_name"),
        F.coalesce(F.col("oi_candidates"), F.lit(0)).cast("long").alias("candidates"),
    )


def mrf_sources(tasks: DataFrame, ref_records: DataFrame) -> DataFrame:
    """For RAI and RM tasks: source id and type of the finding they point to."""
    g = code_key("generic_type")
    t = tasks.where(g.isin("rai", "rm")).select("task_id", "generic_type", "generic_id", g.alias("_g"))
    rai = keyed(records_of(ref_records, "RAI"), "record_id", {"source_id": "source_id", "source_type": "source_type"}, "rai")
    rm = keyed(records_of(ref_records, "RM"), "record_id", {"source_id": "source_id", "source_type": "source_type"}, "rm")
    t = left_lookup(t, rai, "generic_id", "rai")
    t = left_lookup(t, rm, "generic_id", "rm")
    gg = F.col("_g")
    msg = F.coalesce(ambiguity(gg == "rai", "rai", "RAI"), ambiguity(gg == "rm", "rm", "RM"))
    t = require_unambiguous(t, msg)
    sid = F.when(gg == "rai", F.col("rai_source_id")).otherwise(F.col("rm_source_id"))
    stype = F.when(gg == "rai", F.col("rai_source_type")).otherwise(F.col("rm_source_type"))
    return t.select(
        "task_id", "generic_type", "generic_id",
        fail_on(msg, sid, "bigint").alias("mrf_source_id"),
        fail_on(msg, stype, "string").alias("mrf_source_type"),
    )


def task_assignment_join(assignments: DataFrame, tasks: DataFrame) -> DataFrame:
    """Assignments with a user, joined to their task when its type is seeded."""
    typed = tasks.where(F.col("task_type_id").isin(SEEDED_TASK_TYPES)).select(
        "task_id", "task_type_id", "generic_type", "tool_id"
    )
    asg = assignments.where(F.col("user_id").isNotNull()).select("task_user_id", "task_id", "user_id", "status")
    return asg.join(typed, "task_id", "inner").select(
        "task_user_id", "task_id", "user_id", "status", "task_type_id", "generic_type", "tool_id"
    )


def build_task_report(
    assignments: DataFrame, tasks: DataFrame, people: DataFrame, ref_records: DataFrame, task_types: DataFrame
) -> DataFrame:
    """The task report (see module docstring)."""
    # five seeded rows: a fixed, proven-small broadcast
    types = F.broadcast(task_types.select(
        F.col("task_type_id").alias("tt_id"), F.col("tool_type").alias("TOOL_TYPE"),
        F.col("workflow_name").alias("WORKFLOW_NAME"), F.col("workflow_type").alias("WORKFLOW_TYPE"),
        F.col("task_type_name").alias("TASK_TYPE_NAME"), F.col("task_recipient").alias("TASK_RECIPIENT"),
        F.col("timeline_days").cast("int").alias("TIMELINE_DAYS"), F.col("task_type_desc").alias("TASK_TYPE_DESC"),
    ))
    typed_tasks = tasks.join(types, F.col("task_type_id") == F.col("tt_id"), "inner")
    resolved = resolve_tasks(typed_tasks, ref_records).select(
        "task_id", "task_type_id", "start_date", "end_date", "due_date", "generic_id", "generic_type",
        "tool_id", "tt_id", "TOOL_TYPE", "WORKFLOW_NAME", "WORKFLOW_TYPE", "TASK_TYPE_NAME",
        "TASK_RECIPIENT", "TIMELINE_DAYS", "TASK_TYPE_DESC", "tool_name", "MODEL_ID", "MRF_SOURCE_ID",
        "MRF_SOURCE_TYPE", "_conflict",
    )
    asg = assignments.where(F.col("user_id").isNotNull()).select(
        "task_user_id", "task_id", "user_id", "status", "role_type_code", "task_user_status"
    )
    names = user_names(people).withColumnRenamed("user_id", "name_user_id")
    rows = asg.join(resolved, "task_id", "inner").join(
        names, F.col("user_id") == F.col("name_user_id"), "left"
    )
    msg = F.col("_conflict")
    return require_unambiguous(rows, msg).select(
        F.col("start_date").alias("START_DATE"), F.col("end_date").alias("END_DATE"),
        F.col("due_date").alias("DUE_DATE"), F.col("generic_id").alias("GENERIC_ID"),
        F.col("generic_type").alias("GENERIC_TYPE"), F.col("tool_id").alias("TOOL_ID"),
        F.col("status").alias("STATUS"), F.col("tt_id").alias("TASK_TYPE_ID1"),
        "TOOL_TYPE", "WORKFLOW_NAME", "WORKFLOW_TYPE", "TASK_TYPE_NAME", "TASK_RECIPIENT",
        "TIMELINE_DAYS", "TASK_TYPE_DESC",
        F.col("user_id").alias("USER_ID"), F.col("assigned_user").alias("Assigned_user"),
        F.col("role_type_code").alias("ROLE_TYPE_CODE"), F.col("task_user_status").alias("TASK_USER_STATUS"),
        F.col("task_id").alias("TASK_ID"), F.col("task_type_id").alias("TASK_TYPE_ID"),
        F.col("task_user_id").alias("TASK_USER_ID"),
        fail_on(msg, F.col("tool_name"), "string").alias("tool_name"),
        fail_on(msg, F.col("MODEL_ID"), "bigint").alias("MODEL_ID"),
        fail_on(msg, F.col("MRF_SOURCE_ID"), "bigint").alias("MRF_SOURCE_ID"),
        fail_on(msg, F.col("MRF_SOURCE_TYPE"), "string").alias("MRF_SOURCE_TYPE"),
    )

