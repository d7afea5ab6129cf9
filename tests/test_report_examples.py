"""Worked examples of both reports, built from small made-up rows."""

import pytest

from govtables.plans.common import status_seed, task_type_seed
from govtables.plans.review_report import build_review_report
from govtables.plans.task_report import build_task_report, task_tool_resolution
from tests.helpers import frame


def test_review_report_example(spark):
    reviews = frame(spark, "reviews", [
        dict(dsr_id=1, model_id=10, dsr_status_id=8, source_id=100, is_active="1", dsr_title="t1"),
        dict(dsr_id=2, model_id=20, dsr_status_id=6, is_active="1", dsr_title="t2"),
        dict(dsr_id=3, model_id=30, dsr_status_id=1, is_active="1", dsr_title="t3"),
        dict(dsr_id=4, model_id=40, dsr_status_id=1, is_active="0", dsr_title="t4"),
    ])
    children = frame(spark, "review_children", [
        dict(dsr_ims_association_id=1, dsr_id=1, ims_model_number_child=10, is_active="1"),
        dict(dsr_ims_association_id=2, dsr_id=1, ims_model_number_child=11, is_active="1"),
        dict(dsr_ims_association_id=3, dsr_id=1, ims_model_number_child=None, is_active="1"),
        dict(dsr_ims_association_id=4, dsr_id=2, ims_model_number_child=21, is_active="1"),
    ])
    links = frame(spark, "review_links", [
        dict(id=1, dsr_id=1, entity_id=100, model_id=10, is_active="1"),
        dict(id=2, dsr_id=2, entity_id=200, model_id=21, is_active="1"),
        dict(id=3, dsr_id=3, entity_id=300, model_id=30, is_active="0"),
        dict(id=4, dsr_id=4, entity_id=400, model_id=40, is_active="1"),
    ])
    subs = frame(spark, "submissions", [dict(submission_id=100, model_id=10, submission_status="Model Validation")])
    platforms = frame(spark, "review_platforms", [
        dict(id=1, dsr_id=2, fact_sys_id=7, ait="Y", is_active="1"),
        dict(id=2, dsr_id=2, fact_sys_id=8, ait="Y", is_active="0"),
    ])
    ref = frame(spark, "ref_records", [
        dict(record_type="IMPL_SYSTEM", record_id=7, parent_id=1, flag="N", name="Desktop"),
        dict(record_type="IMPL_SYSTEM", record_id=8, parent_id=1, flag=None, name="Unused"),
        dict(record_type="SYSTEM", record_id=1, name="Grid"),
    ])
    people = frame(spark, "people", [])
    out = build_review_report(reviews, children, links, platforms, subs, people, ref, status_seed(spark))
    got = [tuple(r) for r in out.select(
        "view_Id", "DsrId", "ModelId", "IsSource", "EntityInProgress", "ProductionPlatform",
        "DsrReviewerApproval", "MRMAcknowledgement").orderBy("view_Id").collect()]
    assert got == [
        (1, 1, None, "N", "Y", None, "Y", "Y"),
        (2, 1, 10, "Y", "Y", None, "Y", "Y"),
        (3, 1, 11, "N", "Y", None, "Y", "Y"),
        (4, 2, 21, "N", "N", "Desktop", "Y", "N"),
        (5, 2, 21, "N", "N", "Grid", "Y", "N"),
    ]


def _task_catalogue(spark):
    return frame(spark, "ref_records", [
        dict(record_type="MODEL", record_id=5, name="M5"), dict(record_type="MODEL", record_id=6, name="M6"),
        dict(record_type="CUS", record_id=5, name="C5", model_id=6),
        dict(record_type="CUS_RAI", record_id=70, parent_id=5),
        dict(record_type="ATTESTATION_CYCLE", record_id=5, name="A5"),
        dict(record_type="MIDC_CYCLE", record_id=5, name="E5"),
        dict(record_type="OI", record_id=5, model_id=6), dict(record_type="OI", record_id=5, model_id=5),
        dict(record_type="OI", record_id=5, model_id=1),
        dict(record_type="RAI", record_id=70, source_id=900, source_type="X"),
        dict(record_type="RM", record_id=70, source_id=901, source_type="Z"),
    ])


ROUTES = [
    ("CUS", 5, "C5", 6), ("CUS Submission", 5, "C5", 6), ("CUS CR", 5, "C5", 5), ("CUS RAI", None, "C5", 6),
    ("Attestation", 5, "A5", 5), ("EST MIDC", 5, "E5", 5), ("DSR", 5, "M5", 5), ("DSR", None, None, None),
    ("OI", 5, "M5", 5), ("RAI", 5, "M5", 5), ("RM", None, "N/A", None), (None, 404, None, None),
    ("cus cr ", 5, "C5", 5),
]


def test_tool_routes(spark):
    tasks = frame(spark, "tasks", [
        dict(task_id=i, task_type_id=103, generic_id=70, generic_type=g, tool_id=tool) for i, (g, tool, _, _) in enumerate(ROUTES)
    ])
    got = {r["task_id"]: (r["tool_name"], r["model_id"]) for r in task_tool_resolution(tasks, _task_catalogue(spark)).collect()}
    assert got == {i: (name, model) for i, (_, _, name, model) in enumerate(ROUTES)}


def test_task_report_sources_and_names(spark):
    tasks = frame(spark, "tasks", [
        dict(task_id=1, task_type_id=103, generic_id=70, generic_type="RAI", tool_id=5),
        dict(task_id=2, task_type_id=104, generic_id=70, generic_type="RM", tool_id=None),
        dict(task_id=3, task_type_id=108, generic_id=70, generic_type="DSR", tool_id=5),
    ])
    # made-up people for the test
    people = frame(spark, "people", [
        dict(user_id=1, display_name="A&B"), dict(user_id=1, display_name="<b>"),
        dict(user_id=2, last_name="Doe", first_name="Sam"), dict(user_id=3, last_name="Doe"),
    ])
    assignments = frame(spark, "task_assignments", [
        dict(task_user_id=10, task_id=1, user_id=1), dict(task_user_id=11, task_id=2, user_id=2),
        dict(task_user_id=12, task_id=2, user_id=3), dict(task_user_id=13, task_id=1, user_id=None),
        dict(task_user_id=14, task_id=3, user_id=1), dict(task_user_id=15, task_id=2, user_id=99),
    ])
    out = build_task_report(assignments, tasks, people, _task_catalogue(spark), task_type_seed(spark))
    got = sorted(tuple(r) for r in out.select("TASK_USER_ID", "Assigned_user", "MRF_SOURCE_ID", "MRF_SOURCE_TYPE").collect())
    assert got == [(10, "<b> | A&B", 900, "X"), (11, "Doe Sam", 901, "Z"), (12, None, 901, "Z"), (15, None, 901, "Z")]


def test_ambiguous_lookup_fails_only_when_taken(spark):
    ref = _task_catalogue(spark).unionByName(frame(spark, "ref_records", [dict(record_type="CUS", record_id=5, name="C5b")]))
    cus_task = frame(spark, "tasks", [dict(task_id=1, generic_type="CUS", tool_id=5)])
    dsr_task = frame(spark, "tasks", [dict(task_id=2, generic_type="DSR", tool_id=5)])
    assert task_tool_resolution(dsr_task, ref).collect()[0]["tool_name"] == "M5"
    with pytest.raises(Exception, match="several CUS records"):
        task_tool_resolution(cus_task, ref).collect()
