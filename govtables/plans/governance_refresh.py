"""The nightly refresh: clean the extracts, keep current records, publish both reports with them.

All eight tables are written as snapshots that nobody reads yet.  One release
then moves readers to them together, so a run that fails on the way leaves
them on the tables and reports of the night before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govtables.operators.constraints import conform
from govtables.operators.latest import latest_per_key, review_version_order
from govtables.plans.common import seeded_table, status_seed, task_type_seed
from govtables.plans.review_report import build_review_report
from govtables.plans.task_analytics import assignment_order
from govtables.plans.task_report import build_task_report
from govtables.schemas import SPECS
from govtables.sources.snapshots import SnapshotStore

RELEASE = "governance"
REVIEW_REPORT, TASK_REPORT = "DSR_VIEW", "TASK_DETAILS"
CONFORMED = ["reviews", "review_links", "review_platforms", "review_children"]

#: The key that each table has one current row of, and what makes a row the latest; the whole row settles ties.
CURRENT = {
    "reviews": (["dsr_id"], review_version_order),
    "review_links": (["id"], list),
    "people": (["user_id"], lambda: [F.col("updated_date_time"), F.col("display_name")]),
    "task_assignments": (["task_user_id"], lambda: [*assignment_order(), F.col("user_id"), F.col("task_id")]),
}


def refresh_governance(store: SnapshotStore, raw: dict[str, DataFrame]) -> DataFrame:
    """Publish the current tables and both reports; one row per table with its counts.

    ``raw`` holds the extracts by name.  Rows that break a rule of their table
    are published in ``<table>_quarantine`` with the names of the rules.
    """
    spark = store.spark
    published, counts = {}, {}
    for name in [*CONFORMED, "people", "task_assignments"]:
        rows, quarantined = raw[name], 0
        if name in CONFORMED:
            rows, broken = conform(rows, SPECS[name])
            quarantined = spark.read.parquet(store.write(f"{name}_quarantine", broken)).count()
        if name in CURRENT:
            key, order = CURRENT[name]
            rows = latest_per_key(rows, key, order())
        published[name] = store.write(name, rows)
        counts[name] = raw[name].count(), quarantined
    t = raw | {name: spark.read.schema(raw[name].schema).parquet(path) for name, path in published.items()}
    published[REVIEW_REPORT] = store.write(REVIEW_REPORT, build_review_report(
        t["reviews"], t["review_children"], t["review_links"], t["review_platforms"], t["submissions"], t["people"],
        t["ref_records"], seeded_table(spark, store, "ref_dsr_status", status_seed(spark)),
    ))
    published[TASK_REPORT] = store.write(TASK_REPORT, build_task_report(
        t["task_assignments"], t["tasks"], t["people"], t["ref_records"],
        seeded_table(spark, store, "ref_task_type", task_type_seed(spark)),
    ))
    store.release(RELEASE, published)
    tables = store.released(RELEASE)
    for name in (REVIEW_REPORT, TASK_REPORT):
        tables[name].createOrReplaceTempView(name)
    summary = [(name, *counts.get(name, (None, None)), table.count()) for name, table in tables.items()]
    return spark.createDataFrame(summary, "table_name string, rows_read bigint, quarantined bigint, published bigint")
