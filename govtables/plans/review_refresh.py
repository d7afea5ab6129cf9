"""Incremental refresh of the published review report.

A full rebuild joins and numbers every review.  The refresh instead

1. fingerprints each review's fact rows (its versions, associations, platform
   links and child links): per ``dsr_id``, a count and a sum of row hashes,
   which does not depend on row order or partitioning;
2. compares them with the fingerprints stored at the last refresh; reviews
   whose fingerprint changed, appeared or vanished are *changed*;
3. rebuilds report rows only for changed reviews -- a semi-join on the
   changed ids, pushed into every ``dsr_id``-keyed input;
4. writes only the ranges of review ids that hold a changed review.  Every
   other range keeps its files, and ``view_Id`` still equals that of a full
   rebuild, because readers add up the rows of the ranges below.

The report's ranges and the fingerprints they belong to are released together,
so a refresh that dies leaves the last report in use.

The dimensions (people, submissions, catalogue records, statuses) are
fingerprinted as a whole; when one changes, the refresh falls back to a full
rebuild, because a dimension row can reach any review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govtables.operators.ranged import RANGE_SCHEMA, KeyRange, read_numbered, replace_rows
from govtables.plans.review_report import REPORT_COLUMNS, build_review_report
from govtables.sources.snapshots import SnapshotStore

REPORT = "dsr_view"
FINGERPRINTS = "dsr_view_fingerprints"
DIM_FINGERPRINT = "dsr_view_dimension_fingerprint"
RANGES = "dsr_view_ranges"
#: Report rows that are written together; about 1 GB in memory.
RANGE_ROWS = 1_000_000
FACT_TABLES = ["reviews", "review_links", "review_platforms", "review_children"]
DIM_TABLES = ["submissions", "people", "ref_records"]


def _row_hash(df: DataFrame) -> F.Column:
    return F.xxhash64(*[F.col(c) for c in df.columns])


def review_fingerprints(tables: dict[str, DataFrame]) -> DataFrame:
    """Per dsr_id: rows and a sum of row hashes over the review's fact rows."""
    parts = [
        tables[t].select("dsr_id", _row_hash(tables[t]).alias("h"), F.lit(t).alias("t")) for t in FACT_TABLES
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    salted = F.xxhash64(F.col("h"), F.col("t"))
    return rows.groupBy("dsr_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(salted.cast("decimal(38,0)")).alias("fp")
    )


def dimension_fingerprint(tables: dict[str, DataFrame], statuses: DataFrame) -> DataFrame:
    """One row: a fingerprint of every dimension table together."""
    parts = [tables[t].select(F.xxhash64(_row_hash(tables[t]), F.lit(t)).alias("h")) for t in DIM_TABLES]
    parts.append(statuses.select(F.xxhash64("dsr_status_id", "dsr_status").alias("h")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("h").cast("decimal(38,0)")).alias("fp"))


def refresh_review_report(
    store: SnapshotStore, tables: dict[str, DataFrame], statuses: DataFrame, range_rows: int = RANGE_ROWS
) -> dict:
    """Bring the published report up to date; returns the report and the number of changed reviews (None: all)."""
    spark = store.spark
    fps = review_fingerprints(tables).checkpoint(eager=True)
    dims = dimension_fingerprint(tables, statuses).collect()[0]
    old = store.released(REPORT)
    if old and tuple(old[DIM_FINGERPRINT].collect()[0]) == tuple(dims):
        ranges = [KeyRange(*r) for r in old[RANGES].collect()]
        joined = fps.alias("n").join(old[FINGERPRINTS].alias("o"), "dsr_id", "full_outer")
        changed = joined.where(
            ~F.col("n.fp").eqNullSafe(F.col("o.fp")) | ~F.col("n.rows").eqNullSafe(F.col("o.rows"))
        ).select("dsr_id").where("dsr_id IS NOT NULL").checkpoint(eager=True)
        changed_count = changed.count()
        inputs = tables | {t: tables[t].join(changed, "dsr_id", "left_semi") for t in FACT_TABLES}
        keys = changed.withColumnRenamed("dsr_id", "DsrId")
    else:
        ranges, inputs, keys, changed_count = [], tables, None, None
    fresh = build_review_report(
        inputs["reviews"], inputs["review_children"], inputs["review_links"], inputs["review_platforms"],
        inputs["submissions"], inputs["people"], inputs["ref_records"], statuses, numbered=False,
    )
    if changed_count != 0:
        current = replace_rows(store, REPORT, ranges, keys, fresh, REPORT_COLUMNS[1:], range_rows)
        store.release(REPORT, {
            RANGES: store.write(RANGES, spark.createDataFrame(current, RANGE_SCHEMA)),
            FINGERPRINTS: store.write(FINGERPRINTS, fps),
            DIM_FINGERPRINT: store.write(
                DIM_FINGERPRINT, spark.createDataFrame([tuple(dims)], "rows long, fp decimal(38,0)")
            ),
        })
        store.retire(REPORT, [f"{store.root}/{r.path}" for r in ranges if r.path and r not in current])
        ranges = current
    published = read_numbered(store, ranges, fresh.schema, REPORT_COLUMNS[0])
    published.createOrReplaceTempView("DSR_VIEW")
    return {"report": published, "changed_reviews": changed_count}
