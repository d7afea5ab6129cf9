"""The incremental refresh of the review report equals a full rebuild."""

from pyspark.sql import functions as F

from govtables.plans.common import status_seed
from govtables.plans.review_refresh import refresh_review_report
from govtables.plans.review_report import build_review_report, review_inputs
from govtables.sources.snapshots import SnapshotStore
from tests.helpers import assert_same


def _full(t, statuses):
    return build_review_report(
        t["reviews"], t["review_children"], t["review_links"], t["review_platforms"],
        t["submissions"], t["people"], t["ref_records"], statuses,
    )


def test_refresh_matches_full_rebuild(spark, sf001, scratch):
    store = SnapshotStore(spark, scratch)
    statuses = status_seed(spark)
    t = review_inputs(spark, sf001)
    first = refresh_review_report(store, t, statuses)
    assert first["changed_reviews"] is None

    ids = [r[0] for r in t["reviews"].select("dsr_id").distinct().orderBy("dsr_id").limit(400).collect()]
    changed = dict(t)
    # retitle some reviews, drop links of others, add a copy of one review under a new id
    changed["reviews"] = t["reviews"].withColumn(
        "dsr_title", F.when(F.col("dsr_id").isin(ids[10:20]), F.lit("retitled")).otherwise(F.col("dsr_title"))
    ).unionByName(t["reviews"].where(F.col("dsr_id") == ids[5]).withColumn("dsr_id", F.lit(10**12)))
    changed["review_links"] = t["review_links"].where(~F.col("dsr_id").isin(ids[100:130])).unionByName(
        t["review_links"].where(F.col("dsr_id") == ids[5]).withColumn("dsr_id", F.lit(10**12))
    )
    second = refresh_review_report(store, changed, statuses)
    with_links = changed["review_links"].sparkSession.createDataFrame([(i,) for i in ids[100:130]], "dsr_id long")
    dropped = t["review_links"].join(with_links, "dsr_id", "left_semi").select("dsr_id").distinct().count()
    assert second["changed_reviews"] == 10 + dropped + 1
    full = _full(changed, statuses)
    assert_same(second["report"], full.columns, [tuple(r) for r in full.collect()])
    # nothing changed: nothing is rebuilt and the report stays the same
    third = refresh_review_report(store, changed, statuses)
    assert third["changed_reviews"] == 0
    assert_same(third["report"], full.columns, [tuple(r) for r in full.collect()])


def test_dimension_change_rebuilds_everything(spark, sf0001, scratch):
    store = SnapshotStore(spark, scratch)
    statuses = status_seed(spark)
    t = review_inputs(spark, sf0001)
    refresh_review_report(store, t, statuses)
    changed = dict(t)
    changed["people"] = t["people"].withColumn("full_name", F.upper("full_name"))
    out = refresh_review_report(store, changed, statuses)
    assert out["changed_reviews"] is None
    full = _full(changed, statuses)
    assert_same(out["report"], full.columns, [tuple(r) for r in full.collect()])
