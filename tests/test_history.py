"""Blocked deployments, changes of the report, and tasks raised once."""

from collections import Counter, defaultdict

from govtables import jobs
from govtables.plans.history import DEFAULT_SINCE
from govtables.operators.latest import REVIEW_VERSION_ORDER, latest_fields, latest_per_key, latest_reviews
from govtables.operators.numbering import RANGE_PREFIX, number_rows
from govtables.plans.common import status_seed
from govtables.plans.review_report import REPORT_COLUMNS, build_review_report, review_inputs
from govtables.plans.worklists import raise_review_tasks, review_task_gaps
from govtables.sources.snapshots import SnapshotStore
from govtables.sources.tables import read_table
from pyspark.sql import functions as F


def test_blockers_equal_plain_search(spark, odd_dir, sf0001):
    for root in (odd_dir, sf0001):
        current = [r for r in latest_reviews(read_table(spark, root, "reviews")).collect()
                   if (r.is_active or "").rstrip(" ").lower() in ("1", "y")]
        children, below = defaultdict(set), defaultdict(set)
        for r in read_table(spark, root, "review_children").collect():
            if r.ims_model_number_child is not None:
                children[r.dsr_id].add(r.ims_model_number_child)
                if r.ims_model_number_parent is not None:
                    below[r.ims_model_number_parent].add(r.ims_model_number_child)
        covers = {r.dsr_id: (children[r.dsr_id] | {r.model_id}) - {None} for r in current}
        signed = set().union(*[covers[r.dsr_id] for r in current if r.dsr_status_id == 8])
        want = set()
        for r in current:
            if r.dsr_status_id == 4:
                seen, level, depth = set(covers[r.dsr_id]), covers[r.dsr_id], 0
                while level:
                    depth += 1
                    level = set().union(*[below[m] for m in level]) - seen
                    seen |= level
                    want |= {(r.dsr_id, m, depth, r.target_deployment_date) for m in level - signed}
        got = [tuple(r) for r in jobs.deployment_blockers(spark, root).collect()]
        assert len(got) == len(set(got)) and set(got) == want


def test_changes_lead_from_the_old_report_to_the_new(spark, sf0001):
    t = review_inputs(spark, sf0001)
    earlier = t["reviews"].where(F.col("updated_date_time").isNull() | (F.col("updated_date_time") < F.lit(str(DEFAULT_SINCE)).cast("timestamp_ntz")))

    def report(reviews):
        built = build_review_report(
            latest_reviews(reviews), t["review_children"], t["review_links"], t["review_platforms"],
            t["submissions"], t["people"], t["ref_records"], status_seed(spark), numbered=False,
        )
        return Counter(tuple(r) for r in built.select(REPORT_COLUMNS[1:]).collect())

    old, new = report(earlier), report(t["reviews"])
    changes = [tuple(r) for r in jobs.report_changes(spark, sf0001).collect()]
    assert Counter({r[2:]: r[1] for r in changes if r[0] == "added"}) == new - old
    assert Counter({r[2:]: r[1] for r in changes if r[0] == "removed"}) == old - new
    assert changes


def test_second_run_raises_no_task(spark, sf0001, scratch):
    store = SnapshotStore(spark, scratch)
    reviews, tasks = (read_table(spark, sf0001, n) for n in ("reviews", "tasks"))
    assert raise_review_tasks(store, reviews, tasks).count() > 0
    assert review_task_gaps(reviews, store.read("tasks")).where("gap = 'missing'").isEmpty()
    assert raise_review_tasks(store, reviews, tasks).isEmpty()


def test_fields_come_from_the_row_that_wins_by_unread_columns(spark):
    # two versions tie on the order columns; the title, which isn't asked for, decides
    rows = [(1, "b", 5, 1), (1, "a", 9, 1), (2, "x", 3, 1), (2, "x", 4, 2), (3, None, None, None)]
    df = spark.createDataFrame(rows, "k long, title string, amount int, version int")
    whole = latest_per_key(df, ["k"], [F.col("version")]).select("k", "amount").collect()
    assert sorted(latest_fields(df, "k", ["version"], ["amount"]).collect()) == sorted(whole) == [(1, 5), (2, 4), (3, None)]


def test_workload_never_reads_long_text_of_settled_reviews(spark):
    rows = [(i, "long text", i, i, i, i) for i in range(5)]
    df = spark.createDataFrame(rows, ["dsr_id", "rationale", "model_id", *REVIEW_VERSION_ORDER])
    text = latest_fields(df, "dsr_id", REVIEW_VERSION_ORDER, ["model_id"])._jdf.queryExecution().toString()
    assert "rationale" not in text


def test_long_texts_sort_by_their_ends_though_ranges_see_their_beginnings(spark):
    head = "x" * RANGE_PREFIX
    rows = [(t, n) for t in (None, "", "a", head, head + "a", head + "b", "y") for n in (None, 1, 2, 3)] * 3
    df = spark.createDataFrame(rows, "t string, n int").repartition(3)
    got = [(r.t, r.n) for r in sorted(number_rows(df, ["t", "n"], num_partitions=5).collect(), key=lambda r: r.row_no)]
    assert got == sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1] is not None, r[1] or 0))
