"""Distributed numbering equals a single-partition row number."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from govtables.operators.numbering import assign_sequence, number_rows, running_offsets, with_previous


def _brute_force(rows, order, part=None):
    # brute force: sort in Python with NULLs first, number per group
    def key(r):
        return tuple((v is not None, v if v is not None else 0) for v in (r[i] for i in order))
    out, counters = [], {}
    for r in sorted(rows, key=key):
        g = r[part] if part is not None else None
        counters[g] = counters.get(g, 0) + 1
        out.append(r + (counters[g],))
    return sorted(out, key=lambda x: tuple((v is None, v) for v in x))


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.integers(0, 3)), min_size=0, max_size=60),
       st.integers(1, 7))
def test_matches_single_partition_row_number(spark, rows, parts):
    df = spark.createDataFrame(rows, "a int, b int").repartition(parts)
    got = number_rows(df, ["a", "b"], name="n", num_partitions=parts).collect()
    got = sorted((tuple(r) for r in got), key=lambda x: tuple((v is None, v) for v in x))
    assert got == _brute_force(rows, [0, 1])


def test_per_group_numbering_with_a_hot_group(spark):
    rnd = random.Random(3)
    # one group holds most rows, including many exact repeats
    rows = [("hot", rnd.randint(0, 50)) for _ in range(3000)] + [(f"g{i % 7}", i) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = sorted(tuple(r) for r in number_rows(df, ["v"], name="n", partition_by=["g"], num_partitions=6).collect())
    want = sorted(_brute_force(rows, [1], part=0))
    assert got == want


def test_no_single_partition_exchange_of_rows(spark):
    df = spark.range(1000).withColumn("k", F.col("id") % 10)
    plan = number_rows(df, ["k", "id"], name="n", num_partitions=4)._jdf.queryExecution().executedPlan().toString()
    lines = [ln.strip(" +-:") for ln in plan.splitlines()]
    for i, ln in enumerate(lines):
        if "Exchange SinglePartition" in ln:
            # only the per-partition count table (one row per partition) may gather in one place
            assert "HashAggregate(keys=[__part" in lines[i + 1]


def test_numbering_equals_window_on_reviews(spark, sf001):
    from govtables.sources.tables import read_table

    rows = read_table(spark, sf001, "reviews").select("dsr_id", "updated_date_time", "dsr_title")
    got = number_rows(rows, ["dsr_id", "updated_date_time", "dsr_title"], name="row_no")
    w = Window.orderBy("dsr_id", "updated_date_time", "dsr_title")
    want = rows.withColumn("row_no", F.row_number().over(w))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_sequence_bounds_fail_the_job(spark):
    df = spark.range(3)
    ok = assign_sequence(df, ["id"], start=10, step=5).orderBy("id").collect()
    assert [int(r["new_id"]) for r in ok] == [10, 15, 20]
    import pytest

    with pytest.raises(Exception, match="sequence exhausted"):
        assign_sequence(df, ["id"], start=10**18 - 2, step=1).collect()


def test_running_offsets(spark):
    df = spark.createDataFrame([(k, k % 4 + 1) for k in range(100)], "k long, w long")
    got = {r["k"]: r["offset"] for r in running_offsets(df, "k", "w", num_partitions=5).collect()}
    acc, want = 0, {}
    for k in range(100):
        want[k] = acc
        acc += k % 4 + 1
    assert got == want


def test_append_with_identity_continues_after_existing_keys(spark):
    from govtables.operators.numbering import append_with_identity

    rows = spark.createDataFrame([("a", 2), ("a", 1), ("b", 1), ("a", 1)], "target string, pos int")
    out = append_with_identity(rows.join(spark.createDataFrame([("a", 10)], "target string, top int"), "target", "left"),
                               ["pos"], key="user_id", existing_max=F.coalesce(F.col("top"), F.lit(0)),
                               partition_by=["target"])
    got = sorted((r["target"], r["pos"], r["user_id"]) for r in out.collect())
    assert got == [("a", 1, 11), ("a", 1, 12), ("a", 2, 13), ("b", 1, 1)]


def test_hot_identical_group_spreads_over_partitions(spark):
    from govtables.operators.numbering import stage_ranges

    # a third of the rows are one identical row; the rest are distinct
    hot = spark.range(3000).select(F.lit(7).alias("k"), F.lit("same").alias("v"))
    rest = spark.range(6000).select((F.col("id") % 500).alias("k"), F.col("id").cast("string").alias("v"))
    staged = stage_ranges(hot.unionByName(rest), ["k", "v"], num_partitions=9)
    sizes = [r[1] for r in staged.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    hot_parts = staged.where((F.col("k") == 7) & (F.col("v") == "same")).select(F.spark_partition_id()).distinct().count()
    assert hot_parts >= 2
    assert max(sizes) <= 2 * (9000 / 9)


def test_running_maximum_of_a_hot_group(spark):
    from govtables.operators.numbering import running_maximum

    rnd = random.Random(5)
    rows = [("hot" if i % 3 else f"g{i % 7}", i, rnd.randint(0, 10**6)) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, at int, v int").repartition(5)
    want, tops = set(), {}
    for g, at, v in rows:
        want.add((g, at, v, tops.get(g)))
        tops[g] = max(v, tops.get(g, v))
    assert {tuple(r) for r in running_maximum(df, "g", ["at"], "v", "before").collect()} == want


def test_previous_rows_of_a_hot_group(spark):
    rng = random.Random(4)
    rows = [(rng.choice([1, 1, 1, 2, None, rng.randrange(9)]), rng.choice([None, *range(40)]), rng.choice("ab")) for _ in range(800)]
    df = spark.createDataFrame(rows, "g long, t long, v string")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    try:
        got = with_previous(df, "g", ["t", "v"], ["t", "v"], "k").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    want = []
    for g in {r[0] for r in rows} - {None}:
        own = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        want += [(*r, i, before and before[1:]) for i, (before, r) in enumerate(zip([None, *own], own), 1)]
    assert sorted(map(repr, want)) == sorted(repr((*r[:4], r.previous and tuple(r.previous))) for r in got)
