"""Numbered tables in ranges: numbers are those of one sort, and unchanged ranges keep their files."""

import random

import pytest

from govtables.operators.ranged import read_numbered, replace_rows
from govtables.sources.snapshots import SnapshotStore

SCHEMA = "id bigint, word string"


def _check(store, ranges, frame, rows):
    got = read_numbered(store, ranges, frame.schema, "no").orderBy("no").collect()
    want = sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or ""))
    assert [tuple(r) for r in got] == [(i, *r) for i, r in enumerate(want, 1)]


def test_changes_leave_other_ranges_in_place(spark, scratch):
    rng, store = random.Random(3), SnapshotStore(spark, scratch)
    rows = [(rng.choice([-5, 7, 2**60, rng.randrange(300)]), rng.choice("abc")) for _ in range(900)] + [(7, None)] * 3
    frame = spark.createDataFrame(rows, SCHEMA)
    ranges = replace_rows(store, "t", [], None, frame, ["id", "word"], 40)
    assert len(ranges) > 5
    _check(store, ranges, frame, rows)
    changes = [([7], [(7, "z")]), ([50, 51], []), ([10**6], [(10**6, "n")] * 5), ([-(2**62)], [(-(2**62), "a")])]
    for ids, fresh in changes:
        keys = spark.createDataFrame([(i,) for i in ids], "id bigint")
        new = replace_rows(store, "t", ranges, keys, spark.createDataFrame(fresh, SCHEMA), ["id", "word"], 40)
        rows = [r for r in rows if r[0] not in ids] + fresh
        _check(store, new, frame, rows)
        assert len(set(new) & set(ranges)) >= len(ranges) - len(ids)
        ranges = new


def test_a_growing_range_is_divided(spark, scratch):
    store = SnapshotStore(spark, scratch)
    rows = [(i, "a") for i in range(50)]
    frame = spark.createDataFrame(rows, SCHEMA)
    ranges = replace_rows(store, "t", [], None, frame, ["id", "word"], 50)
    assert len(ranges) == 1
    more = [(i, "b") for i in range(50, 400)]
    fresh = spark.createDataFrame(more, SCHEMA)
    ranges = replace_rows(store, "t", ranges, fresh.select("id"), fresh, ["id", "word"], 50)
    assert len(ranges) == 8 and max(r.row_count for r in ranges) <= 60
    _check(store, ranges, frame, rows + more)


@pytest.mark.parametrize("ids", [None, [1, 2]])
def test_tables_may_become_empty(spark, scratch, ids):
    store, frame = SnapshotStore(spark, scratch), spark.createDataFrame([(1, "a"), (2, None)], SCHEMA)
    ranges = replace_rows(store, "t", [], None, frame, ["id", "word"], 9)
    keys = ids and spark.createDataFrame([(i,) for i in ids], "id bigint")
    ranges = replace_rows(store, "t", ranges, keys, frame.limit(0), ["id", "word"], 9)
    _check(store, ranges, frame, [])
    ranges = replace_rows(store, "t", ranges, frame.select("id"), frame, ["id", "word"], 9)
    _check(store, ranges, frame, [(1, "a"), (2, None)])
