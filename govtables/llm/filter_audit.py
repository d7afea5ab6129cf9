"""How filters of a corpus overlap, in every order in which they can be applied.

The ids that fail a filter are kept as *sorted posting lists*, one per part of
the corpus, filter and range of ids.  One galloping merge over the lists of a
range counts the ids of each exact combination of filters.  These sizes add up
over all ranges, and every union and difference that an order of filters asks
for is a sum of them.  No range holds more than ``RANGE_IDS`` ids, whatever the
size of the corpus, and texts are read once.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govtables.llm.tables import corpus_table
from govtables.session import checkpoint_dir

#: A power of two.
RANGE_IDS = 4096

#: A: few words, B: repeated words, C: capitals, D: symbols, E: a text that a smaller id has too.
FILTERS = "ABCDE"
_SYMBOLS = re.compile(rb"[#$%&*|]")
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: Bytes that continue a character in UTF-8.
_CONTINUING = bytes(range(0x80, 0xC0))


def failed_filters(text: bytes) -> list[str]:
    """Those of the filters A to D that ``text``, in UTF-8, fails."""
    words = text.split()
    characters = len(text.translate(None, _CONTINUING))
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    fails = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * capitals > 10 * characters,
        "D": _SYMBOLS.search(text) is not None,
    }
    return [name for name, failed in fails.items() if failed]


def judge_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the language), ``failed`` filters and a digest of the text for every row."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(2).to_pylist()]
            failed = pa.array([failed_filters(t) for t in texts], pa.list_(pa.string()))
            digests = pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], failed, digests], ["doc_id", "part", "failed", "digest"])

    read = docs.selectExpr("doc_id", "coalesce(lang, '') AS part", "cast(text AS binary) AS text")
    return read.mapInArrow(judge, "doc_id bigint, part string, failed array<string>, digest binary")


def posting_lists(judged: DataFrame, labels: DataFrame) -> DataFrame:
    """Sorted ids by ``id_range``, ``part`` and ``list``.

    The lists are the filters A to D and ``all`` documents.  Over all parts
    together (null) come the ``first`` document with each text, and those that
    ``labels`` calls ``good`` and ``toxic``.
    """
    own = judged.select("doc_id", "part", F.explode(F.concat(F.array(F.lit("all")), "failed")).alias("list"))
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).selectExpr("doc_id", "'first' AS list")
    good = labels.where("quality = 1").selectExpr("doc_id", "'good' AS list")
    toxic = labels.where("toxic = 1").selectExpr("doc_id", "'toxic' AS list")
    shared = first.unionByName(good).unionByName(toxic).selectExpr("doc_id", "cast(null AS string) AS part", "list")
    return (
        own.unionByName(shared)
        .groupBy(F.shiftright("doc_id", RANGE_IDS.bit_length() - 1).alias("id_range"), "part", "list")
        .agg(F.array_sort(F.collect_set("doc_id")).alias("ids"))
    )


def gallop(ids: Sequence[int], least: int, start: int) -> int:
    """The first place from ``start`` on where ``ids`` reaches ``least``, in steps that double."""
    step = 1
    while start + step < len(ids) and ids[start + step] < least:
        start += step
        step *= 2
    return bisect_left(ids, least, start, min(start + step, len(ids)))


def difference(ids: Sequence[int], without: Sequence[int]) -> list[int]:
    """The sorted ``ids`` that the sorted ``without`` doesn't hold."""
    left, at = [], 0
    for own in without:
        end = gallop(ids, own, at)
        left += ids[at:end]
        at = end + (end < len(ids) and ids[end] == own)
    return left + list(ids[at:])


def combination_sizes(lists: Sequence[Sequence[int]]) -> Counter[int]:
    """How many ids lie in exactly which of the sorted ``lists``, those as the bits of the key.

    The list with the least id is read up to the next id of another list at once.
    """
    sizes: Counter[int] = Counter()
    heads = {i: (0, ids[0]) for i, ids in enumerate(lists) if len(ids)}
    while heads:
        least = min(own for _, own in heads.values())
        holders = [i for i, (_, own) in heads.items() if own == least]
        until = min((own for i, (_, own) in heads.items() if i != holders[0]), default=None)
        for i in holders:
            start = heads[i][0]
            if len(holders) > 1:
                end = start + 1
            else:
                end = len(lists[i]) if until is None else gallop(lists[i], until, start)
            if end < len(lists[i]):
                heads[i] = end, lists[i][end]
            else:
                del heads[i]
        sizes[sum(1 << i for i in holders)] += end - start
    return sizes


def merge_lists(postings: DataFrame) -> DataFrame:
    """``n`` documents, ``good`` and ``toxic`` ones by ``part`` and the exact set of filters they ``fail``.

    Filters are bits of ``fail``, in the order of ``FILTERS``.  Only one range of ids is in a task at a time.
    """
    failed_bits = (1 << len(FILTERS)) - 1

    def merge(table: pa.Table) -> pa.Table:
        lists: dict[str | None, dict[str, list[int]]] = {}
        for part, name, ids in zip(*(table[c].to_pylist() for c in ("part", "list", "ids"))):
            lists.setdefault(part, {})[name] = ids
        shared = lists.pop(None, {})
        rows = []
        for part, own in lists.items():
            own["E"] = difference(own["all"], shared.get("first", []))
            sizes = combination_sizes([*(own.get(f, []) for f in FILTERS), *(shared.get(k, []) for k in ("good", "toxic"))])
            counts = np.zeros((failed_bits + 1, 3), np.int64)
            for held, size in sizes.items():
                marks = held >> len(FILTERS)
                counts[held & failed_bits] += np.array([1, marks & 1, marks >> 1]) * size
            counts[0] = len(own["all"]) - counts[1:, 0].sum(), 0, 0
            rows += [(part, fail, *map(int, counts[fail])) for fail in np.flatnonzero(counts[:, 0]).tolist()]
        columns = [*zip(*rows)] or [()] * 5
        types = [pa.string(), pa.int32(), *[pa.int64()] * 3]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["part", "fail", "n", "good", "toxic"])

    found = postings.groupBy("id_range").applyInArrow(merge, "part string, fail int, n bigint, good bigint, toxic bigint")
    return found.groupBy("part", "fail").agg(*(F.sum(c).alias(c) for c in ("n", "good", "toxic")))


def apply_orders(overlaps: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order, from the counts of ``merge_lists``."""
    orders = [*permutations(range(len(FILTERS)))]
    steps = [(order, step) for order in orders for step in range(len(FILTERS))]
    own = np.array([1 << order[step] for order, step in steps])
    earlier = np.array([sum(1 << f for f in order[:step]) for order, step in steps])
    combinations = np.arange(1 << len(FILTERS))
    fails = (combinations & own[:, None] != 0).astype(np.int64)
    removes = fails * (combinations & earlier[:, None] == 0)
    names = ["".join(FILTERS[f] for f in order) for order, _ in steps]
    number = np.array([step + 1 for _, step in steps], np.int32)

    def report(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part, found in zip(frame["part"], frame["found"]):
                n, good, toxic = np.zeros((3, len(combinations)), np.int64)
                for row in found:
                    n[row["fail"]], good[row["fail"]], toxic[row["fail"]] = row["n"], row["good"], row["toxic"]
                removed = removes @ n
                by_filter = {bit: removed[own == bit].sum() for bit in own}
                yield pd.DataFrame(
                    {
                        "part": part,
                        "filter_order": names,
                        "step": number,
                        "kept": n.sum() - removed.reshape(-1, len(FILTERS)).cumsum(axis=1).ravel(),
                        "removed": removed,
                        "redundant": fails @ n - removed,
                        "unique_fails": n[own],
                        "good_lost": removes @ good,
                        "toxic_lost": removes @ toxic,
                        "shapley": [by_filter[bit] for bit in own],
                    }
                )

    counts = "kept removed redundant unique_fails good_lost toxic_lost shapley".split()
    by_part = overlaps.groupBy("part").agg(F.collect_list(F.struct("fail", "n", "good", "toxic")).alias("found"))
    return by_part.mapInPandas(
        report, f"part string, filter_order string, step int, {', '.join(f'{c} bigint' for c in counts)}"
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each part, order of the filters and step: what stays, what goes, and what went before.

    ``shapley`` sums what a filter removes over all orders.  A null text is
    empty, a null language the part ''.  Rows that repeat an id within a part
    count once and fail what any of them fails; a text is seen before only
    under a smaller id.  Rows without an id count as the least id.  Documents
    without labels are neither good nor toxic.  Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    numbered = docs.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))))
    judged = judge_documents(numbered).checkpoint()
    return apply_orders(merge_lists(posting_lists(judged, labels.where("doc_id IS NOT NULL"))))


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The overlap of five quality filters on all documents, by language."""
    return audit_filters(corpus_table(spark, root, "documents"), corpus_table(spark, root, "labels"))
