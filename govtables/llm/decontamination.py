"""Finding benchmark items inside documents, however long these are.

The search is a *size-partitioned MinHash containment search*.  A short item
has next to no Jaccard similarity with a long document, so documents are seen
as windows.  Items are partitioned by size into classes of doubling width, and
each class is searched in windows as long as its largest item: at least one
window then overlaps enough of a contained item for their minimum hashes to
meet.  Windows of larger classes are merged from those of the smallest.

Candidates are verified by exact containment of shingles.  Everything is built
from DataFrame functions.  Texts are shuffled once; the minimum hashes meet the
items where they are computed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from govtables.llm.tables import corpus_table
from govtables.session import checkpoint_dir

#: Rows of about 40 bytes, so a broadcast stays under 80 MB; above it, both sides are shuffled.
_BROADCAST_ROWS = 2_000_000
_CANDIDATE = ["doc_id", "item_id"]


def shingle_rows(texts: DataFrame, words: int, *keep: str) -> DataFrame:
    """A row per shingle of ``text``: its ``place`` and 64-bit ``shingle``.

    Words are runs of letters and digits in lower case.  Texts with fewer than
    ``words`` words have no shingles.
    """
    split = F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), "")
    count = F.size("word") - (words - 1)
    runs: Column = F.arrays_zip(*[F.slice("word", i + 1, count).alias(f"w{i}") for i in range(words)])
    rows = texts.select(*keep, split.alias("word")).where(count > 0)
    rows = rows.select(*keep, F.posexplode(runs).alias("place", "run"))
    return rows.select(*keep, "place", F.xxhash64("run").alias("shingle"))


def _minima(rows: DataFrame, hashes: list[Column], *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.min(h).alias(f"m{j}") for j, h in enumerate(hashes)])


def _bounded(rows: DataFrame) -> DataFrame:
    """``rows``, to be broadcast if they are few; counted, so pass a checkpointed table."""
    return F.broadcast(rows) if rows.count() <= _BROADCAST_ROWS else rows


def contained_items(
    docs: DataFrame, items: DataFrame, words: int = 5, containment: float = 0.8, permutations: int = 16
) -> DataFrame:
    """Pairs of a document and an item of whose shingles it holds at least ``containment``.

    Returns ``doc_id``, ``item_id``, ``item_shingles``, ``found_shingles`` and
    ``containment``.  Rows that repeat an id are one document or item; rows
    with a null id or text, and items of fewer than ``words`` words, match
    nothing.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    known = shingle_rows(items.where("item_id is not null"), words, "item_id").select("item_id", "shingle")
    known = known.distinct().checkpoint()
    sizes = known.groupBy("item_id").agg(F.count("*").alias("item_shingles"))
    sized = sizes.withColumn("size_class", F.ceil(F.log2("item_shingles")).cast("int"))
    classes = sorted(r[0] for r in sized.select("size_class").distinct().collect())  # at most 63
    if not classes:
        return docs.select("doc_id").limit(0).join(sizes.limit(0)).selectExpr(
            *_CANDIDATE, "item_shingles", "0L AS found_shingles", "0D AS containment"
        )

    hashes = [F.xxhash64(F.lit(j), "shingle") for j in range(permutations)]
    minima = [F.col(f"m{j}") for j in range(permutations)]
    met = F.posexplode(F.array(*minima)).alias("permutation", "minimum")
    wanted = known.join(sized, "item_id")
    wanted = _minima(wanted, hashes, "item_id", "size_class").select("item_id", "size_class", met).checkpoint()

    # all windows of a document are built where its text has been sent
    places = shingle_rows(docs.repartition("doc_id"), words, "doc_id")
    places = places.withColumn("part", F.shiftright("place", classes[0])).drop("place")
    parts = _minima(places, hashes, "doc_id", "part")
    grown = parts.withColumn("size_class", F.explode(F.array(*map(F.lit, classes))))
    grown = grown.withColumn("window", F.expr(f"part >> (size_class - {classes[0]})"))
    windows = _minima(grown, minima, "doc_id", "size_class", "window").select("doc_id", "size_class", met)
    candidates = windows.join(_bounded(wanted), ["size_class", "permutation", "minimum"])
    candidates = candidates.select(*_CANDIDATE).distinct().checkpoint()

    texts = docs.join(_bounded(candidates.select("doc_id").distinct()), "doc_id", "left_semi")
    there = shingle_rows(texts, words, "doc_id").select("doc_id", "shingle")
    found = candidates.join(known, "item_id").join(there, ["doc_id", "shingle"], "left_semi")
    found = found.groupBy(*_CANDIDATE).agg(F.count("*").alias("found_shingles")).join(sizes, "item_id")
    share = F.col("found_shingles") / F.col("item_shingles")
    return found.select(*_CANDIDATE, "item_shingles", "found_shingles", share.alias("containment")).where(
        F.col("containment") >= containment
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold an item of the benchmark, with the item."""
    return contained_items(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))
