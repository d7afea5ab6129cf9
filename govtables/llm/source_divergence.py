"""How differently the sources of a language use its words.

Every source is a column of term counts over the vocabulary of its language.
The vocabulary is reordered so that terms with equal counts lie side by side,
and each column is kept as runs of equal counts.  Two sources are compared by
intersecting the bounds of their runs: the difference of their word shares is
computed once per stretch and multiplied by its length.  Most terms of a large
vocabulary are rare, so columns have far fewer runs than terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from govtables.llm.tables import corpus_table
from govtables.session import checkpoint_dir

#: A term belongs to the vocabulary from so many documents on.
LEAST_DOCUMENTS = 30
#: Shares of a billion, each count raised by this much.
SCALE = 1_000_000_000
SMOOTHING = 5
#: Terms are listed up to this rank.
LISTED_TERMS = 50

#: Lower-cases A-Z and turns every other ASCII character that is no letter into a space.
_LETTERS = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
#: Counted terms that a task holds before it hands them on.
_HELD_TERMS = 1_000_000
#: Counts that a task compares at once: terms times sources.
_CELLS = 400_000


def count_terms(docs: DataFrame) -> DataFrame:
    """``n`` occurrences of every ``term`` by ``lang`` and ``source``, and ``documents`` that hold it by ``lang`` (source null)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, Counter[bytes]] = defaultdict(Counter)
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = text.translate(_LETTERS).split()
                found[lang, source].update(words)
                found[lang, None].update(set(words))
            if sum(map(len, found.values())) > _HELD_TERMS:
                yield from _count_rows(found)
                found.clear()
        yield from _count_rows(found)

    read = docs.selectExpr("coalesce(lang, '')", "coalesce(source, '')", "cast(coalesce(text, '') AS binary)")
    counts = read.mapInArrow(count, "lang string, source string, term string, n bigint")
    return counts.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"))


def _count_rows(found: dict[tuple, Counter[bytes]]) -> Iterator[pa.RecordBatch]:
    for (lang, source), terms in found.items():
        if terms:
            columns = [
                pa.array([lang] * len(terms), pa.string()),
                pa.array([source] * len(terms), pa.string()),
                pa.array([*terms], pa.binary()).cast(pa.string()),
                pa.array([*terms.values()], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n"])


def vocabulary(counts: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``lang``, ``term`` and ``counts``, its occurrences by source, of terms in so many documents of the language.

    A term has at most one entry for each source.
    """
    entry = F.when(F.col("source").isNotNull(), F.struct("source", "n"))
    by_term = counts.groupBy("lang", "term").agg(
        F.array_sort(F.collect_list(entry)).alias("counts"), F.max(F.when(F.col("source").isNull(), F.col("n"))).alias("documents")
    )
    return by_term.where(F.col("documents") >= least_documents).drop("documents")


def language_sources(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """By ``lang``: its ``sources`` with their total counts, and ``terms``, the size of its vocabulary."""
    groups = docs.selectExpr("coalesce(lang, '') AS lang", "coalesce(source, '') AS source").distinct()
    totals = kept.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = groups.join(totals, ["lang", "source"], "left").groupBy("lang")
    listed = sources.agg(F.array_sort(F.collect_list(F.struct("source", F.coalesce("total", F.lit(0)).alias("total")))).alias("sources"))
    sizes = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    return listed.join(sizes, "lang", "left").withColumn("terms", F.coalesce("terms", F.lit(0)))


def share(count: int, total: int, terms: int) -> int:
    """A term's smoothed share of a source, in billionths, rounded down and raised by one."""
    return 1 + SCALE * (count + SMOOTHING) // (total + SMOOTHING * terms)


def _share(count: Column, total: Column, terms: Column) -> Column:
    """``share`` on columns, in decimals that hold any count."""
    raised = (count + SMOOTHING).cast("decimal(27,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", raised, (total + SMOOTHING * terms).cast("decimal(27,0)")) + 1


class Runs:
    """A column of counts as runs of equal ones: where each ends, and the share it stands for."""

    def __init__(self, column: np.ndarray, ends: np.ndarray, total: int, terms: int):
        last = np.append(np.flatnonzero(np.diff(column)), len(column) - 1)
        self.ends = ends[last]
        self.shares = np.array([share(c, total, terms) for c in column[last].tolist()], np.int64)

    def distance(self, other: Runs) -> int:
        """The differences of all shares, summed over the terms."""
        ends = np.union1d(self.ends, other.ends)
        lengths = np.diff(ends, prepend=0)
        own = self.shares[np.searchsorted(self.ends, ends)]
        return int((np.abs(own - other.shares[np.searchsorted(other.ends, ends)]) * lengths).sum())


def clustered_runs(table: np.ndarray, lengths: np.ndarray, totals: list[int], terms: int) -> list[Runs]:
    """The columns of ``table`` as runs, after its rows were reordered to make these long.

    Each row stands for ``lengths`` terms.  Rows are sorted by the column with
    the fewest different counts first, which leaves the most to be gained for the others.
    """
    variety = np.array([len(np.unique(column)) for column in table.T])
    order = np.lexsort(table.T[np.argsort(-variety, kind="stable")])
    ends = lengths[order].cumsum()
    return [Runs(column, ends, total, terms) for column, total in zip(table[order].T, totals)]


def source_distances(kept: DataFrame, languages: DataFrame) -> DataFrame:
    """``value``, the summed difference of shares, for every ``source`` of a language and every other one (``item``)."""
    most = languages.agg(F.max(F.col("terms") * F.size("sources"))).first()[0] or 0
    blocks = max(1, -(-most // _CELLS))
    # terms with equal counts everywhere are one row from here on
    rows = kept.groupBy("lang", "counts").agg(F.count("*").alias("length"))
    blocked = rows.withColumn("block", F.pmod(F.xxhash64("counts"), F.lit(blocks)))
    tables = blocked.groupBy("lang", "block").agg(F.collect_list(F.struct("counts", "length")).alias("rows"))
    bases = languages.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                lang, sources, terms, found = (c[row].as_py() for c in batch.columns)
                names = [s["source"] for s in sources]
                place = {name: i for i, name in enumerate(names)}
                table = np.zeros((len(found or []), len(names)), np.int64)
                for i, term in enumerate(found or []):
                    for entry in term["counts"]:
                        table[i, place[entry["source"]]] = entry["n"]
                if found:
                    lengths = np.array([term["length"] for term in found])
                    runs = clustered_runs(table, lengths, [s["total"] for s in sources], terms)
                for i, name in enumerate(names[:-1]):
                    others = names[i + 1 :]
                    far = [runs[i].distance(other) for other in runs[i + 1 :]] if found else [0] * len(others)
                    here = [name] * len(others)
                    columns = [[lang] * 2 * len(others), here + others, others + here, far + far]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["lang", "source", "item", "value"])

    return (
        bases.join(tables, ["lang", "block"], "left")
        .select("lang", "sources", "terms", "rows")
        .mapInArrow(compare, "lang string, source string, item string, value bigint")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )


def typical_terms(kept: DataFrame, languages: DataFrame) -> DataFrame:
    """Terms (``item``) that a ``source`` uses more than its language does, by ``value``, the difference of shares."""
    sizes = languages.select("lang", "terms", F.expr("aggregate(sources, 0L, (sum, s) -> sum + s.total)").alias("all_total"))
    totals = languages.select("lang", F.inline("sources"))
    counts = kept.withColumn("all_n", F.expr("aggregate(counts, 0L, (sum, c) -> sum + c.n)"))
    counts = counts.select("lang", "term", "all_n", F.inline("counts")).join(sizes, "lang").join(totals, ["lang", "source"])
    own = _share(F.col("n"), F.col("total"), F.col("terms"))
    value = own - _share(F.col("all_n"), F.col("all_total"), F.col("terms"))
    return counts.select("lang", "source", F.col("term").alias("item"), value.alias("value")).where("value > 0")


def compare_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, listed_terms: int = LISTED_TERMS) -> DataFrame:
    """Each source's distance to the others of its language (part ``pair``) and its most typical terms (``term``).

    Both are ranked from 1 by ``value``, the largest first, then by ``item``.
    A null text, language or source is empty.  Repeated rows count as often as
    they come.  A source without terms is compared too; in a language without
    a vocabulary all distances are 0.  Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    kept = vocabulary(count_terms(docs), least_documents).checkpoint()
    languages = language_sources(docs, kept).checkpoint()
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_distances(kept, languages).withColumn("rank", F.row_number().over(ranked))
    terms = typical_terms(kept, languages).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= listed_terms)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).union(terms.withColumn("part", F.lit("term")).select(columns))


def document_source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of all documents differ in their words, by language."""
    return compare_sources(corpus_table(spark, root, "documents"))
