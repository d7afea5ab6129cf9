"""Exact similarity join of documents on their word n-grams.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  Candidates come from *PartEnum signatures*: sets are dealt to
bands by size; within a band, linked sets differ in at most ``k`` shingles.
The shingle domain is cut into groups and each group into parts, so many that
some group of two linked sets differs in at most one shingle.  A signature is
written for every choice of all but one part of a group; linked sets share one.

Equal sets are one class throughout.  Sets sharing a signature form a group
around one of them, the hub, which costs one row per set.  Most share only a
common passage, so short *parity sketches* first leave out every set that can't
link with any other of its group.  The rest are compared exactly, first with
the hub.  Sets linked to the hub are joined by it.  What the others differ in from the hub tells how
they differ from the rest of its group, so they are compared with that in
blocks of bounded size, by a matrix product over those differences.  A block
reports no more links than it takes to join its sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import cache
from itertools import combinations
from math import floor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from govtables.llm.components import components
from govtables.llm.tables import bound_batches, corpus_table, free_shuffles
from govtables.llm.words import mix, shingle_sets
from govtables.session import checkpoint_dir

#: Class ids of 8 bytes, so a broadcast stays under 64 MB; above it, texts are shuffled.
_BROADCAST_ROWS = 8_000_000
_TEXTS_AT_ONCE = 500
#: Sets of a group that are compared with each other, or with as many others, at once.
_BLOCK = 500


class PartEnum:
    """Signatures of sets for one similarity threshold.

    ``parts`` is the number of parts in a group, of which a signature leaves
    out one; ``ratio`` is how much larger the largest set of a band is than its
    smallest.

    A set signs only as many groups, in a fixed order, as can differ in more
    than one part from any set it links with, and one more.  Groups in which a
    choice has fewer than ``least`` shingles don't count, and such choices, which
    unrelated sets share, are left out.  Of two linked sets, the one that stops
    first has a group that both sign alike.  A set without enough full groups
    signs all choices.
    """

    def __init__(self, similarity: Fraction, parts: int = 3, ratio: float = 1.5, least: int = 1):
        self.similarity, self.parts, self.least = similarity, parts, least
        self.ratio = max(ratio, float(1 / similarity))
        self.tops = [0, 1]  # the largest size of each band, by number

    def _band(self, size: int) -> int:
        while self.tops[-1] < size:
            low = self.tops[-1] + 1
            self.tops.append(max(low, floor(low * self.ratio)))
        return int(np.searchsorted(self.tops, size))

    def _differ(self, sizes: int) -> int:
        """In how many shingles two linked sets of ``sizes`` together may differ."""
        return floor((1 - self.similarity) / (1 + self.similarity) * sizes)

    @cache
    def _plan(self, band: int):
        """Cell bounds, groups, parts and the choices of parts."""
        differ = self._differ(2 * self.tops[band])
        parts, off = (self.parts, 1) if differ else (1, 0)
        groups = differ // (off + 1) + 1
        cells = groups * parts
        bounds = np.array([(i << 64) // cells for i in range(1, cells)], dtype=np.uint64)
        choices = np.array(list(combinations(range(parts), parts - off)))
        salt = mix(np.arange(groups * len(choices), dtype=np.uint64) + np.uint64(band << 40))
        return bounds, groups, parts, off, choices, salt.reshape(groups, -1)

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        """The signatures of a sorted set of 64-bit hashes."""
        size = len(shingles)
        if not size:
            return np.zeros(0, np.uint64)
        band = self._band(size)
        self._band(self.tops[band] + 1)
        bands = [band] + [band + 1] * (size >= self.similarity * (self.tops[band] + 1))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles))))
        found = []
        for b in bands:
            bounds, groups, parts, off, choices, salt = self._plan(b)
            at = np.concatenate(([0], np.searchsorted(shingles, bounds), [size]))
            signed = np.diff(at).reshape(groups, parts)[:, choices].sum(axis=2) >= self.least
            value = mix(np.diff(sums[at]).reshape(groups, parts)[:, choices].sum(axis=2) ^ salt)
            largest = min(self.tops[b], floor(size / self.similarity))
            needed = self._differ(size + largest) // (off + 1) + 1
            full = np.cumsum(signed.all(axis=1))
            if full[-1] >= needed:
                signed[np.searchsorted(full, needed) + 1 :] = False
            else:
                signed[:] = True
            found.append(value[signed])
        return np.concatenate(found)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate(([0], np.cumsum([len(v) for v in values]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), _signed(np.concatenate([np.zeros(0, np.uint64), *values])))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(at, _TEXTS_AT_ONCE) for at in range(0, batch.num_rows, _TEXTS_AT_ONCE))


def _sketch(shingles: np.ndarray) -> bytes:
    """Whether an odd number of ``shingles`` falls into each of one to two cells a shingle, as bits.

    A shingle that only one of two sets has changes one bit, so sets differ in
    at least as many shingles as their sketches do in bits.
    """
    cells = 1 << max(6, (len(shingles) - 1).bit_length())
    counts = np.bincount((shingles & np.uint64(cells - 1)).astype(np.int64), minlength=cells)
    return np.packbits(counts & 1, bitorder="little").tobytes()


def _folded(sketch: np.ndarray, cells: int) -> np.ndarray:
    """A sketch, as 64-bit integers, with no more than so many."""
    while len(sketch) > cells:
        sketch = sketch[: len(sketch) // 2] ^ sketch[len(sketch) // 2 :]
    return sketch


def _keys(docs: DataFrame, words: int) -> DataFrame:
    """Per document: set size, a key of 128 bits that equal sets share, and the set's sketch."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            sets = shingle_sets(part.column(1).to_pylist(), words)
            keys = [_signed(np.array([own(s) for s in sets], np.uint64)) for own in (_key, _second_key)]
            sizes = pa.array([len(s) for s in sets], pa.int64())
            sketches = pa.array([_sketch(s) for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), sizes, *keys, sketches], ["doc_id", "n_shingles", "key", "key2", "sketch"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        read, "doc_id bigint, n_shingles bigint, key bigint, key2 bigint, sketch binary"
    )


def _key(shingles: np.ndarray) -> np.uint64:
    return mix(shingles).sum()


def _second_key(shingles: np.ndarray) -> np.uint64:
    return mix(shingles ^ np.uint64(len(shingles) + 1)).sum()


def _signatures(docs: DataFrame, words: int, scheme: PartEnum) -> DataFrame:
    """``key`` and ``signature`` for every signature of a set.

    A task writes the signatures of equal sets only once, so that many copies
    of a text cost little.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for part in _parts(batches):
            keys, found = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
            for shingles in shingle_sets(part.column(0).to_pylist(), words):
                key = _key(shingles)
                if int(key) not in seen:
                    seen.add(int(key))
                    found.append(scheme(shingles))
                    keys.append(np.full(len(found[-1]), key, np.uint64))
            if len(seen) > 2_000_000:
                seen.clear()
            columns = [_signed(np.concatenate(keys)), _signed(np.concatenate(found))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "signature"])

    return docs.where("doc_id is not null").select("text").mapInArrow(sign, "key bigint, signature bigint")


def _candidates(docs: DataFrame, classes: DataFrame, words: int, scheme: PartEnum) -> DataFrame:
    """Sets that share a signature, as pairs of the ``hub`` and each other ``id``."""
    same = Window.partitionBy("signature").orderBy("key")
    # read again from the texts, as signatures take more room than these
    shared = _signatures(docs, words, scheme).withColumn("hub", F.first("key").over(same))
    pairs = shared.where("hub != key").select("hub", "key").distinct()
    named = classes.select("key", "first")
    pairs = pairs.join(named.withColumnRenamed("first", "id"), "key").drop("key")
    pairs = pairs.join(named.select(F.col("key").alias("hub"), "first"), "hub")
    return pairs.select(F.col("first").alias("hub"), "id")


def _ids(pairs: DataFrame) -> DataFrame:
    return pairs.select("id").unionByName(pairs.select(F.col("hub").alias("id"))).distinct()


def _promising(pairs: DataFrame, signed: DataFrame, similarity: Fraction) -> DataFrame:
    """The rows of ``pairs`` whose ``id`` may link with its hub or another set of the hub's group, by their sketches."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hubs, own = (
                zip(batch[size].to_pylist(), batch[sketch].to_pylist())
                for size, sketch in (("hub_size", "hub_sketch"), ("size", "sketch"))
            )
            near = [bool(_may_link([a, c], [b, d], similarity)[0, 1]) for (a, b), (c, d) in zip(hubs, own)]
            columns = [batch["hub"], batch["id"], pa.array(near, pa.bool_()), batch["size"], batch["sketch"]]
            yield pa.RecordBatch.from_arrays(columns, ["hub", "id", "linked", "size", "sketch"])

    def partners(hub: int, ids: list[int], sizes: list[int], sketches: pa.Array) -> pa.RecordBatch:
        found = _may_link(sizes, sketches.to_pylist(), similarity).any(axis=1)
        ids = np.array(ids, np.int64)[found]
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), hub)), pa.array(ids)], ["hub", "id"])

    sketches = signed.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), "sketch")
    sketches = sketches.join(_ids(pairs), "id", "left_semi").dropDuplicates(["id"])
    hubs = sketches.toDF("hub", "hub_size", "hub_sketch")
    seen = pairs.join(sketches, "id").join(hubs, "hub").mapInArrow(
        compare, "hub bigint, id bigint, linked boolean, size bigint, sketch binary"
    ).checkpoint()
    return seen.where("linked").select("hub", "id").unionByName(_in_blocks(seen, "sketch", partners)).distinct()


def _may_link(sizes: list[int], sketches: list[bytes], similarity: Fraction) -> np.ndarray:
    """For each two different sets, whether their sketches leave it open that they are similar enough."""
    sizes, found = np.array(sizes, np.int64), np.zeros((len(sizes), len(sizes)), bool)
    sketches = [np.frombuffer(s, np.uint64) for s in sketches]
    cells = np.array([len(s) for s in sketches])
    for least in np.unique(cells):
        rows = np.flatnonzero(cells >= least)
        folded = np.stack([_folded(sketches[i], least) for i in rows])
        for i in np.flatnonzero(cells[rows] == least):
            differ = np.bitwise_count(folded ^ folded[i]).sum(axis=1, dtype=np.int64)
            near = _near(differ, sizes[rows] + sizes[rows[i]], similarity)
            found[rows[i], rows] = near
            found[rows, rows[i]] = near
    np.fill_diagonal(found, False)
    return found


def _sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """The shingle sets of the documents in ``ids``, as ``id`` and ``shingles``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            sets = [s.tobytes() for s in shingle_sets(part.column(1).to_pylist(), words)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary())], ["id", "shingles"])

    if ids.count() <= _BROADCAST_ROWS:
        ids = F.broadcast(ids)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(ids, "id", "left_semi")
    # rows that repeat an id are one document
    return texts.mapInArrow(read, "id bigint, shingles binary").dropDuplicates(["id"])


def _compare(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Compare ``hub`` with ``id`` exactly: ``linked``, the set's ``size`` and its ``differences`` from the hub."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            linked, sizes, differences = [], [], []
            for a, b in zip(batch["hub_set"], batch["own_set"]):
                hub, own = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                place = np.searchsorted(hub, own)
                common = hub[np.minimum(place, len(hub) - 1)] == own
                missing = np.ones(len(hub), bool)
                missing[place[common]] = False
                differences.append(np.concatenate((own[~common], hub[missing])))
                sizes.append(len(own))
                linked.append(_near(len(differences[-1]), len(own) + len(hub), similarity))
            columns = [pa.array(linked, pa.bool_()), pa.array(sizes, pa.int64()), _lists(differences)]
            yield pa.RecordBatch.from_arrays(
                [batch["hub"], batch["id"], *columns], ["hub", "id", "linked", "size", "differences"]
            )

    with_own = pairs.join(sets.withColumnRenamed("shingles", "own_set"), "id")
    hubs = sets.select(F.col("id").alias("hub"), F.col("shingles").alias("hub_set"))
    return with_own.join(hubs, "hub").mapInArrow(
        verify, "hub bigint, id bigint, linked boolean, size bigint, differences array<bigint>"
    )


def _near(differ, sizes, similarity: Fraction):
    """Whether sets that differ in ``differ`` shingles, of ``sizes`` together, are similar enough."""
    p, q = similarity.numerator, similarity.denominator
    return differ * (q + p) <= (q - p) * sizes


def _in_blocks(rows: DataFrame, values: str, compare: Callable[..., pa.RecordBatch]) -> DataFrame:
    """What ``compare`` finds among sets that share a hub, unless both are linked to it.

    A group is cut into blocks of about ``_BLOCK`` sets, those linked to the
    hub apart from the others, and every pair of blocks but two linked ones is
    compared in a task of its own.  ``compare`` gets the hub and the ids, sizes
    and ``values`` of the sets, and returns ``hub`` and ``id``.
    """
    groups = rows.groupBy("hub").agg(
        F.expr(f"ceil(count_if(linked) / {_BLOCK})").alias("l"), F.expr(f"ceil(count_if(not linked) / {_BLOCK})").alias("u"),
        F.count("*").alias("n"),
    ).where("u > 0 and n > 1")
    placed = rows.join(groups, "hub").withColumn(
        "block", F.expr("if(linked, pmod(xxhash64(id), l), l + pmod(xxhash64(id), u))")
    )
    others = F.explode(F.expr("sequence(if(linked, l, 0), l + u - 1)"))
    placed = placed.withColumn("other", others).select(
        "hub", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "id", "size", values
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, sizes, parts = None, [], [], []
        for batch in batches:
            keys = [*zip(*(batch[c].to_pylist() for c in ("hub", "i", "j")))]
            starts = [at for at in range(len(keys)) if not at or keys[at] != keys[at - 1]]
            for start, end in zip(starts, [*starts[1:], len(keys)]):
                if keys[start] != group:
                    if ids:
                        yield compare(group[0], ids, sizes, pa.concat_arrays(parts))
                    group, ids, sizes, parts = keys[start], [], [], []
                ids += batch["id"][start:end].to_pylist()
                sizes += batch["size"][start:end].to_pylist()
                parts.append(batch[values][start:end])
        if ids:
            yield compare(group[0], ids, sizes, pa.concat_arrays(parts))

    keys = ["hub", "i", "j"]
    return placed.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(read, "hub bigint, id bigint")


def _links_in_groups(compared: DataFrame, similarity: Fraction) -> DataFrame:
    """Links among sets that share a hub, unless both are linked to it."""

    def link(hub: int, ids: list[int], sizes: list[int], differences: pa.Array) -> pa.RecordBatch:
        return _joined(ids, sizes, [d.values.to_numpy() for d in differences], similarity)

    return _in_blocks(compared, "differences", link)


def _joined(ids: list[int], sizes: list[int], differences: list[np.ndarray], similarity: Fraction) -> pa.RecordBatch:
    """Links that join whatever is linked among a block's sets."""
    count = len(ids)
    common = np.zeros((count, count), np.float32)
    lengths = np.array([len(d) for d in differences], np.int64)
    if count > 1:
        _, element, times = np.unique(np.concatenate(differences), return_inverse=True, return_counts=True)
        shared = times > 1
        column = (np.cumsum(shared) - 1)[element]
        row, kept = np.repeat(np.arange(count), lengths), shared[element]
        row, column = row[kept], column[kept]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        for start in range(0, int(shared.sum()), 4096):  # so many columns at once
            a, b = np.searchsorted(column, (start, start + 4096))
            part = np.zeros((count, 4096), np.float32)
            part[row[a:b], column[a:b] - start] = 1
            common += part @ part.T
    sizes = np.array(sizes, np.int64)
    differ = lengths[:, None] + lengths[None, :] - 2 * common.astype(np.int64)
    linked = _near(differ, sizes[:, None] + sizes[None, :], similarity)
    np.fill_diagonal(linked, True)
    label, before = np.arange(count), None
    while count and not np.array_equal(label, before):
        before = label
        label = np.where(linked, label[None, :], count).min(axis=1)
    apart = label != np.arange(count)
    ids = np.array(ids, np.int64)
    return pa.RecordBatch.from_arrays([pa.array(ids[label[apart]]), pa.array(ids[apart])], ["hub", "id"])


def similar_documents(docs: DataFrame, words: int = 3, similarity: str = "0.9", **scheme) -> DataFrame:
    """Components of documents linked by shingle sets of at least ``similarity``.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the least id that
    links reach) per row of ``docs``.  A text with fewer than ``words`` words is
    one shingle; null texts and those without words link with nothing.  Rows
    that repeat an id count as one document; a null id links with nothing.
    """
    checkpoint_dir(docs.sparkSession)
    bound_batches(docs.sparkSession)
    threshold = Fraction(similarity)
    signed = _keys(docs, words).checkpoint()
    some = signed.where("n_shingles > 0 and doc_id is not null")
    classes = some.groupBy("key", "key2").agg(F.min("doc_id").alias("first"))

    pairs = _candidates(docs, classes, words, PartEnum(threshold, **scheme)).checkpoint()
    free_shuffles(docs.sparkSession)
    pairs = _promising(pairs, signed, threshold).checkpoint()

    ids = _ids(pairs).checkpoint()
    sets = _sets(docs, ids, words)  # dealt by id once, for both sides of the pairs
    compared = _compare(pairs, sets, threshold).checkpoint()
    del sets
    free_shuffles(docs.sparkSession)
    links = compared.where("linked").select("hub", "id").unionByName(_links_in_groups(compared, threshold))

    joined = components(links).withColumnRenamed("id", "first")
    grouped = classes.join(joined, "first", "left").select(
        "key", "key2", F.coalesce("component_id", "first").alias("component_id")
    )
    rows = signed.select("doc_id", "n_shingles", *[F.when(F.expr("n_shingles > 0 and doc_id is not null"), F.col(k)).alias(k) for k in ("key", "key2")])
    return rows.join(grouped, ["key", "key2"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Components of all documents that share nine tenths of their 3-word shingles."""
    return similar_documents(corpus_table(spark, root, "documents"))
