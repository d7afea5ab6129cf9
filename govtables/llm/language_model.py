"""Scoring documents by cross-entropy difference.

Two models, one of target documents and one of the whole corpus, are matched:
they share one vocabulary, order and smoothing.  Each predicts a word from the
one before it, and mixes that with how frequent the word is by itself.  A
document's score is the mean difference of their losses per word; the lower it
is, the more the document resembles the target.

Both models are counted over every document, and the vocabulary is all that
occurs.  A document's own n-grams are left out of the counts it is scored by,
or else each target document would find its rare words in the target model.

The chance of a word after another is a quotient of two counts, of the pair and
of the word before, so its logarithm is a sum: words and pairs meet their counts
apart, in one exchange.  Those so common that they would crowd a task are
counted beforehand and scored where the texts are read, which changes no score.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govtables.llm.tables import corpus_table
from govtables.llm.words import mix

#: Rows of about 16 bytes, so a broadcast stays under 80 MB; above it, texts are shuffled.
BROADCAST_ROWS = 4_000_000
_LENGTH = 1 << 21  # characters handled at once
_RANGE_NGRAMS = 2_000_000  # scored in one task
_REGISTERS = 4096
_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Scripts written without spaces, where each character counts as a word.
_UNSPACED = [(0xE00, 0xEFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x2E80, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F)]


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """Of every code point: 0 for space, 1 inside words, 2 for a word by itself; and a number, the same for both cases."""
    kinds, lower = np.full(0x110000, 2, np.uint8), np.arange(0x110000, dtype=np.uint64)
    for point in range(0x20000):
        char = chr(point)
        kinds[point] = 0 if char.isspace() else 1 if unicodedata.category(char)[0] in "LMN" else 2
        if len(char.lower()) == 1:
            lower[point] = ord(char.lower())
    for first, last in _UNSPACED:
        kinds[first : last + 1][kinds[first : last + 1] == 1] = 2
    return kinds, mix((lower + np.uint64(1)) * _ODD)


def ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and of all pairs of neighbours, the text of each, and the number of words per text.

    A text's end counts as its last word, and precedes its first.  Hashes of
    words are even, those of pairs odd.
    """
    kinds, numbers = _characters()
    points = np.frombuffer("".join(" " + (t or "") for t in texts).encode("utf-32-le", "replace"), np.uint32)
    kind = kinds[points]
    begins = kind == 2
    begins[1:] |= (kind[1:] == 1) & (kind[:-1] != 1)
    sizes = np.array([len(t or "") + 1 for t in texts])
    words = np.add.reduceat(begins, np.cumsum(sizes) - sizes, dtype=np.int64)
    if not words.any():
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), words
    seen = kind > 0
    first = np.flatnonzero(begins[seen])
    lengths = np.diff(first, append=np.count_nonzero(seen))
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(lengths.max(), _ODD))
    word = mix(np.add.reduceat(numbers[points[seen]] * powers[place], first))
    word = np.insert(word, np.cumsum(words)[words > 0], 0)
    words += words > 0
    before = np.concatenate([np.zeros(1, np.uint64), word[:-1]])
    own = np.repeat(np.arange(len(texts)), words)
    pair = mix(before * _ODD + word + np.uint64(1)) | np.uint64(1)
    return np.concatenate([word & ~np.uint64(1), pair]), np.concatenate([own, own]), words


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of ``batches`` with a ``text`` column, of about ``_LENGTH`` characters or one text."""
    for batch in batches:
        ends = np.cumsum([len(t or "") for t in batch["text"].to_pylist()])
        at = 0
        while at < len(ends):
            start = ends[at - 1] if at else 0
            end = min(max(at + 1, int(np.searchsorted(ends, start + _LENGTH))), at + (1 << 15))
            yield batch.slice(at, end - at)
            at = end


def _common_ngrams(docs: DataFrame, rows: int = 5_000, least: int = 5) -> np.ndarray:
    """N-grams found ``least`` times in about ``rows`` documents, in order: a bounded number, whatever the corpus."""
    share = min(1.0, rows / max(1, docs.count()))
    picked = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            codes, n = np.unique(ngrams(chunk["text"].to_pylist())[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(n)], ["code", "n"])

    found = picked.select("text").mapInArrow(count, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n"))
    return np.sort(found.where(F.col("n") >= least).select("code").toPandas()["code"].to_numpy(np.int64).view(np.uint64))


def _find(codes: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each code stands in ``common``, and whether it does."""
    if not len(common):
        return np.zeros(len(codes), np.int64), np.zeros(len(codes), bool)
    at = np.minimum(np.searchsorted(common, codes), len(common) - 1)
    return at, common[at] == codes


def _count_common(marked: DataFrame, common: np.ndarray) -> tuple[np.ndarray, float]:
    """How often each common n-gram occurs in all documents and in the target, and how many words there are.

    The last column has all n-grams.  Different words are estimated from the
    longest run of zeros that their hashes have, in each of ``_REGISTERS`` classes.
    """
    shared = marked.sparkSession.sparkContext.broadcast(common)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, longest = np.zeros((2, len(shared.value) + 1), np.int64), np.zeros(_REGISTERS, np.int64)
        for chunk in _chunks(batches):
            codes, own, _ = ngrams(chunk["text"].to_pylist())
            word = mix(codes[: len(codes) // 2] + _ODD)
            zeros = 53 - np.frexp((word >> np.uint64(11)).astype(np.float64))[1]
            np.maximum.at(longest, (word % np.uint64(_REGISTERS)).astype(np.int64), zeros + 1)
            target = np.array(chunk["is_target"].to_pylist(), bool)[own]
            at, found = _find(codes, shared.value)
            at[~found] = len(shared.value)
            total += [np.bincount(at, minlength=total.shape[1]), np.bincount(at[target], minlength=total.shape[1])]
        found = np.concatenate([total, np.stack([longest, longest])], axis=1)
        place = np.flatnonzero(found[0])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (place, *found[:, place])], ["place", "n", "n_target"])

    counted = marked.select("text", "is_target").mapInArrow(count, "place bigint, n bigint, n_target bigint")
    is_count = F.col("place") <= len(common)
    both = [F.when(is_count, F.sum(c)).otherwise(F.max(c)).alias(c) for c in ("n", "n_target")]
    counted = counted.groupBy("place").agg(*both).toPandas()
    total = np.zeros((2, len(common) + 1 + _REGISTERS), np.int64)
    total[:, counted["place"]] = counted["n"], counted["n_target"]
    longest, total = total[0, len(common) + 1 :], total[:, : len(common) + 1]
    total[:, -1] = total.sum(axis=1)
    return total, _different(longest)


def _different(longest: np.ndarray) -> float:
    """How many different hashes leave such longest runs of zeros, plus one, in the classes (HyperLogLog)."""
    count, empty = len(longest), np.count_nonzero(longest == 0)
    estimate = 0.7213 / (1 + 1.079 / count) * count**2 / (0.5**longest).sum()
    return count * float(np.log(count / empty)) if empty and estimate <= 2.5 * count else float(estimate)


def _losses(
    codes: np.ndarray, n: np.ndarray, is_target: np.ndarray, counts: np.ndarray, sizes: np.ndarray, vocabulary: float
) -> np.ndarray:
    """What n-grams found ``n`` times in a document add to its losses, in nats, by the target's model and the corpus's.

    Counts are scaled to the size of the corpus and raised by one.  A word's
    loss is the mean of two: -log((count + 1) / (words + vocabulary)) by itself and
    -log((pair count + 1) / (count of the word before + vocabulary)).
    """
    others = np.stack([(counts[1] - n * is_target) * (sizes[0] / max(1, sizes[1])), counts[0] - n])
    before = np.log(others + vocabulary) + np.log(sizes[0] / 2 + vocabulary)
    return n * (np.where(codes & np.uint64(1), 0, before) - np.log1p(others)) / 2


def score_documents(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens``, both losses per token and their difference, ``score``.

    Tokens are words and the end of the text.  Both models are counted over all
    ``docs``; those with an id in ``target_ids`` are the target as well.  Null
    texts and those without words have no tokens and null losses.  Repeated rows
    are scored one by one.  Other columns are ignored.
    """
    spark = docs.sparkSession
    targets = target_ids.select("doc_id").where("doc_id is not null").distinct().withColumn("is_target", F.lit(True))
    if targets.count() <= BROADCAST_ROWS:
        targets = F.broadcast(targets)
    marked = docs.select("doc_id", "text").join(targets, "doc_id", "left")
    marked = marked.select("doc_id", "text", F.coalesce("is_target", F.lit(False)).alias("is_target"))
    common = _common_ngrams(docs)
    counts, vocabulary = _count_common(marked, common)
    sizes = counts[:, -1]
    buckets = 1 + int(2 * sizes[0] - counts[0].sum()) // _RANGE_NGRAMS
    model = spark.sparkContext.broadcast((common, counts))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each chunk's n-grams by range of hash, once per text; its texts, with the losses of common ones, go along."""
        common, counts = model.value
        bounds = np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)
        base = TaskContext.get().partitionId() << 33
        for number, chunk in enumerate(_chunks(batches)):
            codes, own, words = ngrams(chunk["text"].to_pylist())
            target = np.array(chunk["is_target"].to_pylist(), np.int64)
            at, found = _find(codes, common)
            pairs, n = np.unique(own[found] * (len(common) + 1) + at[found], return_counts=True)
            text, at = np.divmod(pairs, len(common) + 1)
            sums = [np.bincount(text, x, len(words)) for x in _losses(common[at], n, target[text], counts[:, at], sizes, vocabulary)]
            codes, own = codes[~found], own[~found]
            order = np.lexsort((own, codes))
            codes, own = codes[order], own[order]
            first = np.flatnonzero(np.diff(codes, prepend=~codes[:1]).astype(bool) | np.diff(own, prepend=-1).astype(bool))
            n = np.diff(first, append=len(codes)).astype(np.uint32)
            codes, own = codes[first], (2 * own + target[own])[first].astype(np.uint16)
            cuts = [0, *np.searchsorted(codes, bounds), len(codes)]
            parts = [[x[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])] for x in (codes, own, n)]
            texts = [None] * buckets
            texts[number % buckets] = [
                dict(zip(("doc_id", "n_tokens", "t", "b"), x)) for x in zip(chunk["doc_id"].to_pylist(), words.tolist(), *(s.tolist() for s in sums))
            ]
            kind = pa.list_(pa.struct([("doc_id", chunk["doc_id"].type), ("n_tokens", pa.int64()), ("t", pa.float64()), ("b", pa.float64())]))
            columns = [pa.array(range(buckets), pa.int32()), pa.array([base] * buckets, pa.int64())]
            columns += [*(pa.array(p, pa.binary()) for p in parts), pa.array(texts, kind)]
            some = pa.array([bool(codes or texts) for codes, texts in zip(parts[0], texts)])
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "base", "codes", "own", "n", "texts"]).filter(some)
            base += len(words)

    def score(rows: pa.Table) -> pa.Table:
        """A range's losses by text, packed as one row for each chunk."""
        codes, own, n = (
            np.frombuffer(b"".join(rows[c].to_pylist()), kind) for c, kind in (("codes", np.uint64), ("own", np.uint16), ("n", np.uint32))
        )
        chunk = np.repeat(np.arange(len(rows)), [len(x) // 2 for x in rows["own"].to_pylist()])
        text = (chunk << 15) + (own >> 1)
        order = np.argsort(codes)
        codes, text, n, target = codes[order], text[order], n[order].astype(np.int64), (own[order] & 1).astype(np.int64)
        first = np.flatnonzero(np.diff(codes, prepend=~codes[:1]))
        counts = np.array([np.add.reduceat(x, first) if len(first) else x for x in (n, n * target)])
        counts = np.repeat(counts, np.diff(first, append=len(codes)), axis=1)
        found, place = np.unique(text, return_inverse=True)
        losses = [np.bincount(place, x, len(found)) for x in _losses(codes, n, target, counts, sizes, vocabulary)]
        cuts = np.searchsorted(found >> 15, np.arange(len(rows) + 1))
        packed = [(found & 0x7FFF).astype(np.uint16), *losses]
        parts = [pa.array([x[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()) for x in packed]
        return pa.table([rows["bucket"], rows["base"], *parts, rows["texts"]], ["bucket", "base", "own", "t", "b", "texts"])

    def add_up(rows: pa.Table) -> pa.Table:
        """The losses of a chunk's texts over all ranges."""
        rows = rows.sort_by("bucket")
        (texts,) = (x for x in rows["texts"].to_pylist() if x)
        own = np.frombuffer(b"".join(rows["own"].to_pylist()), np.uint16)
        sums = {c: np.bincount(own, np.frombuffer(b"".join(rows[c].to_pylist())), len(texts)) for c in ("t", "b")}
        kind = rows.schema.field("texts").type.value_type
        known = {f.name: pa.array([x[f.name] for x in texts], f.type) for f in kind}
        return pa.table(known | {c: known[c].to_numpy() + sums[c] for c in sums})

    about = f"doc_id {id_type}, n_tokens bigint, t double, b double"
    about_texts = f"array<struct<{about.replace(' ', ': ').replace(',: ', ', ')}>>"
    dealt = marked.mapInArrow(deal, f"bucket int, base bigint, codes binary, own binary, n binary, texts {about_texts}")
    parts = dealt.groupBy("bucket").applyInArrow(score, f"bucket int, base bigint, own binary, t binary, b binary, texts {about_texts}")
    scored = parts.groupBy("base").applyInArrow(add_up, about)
    mean = {c: F.expr(f"if(n_tokens > 0, {own} / n_tokens, null)") for c, own in (("target_loss", "t"), ("background_loss", "b"))}
    scored = scored.withColumns(mean).drop("t", "b")
    return scored.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document against those labelled good and harmless."""
    docs = corpus_table(spark, root, "documents")
    good = corpus_table(spark, root, "labels").where("quality = 1 and toxic = 0")
    return score_documents(docs, good)
