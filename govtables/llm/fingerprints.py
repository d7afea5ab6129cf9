"""Fingerprints of weighted word sets by consistent weighted sampling.

For each sample, every word of a text gets three random numbers that depend on
nothing but the word and the sample: two gamma-distributed (shape 2) and one
uniform.  With the word's count they give the word a level and a value; the
word with the least value is the sample, and word and level are written down.
Two texts write the same with a probability equal to the generalised Jaccard
similarity of their word counts: shared counts over the larger counts.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import add
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 64
_AT_ONCE = 4
_LOW = (1 << 31) - 1


def _draws(j: int) -> list[Column]:
    """The numbers that ``term`` gets in sample ``j`` of a ``turn``: ``r``, the logarithm of ``c``, and ``beta``."""

    def uniform(bits: str, shift: int, width: int) -> str:
        return f"((shiftrightunsigned({bits}, {shift}) & {(1 << width) - 1}) + 0.5D) * {2.0 ** -width!r}D"

    a, b = f"xxhash64(turn, {2 * j}, term)", f"xxhash64(turn, {2 * j + 1}, term)"
    return [
        F.expr(f"-ln({uniform(a, 0, 32)} * ({uniform(a, 32, 32)}))").alias(f"r{j}"),
        F.expr(f"ln(-ln({uniform(b, 0, 21)} * ({uniform(b, 21, 21)})))").alias(f"c{j}"),
        F.expr(uniform(b, 42, 21)).alias(f"b{j}"),
    ]


def _sample(level: str, j: int) -> Column:
    """Value and identity of a term of logarithmic weight ``level`` in sample ``j``, the value in the upper bits."""
    step = f"floor({level} / r{j} + b{j})"
    value = f"c{j} - r{j} * ({step} - b{j} + 1)"  # between -110 and 4
    return F.expr(f"cast(({value} + 128) * {1 << 24} AS bigint) * {1 << 31} + ((term & {_LOW >> 1}) + {step})")


def fingerprints(
    texts: DataFrame, *keys: str, samples: int = SAMPLES, columns: Mapping[str, str] = MappingProxyType({"text": "signature"})
) -> DataFrame:
    """The ``keys`` of each text with ``signature``, an array of ``samples`` integers.

    ``columns`` names the columns that hold texts, each with the column for its
    signature.  Versions of a text belong in one row: a word that they share
    gets its random numbers, which take most of the time, only once.

    Words are the runs without ASCII white space, in lower case.  Texts without
    words, null ones too, share one signature.  ``keys`` must tell rows apart;
    rows that repeat them count as one text.  Rows already dealt by the first
    key aren't shuffled.
    """
    versions = range(len(columns))
    words = [F.split(F.lower(F.coalesce(c, F.lit(""))), r"[\x20\x09-\x0D]+") for c in columns]
    split = F.explode(F.array(*[F.struct(F.lit(v).alias("version"), words[v].alias("words")) for v in versions]))
    terms = texts.select(*keys, split.alias("t")).select(*keys, "t.version", F.explode("t.words").alias("word"))
    terms = terms.select(*keys, "version", "word", F.xxhash64("word").alias("term"))
    # splitting leaves empty words at the ends; alone, they stand for an empty text
    weight = F.when(F.col("word") == "", F.lit(1e-6)).otherwise(F.lit(1.0))
    # a version without the word has no level, and so no sample of it
    levels = [F.ln(F.sum(F.when(F.col("version") == v, F.col("w")))).alias(f"level{v}") for v in versions]
    weighted = terms.select(*keys, "version", "term", weight.alias("w")).groupBy(*keys, "term").agg(*levels)
    # a few samples at a time, as Java compiles no longer functions
    turns = weighted.withColumn("turn", F.explode(F.array(*map(F.lit, range(0, samples, _AT_ONCE)))))
    drawn = turns.select("*", *[draw for j in range(_AT_ONCE) for draw in _draws(j)])
    names = {f"s{v}_{j}": _sample(f"level{v}", j) for v in versions for j in range(_AT_ONCE)}
    least = drawn.groupBy(*keys, "turn").agg(*[F.min(sample).alias(name) for name, sample in names.items()])
    own = F.struct("turn", *[F.col(name).bitwiseAND(F.lit(_LOW)).alias(name) for name in names])
    gathered = least.groupBy(*keys).agg(F.array_sort(F.collect_list(own)).alias("own"))
    signatures = [
        F.array(*[F.col("own")[j // _AT_ONCE][f"s{v}_{j % _AT_ONCE}"] for j in range(samples)]).alias(name)
        for v, name in enumerate(columns.values())
    ]
    return gathered.select(*keys, *signatures)


def as_text(signature: str, samples: int = SAMPLES) -> Column:
    """A signature in hexadecimal, eight digits a sample."""
    return F.concat(*[F.lpad(F.hex(F.col(signature)[j]), 8, "0") for j in range(samples)])


def likeness(a: str, b: str, samples: int = SAMPLES) -> Column:
    """The share of samples in which two signatures agree."""
    same = [(F.col(a)[j] == F.col(b)[j]).cast("double") for j in range(samples)]
    return reduce(add, same) / samples
