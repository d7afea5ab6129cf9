"""Finding credentials in texts.

Fixed rules find assigned values, cloud access keys and long hexadecimal
strings.  Two character Markov models add what the rules miss: one of random
strings and one of ordinary identifiers, both trained from labelled samples.
A run of characters is a secret when the random model explains it better by at
least a given log-likelihood ratio.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govtables.llm.tables import corpus_table

#: Kinds of finding, in the order they are listed when they start together.
KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
_NAMES = ("passw", "secret", "token", "apikey", "api_key")
#: Any finding but an assignment lies inside such a run.
_RUN = re.compile(r"(?<![A-Za-z0-9+/_])[A-Za-z0-9+/_]{16,}")

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_"
_CODE = np.full(256, len(ALPHABET), np.uint8)
_CODE[np.frombuffer(ALPHABET.encode(), np.uint8)] = np.arange(len(ALPHABET))
_STATES = len(ALPHABET) + 1

Span = tuple[int, int, str]


def rule_spans(text: str) -> list[Span]:
    """What the fixed rules find: (start, end, kind), in order of start and kind."""
    spans: list[Span] = []
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    for run in _RUN.finditer(text):
        at, own = run.start(), run[0]
        if "AKIA" in own:
            spans += [(at + m.start(), at + m.end(), "access") for m in ACCESS.finditer(own) if len(m[0]) >= 16]
        if len(own) >= 32:
            spans += [(at + m.start(), at + m.end(), "hex") for m in HEX.finditer(own) if len(m[0]) >= 32]
    return _ordered(spans)


def _ordered(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def transitions(strings: list[str]) -> np.ndarray:
    """How often each character of the alphabet follows each other one."""
    codes = _CODE[np.frombuffer(" ".join(strings).encode("ascii", "replace"), np.uint8)].astype(np.int64)
    counts = np.bincount(codes[:-1] * _STATES + codes[1:], minlength=_STATES**2)
    return counts.reshape(_STATES, _STATES)


class MarkovRatio:
    """Log-likelihood ratio of a string: random model over ordinary model."""

    def __init__(self, random: np.ndarray, ordinary: np.ndarray):
        logs = []
        for counts in (random, ordinary):
            own = counts[:-1, :-1]
            # after a character hardly seen, what follows is as frequent as anywhere
            smooth = own + 5 * (own.sum(axis=0) + 0.5) / (own.sum() + 0.5 * len(own))
            logs.append(np.log(smooth / smooth.sum(axis=1, keepdims=True)))
        self.table = logs[0] - logs[1]

    def __call__(self, string: str) -> float:
        codes = _CODE[np.frombuffer(string.encode("ascii"), np.uint8)]
        return float(self.table[codes[:-1], codes[1:]].sum())


def train_ratio(samples: DataFrame) -> MarkovRatio:
    """Train both models from labelled samples: ``string`` and ``is_random``.

    Spark counts the transitions, so only two small matrices reach the driver.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, _STATES, _STATES), np.int64)
        for batch in batches:
            for label in (0, 1):
                own = batch["string"][batch["is_random"].astype(bool) == bool(label)]
                if len(own):
                    total[label] += transitions(own.dropna().tolist() or [""]) if own.notna().any() else 0
        label, before, after = np.nonzero(total)
        yield pd.DataFrame({"label": label, "before": before, "after": after, "n": total[label, before, after]})

    found = samples.select("string", F.coalesce("is_random", F.lit(False)).alias("is_random"))
    found = found.mapInPandas(count, "label int, before int, after int, n bigint")
    found = found.groupBy("label", "before", "after").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((2, _STATES, _STATES))
    counts[found["label"], found["before"], found["after"]] = found["n"]
    return MarkovRatio(counts[1], counts[0])


def labelled_strings(docs: DataFrame, rows: int = 5_000) -> DataFrame:
    """Labelled samples from about ``rows`` documents.

    Ordinary are words and identifiers of at least six characters outside rule
    findings.  Random are the values those rules find, and for each document a
    digest of its text written in hexadecimal, base 64 and capitals, the forms
    that generated credentials take.
    """
    share = min(1.0, rows / max(1, docs.count()))
    picked = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    forms = F.array(digest, F.regexp_replace(F.base64(F.unhex(digest)), "=", ""), F.upper(F.conv(F.substring(digest, 1, 15), 16, 36)))

    def words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ordinary, random = [], [s for own in batch["forms"] for s in own]
            for text in batch["text"].dropna():
                for start, end, _ in reversed(rule_spans(text)):
                    random += re.findall(r"[A-Za-z0-9+/_]{16,}", text[start:end])
                    text = text[:start] + " " + text[end:]
                ordinary += re.findall(r"[A-Za-z0-9+/_]{6,}", text)
            yield pd.DataFrame({"string": ordinary + random, "is_random": [False] * len(ordinary) + [True] * len(random)})

    return picked.select("text", forms.alias("forms")).mapInPandas(words, "string string, is_random boolean")


def all_spans(text: str, ratio: MarkovRatio, least: float = 12.0) -> tuple[list[Span], list[Span]]:
    """Rule findings, and those together with what the Markov models add.

    Added are runs of 16 characters or more outside rule findings whose
    log-likelihood ratio is at least ``least``.
    """
    base = rule_spans(text)
    added = [
        (*run.span(), "random")
        for run in _RUN.finditer(text)
        if ratio(run[0]) >= least
        and not any(s < run.end() and run.start() < e for s, e, _ in base)
    ]
    return base, _ordered(base + added) if added else base


def mask_spans(text: str, spans: list[Span], mark: str) -> str:
    """``text`` with every stretch that one or more overlapping ``spans`` cover replaced by one ``mark``."""
    parts, at = [], 0
    for start, end, _ in sorted(spans):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_secrets(docs: DataFrame, ratio: MarkovRatio) -> DataFrame:
    """Per document the findings of each rule, and every span found.

    Returns ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``n_random``,
    ``base_sha256`` (digest of the rule findings) and ``spans``, written as
    ``kind:start:end`` in code points.  A null text counts as empty.
    """
    model = docs.sparkSession.sparkContext.broadcast(ratio)
    schema = "n_assign bigint, n_access bigint, n_hex bigint, n_random bigint, base_sha256 string, spans string"

    @F.pandas_udf(schema)
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                base, spans = all_spans(text or "", model.value)
                kinds = [s[2] for s in spans]
                rows.append((*map(kinds.count, KINDS), hashlib.sha256(joined(base).encode()).hexdigest(), joined(spans)))
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "n_random", "base_sha256", "spans"])

    found = docs.select("doc_id", scan("text").alias("found"))
    return found.select("doc_id", "found.*")


def redact_secrets(docs: DataFrame, ratio: MarkovRatio, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every finding in ``text`` replaced by ``mark``; null texts stay null."""
    model = docs.sparkSession.sparkContext.broadcast(ratio)

    @F.pandas_udf("string")
    def redact(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            found = [text and mask_spans(text, all_spans(text, model.value)[1], mark) for text in batch]
            yield pd.Series(found, dtype=object)

    return docs.withColumn("text", redact("text"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Findings in every document, by rules and by models trained on the same documents."""
    docs = corpus_table(spark, root, "documents")
    return find_secrets(docs, train_ratio(labelled_strings(docs)))
