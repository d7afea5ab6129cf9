"""Toxicity screening with a chain of linear classifiers.

Categories are predicted one after another.  Each is a logistic regression on
the words a document holds and on the log-odds the earlier models of the chain
gave it.  While training, those log-odds come from models that did not see the
document (out-of-fold), so later models learn how far to trust earlier ones.

The chain is fitted on a bounded sample of labelled documents; every document
is scored, whole, inside the Spark tasks that read it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govtables.llm.tables import corpus_table
from govtables.llm.words import NO_PUNCTUATION, word_hashes

_BUCKETS = 1 << 20


def word_features(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word of ``texts``, and where each text's begin."""
    hashes, bounds = word_hashes(texts, NO_PUNCTUATION)
    return (hashes % np.uint64(_BUCKETS)).astype(np.int32), bounds


@dataclass
class Chain:
    """Fitted models: per category the word weights, the weights of earlier log-odds, and the bias."""

    categories: list[str]
    slots: np.ndarray  # bucket -> feature, 0 for words the sample hardly has
    weights: list[np.ndarray]
    links: list[np.ndarray]
    biases: list[float]

    def rows(self, buckets: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct known features of each text as (text, feature) pairs, in order."""
        features = self.slots[buckets]
        known = np.flatnonzero(features)
        text = np.searchsorted(bounds, known, side="right") - 1
        pairs = np.unique((text << 32) + features[known])
        return pairs >> 32, pairs & 0xFFFFFFFF

    def log_odds(self, texts: Sequence[str | None]) -> np.ndarray:
        """One column of log-odds per category."""
        row, feature = self.rows(*word_features(texts))
        out = np.zeros((len(texts), len(self.categories)))
        for k, (weights, links) in enumerate(zip(self.weights, self.links)):
            words = np.bincount(row, weights[feature], minlength=len(texts))
            out[:, k] = words + out[:, :k] @ links + self.biases[k]
        return out


def _fit(row, feature, width, earlier, labels, epochs=6, rate=0.3, decay=1e-4, batch=128, least_gap=4.5):
    """Logistic regression on sparse word features and dense ``earlier`` log-odds, by adaptive gradient steps.

    Only words whose frequency differs between the classes by ``least_gap``
    standard errors take part.
    """
    # words spread alike over both classes carry nothing but the noise of the labels
    positive = labels.sum()
    inside, outside = np.bincount(feature, labels[row], minlength=width), np.bincount(feature, minlength=width)
    share = np.clip(outside / len(labels), 1e-9, 1 - 1e-9)
    gap = inside / max(1, positive) - (outside - inside) / max(1, len(labels) - positive)
    error = np.sqrt(share * (1 - share) * (1 / max(1, positive) + 1 / max(1, len(labels) - positive)))
    kept = (np.abs(gap) > least_gap * error)[feature]
    row, feature = row[kept], feature[kept]
    weights, links = np.zeros(width), np.zeros(earlier.shape[1])
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    seen, seen_links, seen_bias = np.full(width, 1e-3), np.full(earlier.shape[1], 1.0), 1.0
    starts = np.searchsorted(row, np.arange(len(labels) + 1))
    random = np.random.default_rng(0)
    for _ in range(epochs):
        for some in np.array_split(random.permutation(len(labels)), max(1, len(labels) // batch)):
            sizes = starts[some + 1] - starts[some]
            at = np.repeat(starts[some] - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(sizes.sum())
            own, local = feature[at], np.repeat(np.arange(len(some)), sizes)
            odds = np.bincount(local, weights[own], minlength=len(some)) + earlier[some] @ links + bias
            error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels[some]
            used, inverse = np.unique(own, return_inverse=True)
            slope = np.bincount(inverse, error[local], minlength=len(used)) / len(some) + decay * weights[used]
            seen[used] += slope**2
            weights[used] -= rate * slope / np.sqrt(seen[used])
            slope = earlier[some].T @ error / len(some)
            seen_links += slope**2
            links -= 0.1 * rate * slope / np.sqrt(seen_links)
            seen_bias += error.mean() ** 2
            bias -= rate * error.mean() / np.sqrt(seen_bias)
    return weights, links, bias


def fit_chain(buckets: list[np.ndarray], labels: np.ndarray, categories: Sequence[str], folds: int = 3, least: int = 5) -> Chain:
    """Fit a chain on word buckets per document and a 0/1 column of ``labels`` per category.

    Words found in fewer than ``least`` documents are left out.  A category
    whose labels are all alike gets its base rate.
    """
    flat = np.concatenate([np.zeros(0, np.int32), *map(np.unique, buckets)]).astype(np.int64)
    frequent = np.flatnonzero(np.bincount(flat, minlength=_BUCKETS) >= least)
    slots = np.zeros(_BUCKETS, np.int32)
    slots[frequent] = np.arange(1, len(frequent) + 1)
    width = len(frequent) + 1
    chain = Chain(list(categories), slots, [], [], [])
    bounds = np.concatenate(([0], np.cumsum([len(b) for b in buckets]))).astype(np.int64)
    row, feature = chain.rows(np.concatenate([np.zeros(0, np.int32), *buckets]), bounds)
    fold = np.arange(len(labels)) % folds
    earlier = np.zeros((len(labels), 0))
    for k in range(len(categories)):
        truth = labels[:, k].astype(float)
        outside = np.zeros(len(labels))
        for f in range(folds if k + 1 < len(categories) else 0):
            kept = fold != f
            place = np.cumsum(kept) - 1
            inside = kept[row]
            w, l, b = _fit(place[row[inside]], feature[inside], width, earlier[kept], truth[kept])
            odds = np.bincount(row, w[feature], minlength=len(labels)) + earlier @ l + b
            outside[~kept] = odds[~kept]
        weights, links, bias = _fit(row, feature, width, earlier, truth)
        chain.weights.append(weights)
        chain.links.append(links)
        chain.biases.append(bias)
        earlier = np.column_stack([earlier, outside])
    return chain


def train_chain(docs: DataFrame, labels: DataFrame, categories: dict[str, str], rows: int = 8_000) -> Chain:
    """Fit a chain on about ``rows`` labelled documents (all, if there are fewer).

    ``categories`` maps each category to an SQL condition on the columns of
    ``labels``, in chain order.  The rows are those with the least hash of
    their id, so the same tables give the same models.  Rows whose id or
    condition is null are left out.
    """
    labelled = labels.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.array(*[F.expr(c).cast("int") for c in categories.values()]).alias("truth")
    ).where(F.forall("truth", lambda x: x.isNotNull()))
    share = min(1.0, rows / max(1, labelled.count()))
    picked = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def featurise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            buckets, bounds = word_features(batch["text"])
            own = [np.unique(buckets[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "truth": batch["truth"], "buckets": own})

    # the sample has at most about `rows` rows of a few bytes, so it is sent to the texts
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    found = sample.mapInPandas(featurise, "doc_id bigint, truth array<int>, buckets binary").toArrow().to_pandas()
    found = found.sort_values("doc_id", kind="stable")
    truth = np.array(found["truth"].tolist(), dtype=int).reshape(len(found), len(categories))
    return fit_chain([np.frombuffer(b, np.int32) for b in found["buckets"]], truth, list(categories))


def score_toxicity(docs: DataFrame, chain: Chain, threshold: float = 0.2) -> DataFrame:
    """``docs`` with a probability per category and ``is_<last category>``.

    A null or empty text is scored by the base rates alone.  Columns of
    ``docs`` that have one of the new names are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(chain)
    names = [f"{c}_probability" for c in chain.categories]
    flag = f"is_{chain.categories[-1]}"

    @F.pandas_udf("array<double>")
    def probabilities(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for text in texts:
            parts = [model.value.log_odds(text.iloc[i : i + 500].tolist()) for i in range(0, len(text), 500)]
            yield pd.Series(list(1 / (1 + np.exp(-np.clip(np.concatenate(parts), -30, 30)))))

    scored = docs.withColumn("__p", probabilities("text"))
    scored = scored.withColumns({n: F.col("__p")[i] for i, n in enumerate(names)})
    return scored.withColumn(flag, F.col(names[-1]) >= threshold).drop("__p")


#: What the labels table says of a document, in the order the chain predicts it.
CATEGORIES = {"low_quality": "quality = 0", "toxic": "toxic = 1"}


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents judged toxic, with their probabilities."""
    docs = corpus_table(spark, root, "documents")
    chain = train_chain(docs, corpus_table(spark, root, "labels"), CATEGORIES)
    scored = score_toxicity(docs.select("doc_id", "text"), chain)
    return scored.where("is_toxic").drop("text")
