"""Cleaning a corpus and packing it for training, stage by stage.

Each stage reads what its predecessor kept.  All but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from govtables.llm.decontamination import contained_items
from govtables.llm.packing import pack_documents
from govtables.llm.secrets import labelled_strings, redact_secrets, train_ratio
from govtables.llm.shingle_join import similar_documents
from govtables.llm.tables import corpus_table, find_package
from govtables.llm.toxicity import CATEGORIES, score_toxicity, train_chain
from govtables.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier chain, trained on the labelled ones, doesn't find toxic."""
    chain = train_chain(docs, corpus_table(spark, sf_dir, "labels"), CATEGORIES)
    return score_toxicity(docs, chain).where("not is_toxic").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of documents linked by four fifths of their 5-word shingles, the one with the least id."""
    found = similar_documents(docs, words=5, similarity="0.8")
    extra = found.where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    leaks = contained_items(docs, corpus_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts masked and ``n_chars`` counted anew."""
    masked = redact_secrets(docs, train_ratio(labelled_strings(docs)))
    return masked.selectExpr(*["length(text) AS n_chars" if c == "n_chars" else f"`{c}`" for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's pieces with their places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to ``documents``, each on what the one before has written.

    Written tables lie below the folder in ``spark.checkpoint.dir``.
    """
    find_package(spark)
    docs, folder = corpus_table(spark, sf_dir, "documents"), scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
