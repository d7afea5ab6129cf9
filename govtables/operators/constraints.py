"""Constraint checks Parquet cannot enforce: NOT NULL, character limits, keys.

Row rules are evaluated per row inside one projection (no shuffle): each rule
yields a (rule, length) struct when broken, the structs are filtered, and the
result is exploded into one row per broken rule.  Key checks are aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from govtables.functions import round_to_seconds
from govtables.schemas import TableSpec


def _broken(spec: TableSpec) -> Column:
    """Array of (rule, length) structs for the rules a row breaks."""
    checks = []
    for rule in spec.rules:
        col = F.col(rule.column)
        if rule.not_null:
            checks.append(
                F.when(col.isNull(), F.struct(F.lit(f"not_null:{rule.column}").alias("rule"),
                                              F.lit(None).cast("long").alias("length")))
            )
        if rule.max_length is not None:
            n = F.char_length(col).cast("long")
            checks.append(
                F.when(n > rule.max_length, F.struct(F.lit(f"length:{rule.column}").alias("rule"), n.alias("length")))
            )
    if not checks:
        return F.array().cast("array<struct<rule:string,length:bigint>>")
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def row_violations(df: DataFrame, spec: TableSpec, carry: Sequence[str]) -> DataFrame:
    """One row per input row and broken rule: ``carry`` columns, rule, length."""
    return df.select(*carry, F.explode(_broken(spec)).alias("v")).select(*carry, "v.rule", "v.length")


def round_timestamps(df: DataFrame) -> DataFrame:
    """Round every ``timestamp_ntz`` column half-up to whole seconds."""
    return df.select(*[
        round_to_seconds(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampNTZType) else F.col(f.name)
        for f in df.schema.fields
    ])


def conform(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that satisfy ``spec`` (timestamps rounded to
    seconds, declared column order) and a quarantine with the broken rule names."""
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])
    flagged = typed.withColumn("__broken", _broken(spec))
    passing = round_timestamps(flagged.where(F.size("__broken") == 0).drop("__broken"))
    quarantine = flagged.where(F.size("__broken") > 0).select(
        *spec.columns, F.transform("__broken", lambda x: x["rule"]).alias("broken_rules")
    )
    return passing, quarantine


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a whole row; equal rows, NULLs included, have equal digests."""
    micros = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"}
    return F.unhex(F.sha2(F.to_json(F.struct(*df.columns), micros), 256))


def rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: ``rows`` and the ``distinct_rows`` among them.

    Rows are told apart by their digest, so the key and 32 bytes are all that
    is moved of each, however long its texts are.
    """
    distinct = df.select(*keys, row_digest(df).alias("__digest")).groupBy(*keys, "__digest").agg(F.count(F.lit(1)).alias("__n"))
    return distinct.groupBy(*keys).agg(F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with counts of rows and of
    distinct whole rows among them; NULL keys are skipped."""
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return rows_per_key(df.where(not_null), keys).where(F.col("rows") > 1)
