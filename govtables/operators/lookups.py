"""Scalar, first-match and polymorphic lookups.

A correlated scalar subquery returns NULL on a miss and fails when it finds
several rows.  A plain left join would instead multiply rows silently.  The
lookups here reduce the dimension to one row per key with a record count
(an aggregate with map-side combine, so a hot key stays cheap), join that, and
fail only when a row actually takes a lookup whose key is ambiguous.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keyed(dim: DataFrame, key: Column | str, values: Mapping[str, Column | str], prefix: str) -> DataFrame:
    """Reduce ``dim`` to one row per non-NULL key.

    Output columns: ``{prefix}_key``, ``{prefix}_n`` (records with that key) and
    ``{prefix}_{name}`` for each value, taken together from one record.
    """
    k = F.col(key) if isinstance(key, str) else key
    vals = {n: (F.col(v) if isinstance(v, str) else v) for n, v in values.items()}
    agg = [F.count(F.lit(1)).alias(f"{prefix}_n")]
    if vals:
        agg.append(F.min(F.struct(*[v.alias(n) for n, v in vals.items()])).alias("__v"))
    out = dim.where(k.isNotNull()).groupBy(k.alias(f"{prefix}_key")).agg(*agg)
    if vals:
        out = out.select(
            f"{prefix}_key", f"{prefix}_n", *[F.col(f"__v.{n}").alias(f"{prefix}_{n}") for n in vals]
        )
    return out


def left_lookup(df: DataFrame, table: DataFrame, on: Column | str, prefix: str) -> DataFrame:
    """Left-join a ``keyed`` table on ``on`` = ``{prefix}_key``."""
    c = F.col(on) if isinstance(on, str) else on
    return df.join(table, c == F.col(f"{prefix}_key"), "left")


def ambiguity(taken: Column, prefix: str, what: str) -> Column:
    """A message when a taken lookup found several records, else NULL."""
    return F.when(
        taken & (F.col(f"{prefix}_n") > 1),
        F.concat(F.lit(f"several {what} records for key "), F.col(f"{prefix}_key").cast("string")),
    )


def fail_on(message: Column, value: Column, dtype: str) -> Column:
    """``value``, unless ``message`` is set, in which case the job fails."""
    return F.when(message.isNotNull(), F.raise_error(message).cast(dtype)).otherwise(value)


def records_of(ref_records: DataFrame, record_type: str) -> DataFrame:
    """Catalogue rows of one record type."""
    return ref_records.where(F.col("record_type") == F.lit(record_type))


def first_per_key(dim: DataFrame, key: str, value: str, prefix: str) -> DataFrame:
    """Per key, the least non-NULL ``value`` and how many non-NULL candidates exist."""
    return (
        dim.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias(f"{prefix}_key"))
        .agg(F.min(value).alias(f"{prefix}_{value}"), F.count(value).alias(f"{prefix}_candidates"))
    )


def keyed_types(
    ref_records: DataFrame, specs: Mapping[str, tuple[str, Mapping[str, str]]], key: str = "record_id",
    firsts: Mapping[str, tuple[str, str]] | None = None,
) -> tuple[DataFrame, str]:
    """Several keyed lookups over one catalogue, pivoted into one row per key.

    ``specs`` maps a prefix to (record_type, {name: column}); each prefix gets
    ``{prefix}_n`` and ``{prefix}_{name}`` as in ``keyed``.  ``firsts`` maps a
    prefix to (record_type, column) for first-match lookups: the least
    non-NULL value and the number of candidates.  Joining the result once
    replaces one join per record type, so the probe side is shuffled once.
    Returns the table and the name of its key column.
    """
    firsts = firsts or {}
    types = sorted({t for t, _ in specs.values()} | {t for t, _ in firsts.values()})
    k = f"__key_{'_'.join(sorted(specs) + sorted(firsts))}"
    rows = ref_records.where(F.col(key).isNotNull() & F.col("record_type").isin(types))
    aggs, picks = [], []
    for prefix, (rtype, values) in specs.items():
        is_t = F.col("record_type") == F.lit(rtype)
        aggs.append(F.count(F.when(is_t, 1)).alias(f"{prefix}_n"))
        if values:
            aggs.append(F.min(F.when(is_t, F.struct(*[F.col(c).alias(n) for n, c in values.items()]))).alias(f"__{prefix}"))
            picks += [F.col(f"__{prefix}.{n}").alias(f"{prefix}_{n}") for n in values]
        picks += [F.col(f"{prefix}_n"), F.when(F.col(f"{prefix}_n") > 0, F.col(k)).alias(f"{prefix}_key")]
    for prefix, (rtype, col) in firsts.items():
        hit = (F.col("record_type") == F.lit(rtype)) & F.col(col).isNotNull()
        aggs.append(F.min(F.when(hit, F.col(col))).alias(f"{prefix}_{col}"))
        aggs.append(F.count(F.when(hit, 1)).alias(f"{prefix}_candidates"))
        picks += [F.col(f"{prefix}_{col}"), F.col(f"{prefix}_candidates")]
    table = rows.groupBy(F.col(key).alias(k)).agg(*aggs).select(k, *picks)
    return table, k


def require_unambiguous(df: DataFrame, message: Column) -> DataFrame:
    """Fail the job on any row whose taken lookup was ambiguous.

    Applied as a filter, so the check runs whichever columns a reader asks
    for (a projection holding it could be pruned away); rows without a
    message pass unchanged.
    """
    return df.where(F.when(message.isNotNull(), F.raise_error(message)).isNull())
