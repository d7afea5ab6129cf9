"""Latest record per key (upsert semantics).

``latest_per_key`` keeps, for each key, the row with the greatest ordering
tuple, NULL lowest.  It is an aggregate (the greatest struct of ordering tuple
and row), not a window: Spark combines partial results before the shuffle, so a
key holding a third of all rows costs one small partial row per task instead
of a sort of all its rows in one task.  The final tie-breaker is the whole row,
which makes the result deterministic and independent of batch order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from govtables.session import checkpoint_dir

#: Most keys (a number each, so some tens of megabytes) that are sent to every task.
BROADCAST_KEYS = 1_000_000


def _outermost(df: DataFrame, key: Sequence[str], order: Sequence[Column], pick: Callable[[Column], Column]) -> DataFrame:
    row = F.struct(*[F.col(c) for c in df.columns])
    ranked = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)], row.alias("row"))
    return df.groupBy(*[F.col(k) for k in key]).agg(pick(ranked).alias("__picked")).select("__picked.row.*")


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the row whose ``order`` tuple is greatest."""
    return _outermost(df, key, order, F.max)


def earliest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``key``: the row whose ``order`` tuple is least (NULL lowest)."""
    return _outermost(df, key, order, F.min)


def latest_fields(df: DataFrame, key: str, order: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """``key`` and ``fields`` of the rows that ``latest_per_key`` keeps, the other columns unread.

    The order columns choose the row.  Only keys whose latest rows tie on them
    and differ in ``fields`` need the rest of the row to tell which one wins, so
    whole rows are read for those alone.
    """
    columns = [c for c in df.columns if c == key or c in fields]
    open_fields = [c for c in columns if c != key and c not in order]
    place = F.struct(*order).alias("place")
    if not open_fields:
        return df.groupBy(key).agg(F.max(place).alias("place")).select(*[c if c == key else f"place.{c}" for c in columns])
    rest = F.struct(*open_fields)
    ties = df.groupBy(key, place).agg(F.min(rest).alias("low"), F.max(rest).alias("high"))
    last = ties.groupBy(key).agg(F.max(F.struct("place", "low", "high")).alias("last")).select(key, "last.*")
    checkpoint_dir(df.sparkSession)
    last = last.checkpoint(eager=True)
    settled = last.where(F.col("low").eqNullSafe(F.col("high"))).select(
        *[c if c == key else f"place.{c}" if c in order else f"high.{c}" for c in columns]
    )
    tied = last.where(~F.col("low").eqNullSafe(F.col("high"))).select(F.col(key).alias("tied_key"))
    n = tied.count()
    if not n:
        return settled
    tied = F.broadcast(tied) if n <= BROADCAST_KEYS else tied
    whole = df.join(tied, F.col(key).eqNullSafe(F.col("tied_key")), "left_semi")
    return settled.unionByName(latest_per_key(whole, [key], [F.col(c) for c in order]).select(columns))


#: Order of review versions: update time, then status id, then creation time.
REVIEW_VERSION_ORDER = ["updated_date_time", "dsr_status_id", "audit_created_date_time"]


def review_version_order() -> list[Column]:
    return [F.col(c) for c in REVIEW_VERSION_ORDER]


def latest_reviews(reviews: DataFrame, *fields: str) -> DataFrame:
    """The current version of every review: whole rows, or its id and ``fields``."""
    if fields:
        return latest_fields(reviews, "dsr_id", REVIEW_VERSION_ORDER, fields)
    return latest_per_key(reviews, ["dsr_id"], review_version_order())
