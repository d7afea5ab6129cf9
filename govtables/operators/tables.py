"""Row-level table changes expressed as DataFrame transformations.

Parquet tables accept no UPDATE: a change is a projection of the old rows
that the caller writes as the next snapshot (``SnapshotStore.write``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from govtables.functions.times import round_to_seconds


def update(df: DataFrame, values: Mapping[str, Column | object], where: Column | None = None) -> DataFrame:
    """Set columns on every row, or only where ``where`` holds; other rows pass
    through unchanged.  Missing columns are added (NULL elsewhere).  Every value
    and ``where`` see the columns as they were before the update."""
    changed = {}
    for name, value in values.items():
        new = value if isinstance(value, Column) else F.lit(value)
        old = F.col(name) if name in df.columns else F.lit(None)
        if name in df.columns:
            new = new.cast(df.schema[name].dataType)
        changed[name] = new if where is None else F.when(where, new).otherwise(old)
    return df.withColumns(changed)


def add_column(df: DataFrame, name: str, dtype: T.DataType) -> DataFrame:
    """Add a nullable column if it is absent; existing values are kept."""
    return df if name in df.columns else df.withColumn(name, F.lit(None).cast(dtype))


def append_rows(df: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows by column name; columns they lack read NULL.  Duplicates are kept.

    Columns that the table lacks are an error, as their values would be lost.
    """
    unknown = [c for c in rows.columns if c not in df.columns]
    if unknown:
        raise ValueError(f"the table has no column {', '.join(unknown)}")
    return df.unionByName(rows, allowMissingColumns=True)


def stamp_audit(df: DataFrame, actor: int, now: dt.datetime | None = None,
                created: str = "audit_created_date_time", created_by: str = "audit_created_by",
                updated: str = "updated_date_time") -> DataFrame:
    """Set creation and update times (rounded to seconds) and the creating actor."""
    ts = round_to_seconds(F.localtimestamp()) if now is None else (
        round_to_seconds(F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz"))
    )
    return df.withColumn(created, ts).withColumn(created_by, F.lit(actor).cast("long")).withColumn(updated, ts)
