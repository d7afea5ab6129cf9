"""Helpers shared by the jobs: where published tables live, seed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govtables.schemas import SETUP_ACTOR, STATUS_NAMES, STATUS_SCHEMA, TASK_TYPE_SCHEMA, TASK_TYPES
from govtables.operators.tables import stamp_audit
from govtables.sources.snapshots import SnapshotStore


def default_store_root(spark: SparkSession) -> str:
    """Published tables live below the session's warehouse folder."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/govtables"


def store_for(spark: SparkSession, store_root: str | None) -> SnapshotStore:
    return SnapshotStore(spark, store_root or default_store_root(spark))


def status_seed(spark: SparkSession, now: dt.datetime | None = None) -> DataFrame:
    """The eight seeded review statuses, numbered 1..8 in seeding order."""
    rows = [(i + 1, name, "Y", None, None, None, None) for i, name in enumerate(STATUS_NAMES)]
    seeded = stamp_audit(spark.createDataFrame(rows, STATUS_SCHEMA), SETUP_ACTOR, now or dt.datetime.now())
    return seeded.select(*STATUS_SCHEMA.fieldNames())


def task_type_seed(spark: SparkSession) -> DataFrame:
    """The five seeded task types of the review workflow."""
    return spark.createDataFrame(TASK_TYPES, TASK_TYPE_SCHEMA)


def seeded_table(spark: SparkSession, store: SnapshotStore | None, name: str, seed: DataFrame) -> DataFrame:
    """Create ``name`` from ``seed`` if it is missing, then read it."""
    if store is None:
        return seed
    store.ensure(name, seed)
    return store.read(name)


def now_literal(now: dt.datetime | None) -> F.Column:
    if now is None:
        return F.localtimestamp()
    return F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")
