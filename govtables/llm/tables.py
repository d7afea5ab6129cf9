"""The corpus tables as every job of this package reads them."""

from __future__ import annotations

import gc
import os
import time
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

_ROOT = str(Path(__file__).resolve().parents[2])


def find_package(spark: SparkSession) -> None:
    """Let Python workers import this library from where the driver imported it.

    Needed when it is neither installed nor on the workers' path, as in a
    checkout that a script has put on its own path only.
    """
    paths = spark.sparkContext.environment.get("PYTHONPATH", "")
    if _ROOT not in paths.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [paths, _ROOT]))


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete shuffle files that no DataFrame needs any more.

    It does so when the driver's JVM collects its garbage, which can take until
    long after a checkpoint has made the files useless.  Call it after large ones.
    Each collection cuts loose what the next one frees.
    """
    gc.collect()
    for _ in range(3):
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.3)


def bound_batches(spark: SparkSession, size: int = 4 << 20) -> None:
    """Hand rows to Python workers in batches of at most about ``size`` bytes from now on.

    Spark and the worker both hold a whole batch, so with long texts or large
    sets the number of rows alone bounds nothing.  A lower setting is kept.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if int(spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(setting))) > size:
        spark.conf.set(setting, f"{size}b")


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet``, by whatever store Spark reads ``root`` from."""
    find_package(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
