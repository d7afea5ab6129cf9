"""Batch files on storage and their listing (manifest).

``write_batch_files`` materialises each batch (the first arrival of each path)
as one Parquet file at ``<root>/<path>``.  The files are written inside Spark
tasks with pyarrow's file-system layer, so the work is spread over executors
and works against any store pyarrow can open (local, HDFS, object stores).
A retried task rewrites the same files, so retries are harmless.

``list_batch_files`` lists everything below a root in tasks too, level by level,
so the driver never holds the names.
"""

from __future__ import annotations

import os
from functools import reduce
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govtables.operators.loading import first_arrivals
from govtables.session import checkpoint_dir

_WRITTEN_SCHEMA = "path string, bytes long"


def _uri(root: str) -> str:
    return root if urlparse(root).scheme else "file://" + os.path.abspath(root)


def write_batch_files(batch_files: DataFrame, root: str) -> DataFrame:
    """Write each path's payload rows as a Parquet file below ``root``.

    Returns a lazy DataFrame of (path, bytes) per written file; evaluating it
    performs the writes.
    """
    uri = _uri(root)
    arrivals = first_arrivals(batch_files.select("path", "modified_at", "attempt_output", "payload")).select(
        "path", "payload"
    )

    def write(batches):
        import pandas as pd
        import pyarrow as pa
        import pyarrow.parquet as pq
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(uri)
        schema = pa.schema([("first_name", pa.string()), ("last_name", pa.string()), ("email_id", pa.string())])
        for pdf in batches:
            written = []
            for path, payload in zip(pdf["path"], pdf["payload"]):
                rows = [] if payload is None else [dict(r) for r in payload]
                table = pa.Table.from_pylist(rows, schema=schema)
                target = f"{base.rstrip('/')}/{path}"
                filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
                with filesystem.open_output_stream(target) as out:
                    pq.write_table(table, out)
                written.append((path, filesystem.get_file_info(target).size))
            yield pd.DataFrame(written, columns=["path", "bytes"])

    return arrivals.mapInPandas(write, _WRITTEN_SCHEMA)


def list_batch_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per file below ``root``: path relative to it, target, folder and name.

    Paths have the form ``batches/<target>/<folder>/<file_name>``.  Each round
    lists the folders that the one before has found.
    """
    checkpoint_dir(spark)
    uri = _uri(root)

    def read(batches):
        import pyarrow as pa
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(uri)
        base = base.rstrip("/")
        for batch in batches:
            for folder in batch["path"].to_pylist():
                found = filesystem.get_file_info(fs.FileSelector(f"{base}/{folder}".rstrip("/")))
                for at in range(0, len(found), 10_000):
                    part = found[at : at + 10_000]
                    paths = pa.array([f"{folder}/{f.base_name}".lstrip("/") for f in part], pa.string())
                    folders = pa.array([f.type == fs.FileType.Directory for f in part], pa.bool_())
                    yield pa.RecordBatch.from_arrays([paths, folders], ["path", "is_folder"])

    folders, rounds = spark.range(1).select(F.lit("").alias("path")), []
    while count := folders.count():
        dealt = folders.repartition(min(count, 4 * spark.sparkContext.defaultParallelism))
        found = dealt.mapInArrow(read, "path string, is_folder boolean").checkpoint()
        rounds.append(found.where("not is_folder").select("path"))
        folders = found.where("is_folder").select("path")
    parts = F.split("path", "/")
    return reduce(DataFrame.unionByName, rounds).select(
        "path",
        F.get(parts, 1).alias("target"),
        F.get(parts, 2).alias("folder"),
        F.element_at(parts, -1).alias("file_name"),
    )
