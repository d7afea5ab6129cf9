"""Snapshot tables on any Hadoop-compatible file system.

Parquet has no UPDATE or MERGE, and Spark refuses to overwrite a table it is
reading.  A table here is therefore a folder of numbered snapshots::

    <root>/<table>/v=00000001/part-*.parquet, _SUCCESS
    <root>/<table>/v=00000002/...

A change writes the complete new content to the next number.  Spark's output
committer writes ``_SUCCESS`` only when the whole job commits, so the published
snapshot is the highest number holding ``_SUCCESS``: a write that fails half
way leaves readers on the previous snapshot.  One writer per table is assumed.

Tables that belong together are published by a *pointer*, a small numbered
document naming one snapshot of each.  Readers of a release follow the newest
pointer, so they move from one consistent set of tables to the next at once.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_PREFIX = "v="


class SnapshotStore:
    """Numbered Parquet snapshots of named tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)
        self._written: set[str] = set()
        self._retired: dict[str, list[str]] = {}

    # -- listing ---------------------------------------------------------
    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _numbers(self, name: str, committed_only: bool) -> list[int]:
        base = self._Path(self.table_dir(name))
        if not self._fs.exists(base):
            return []
        out = []
        for status in self._fs.listStatus(base):
            child = status.getPath()
            n = child.getName()
            if not (status.isDirectory() and n.startswith(_PREFIX) and n[len(_PREFIX):].isdigit()):
                continue
            if committed_only and not self._fs.exists(self._Path(child, "_SUCCESS")):
                continue
            out.append(int(n[len(_PREFIX):]))
        return sorted(out)

    def versions(self, name: str) -> list[int]:
        """Published snapshot numbers, oldest first."""
        return self._numbers(name, committed_only=True)

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def path_exists(self, path: str) -> bool:
        """Whether a file or folder exists on the store's file system."""
        return bool(self._fs.exists(self._Path(path)))

    def snapshot_path(self, name: str, version: int) -> str:
        return f"{self.table_dir(name)}/{_PREFIX}{version:08d}"

    def current_path(self, name: str) -> str | None:
        v = self.versions(name)
        return self.snapshot_path(name, v[-1]) if v else None

    # -- reading and writing --------------------------------------------
    def read(self, name: str, schema: T.StructType | None = None, version: int | None = None) -> DataFrame | None:
        """The published snapshot (or a given one); None if the table is absent."""
        path = self.snapshot_path(name, version) if version is not None else self.current_path(name)
        if path is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the next snapshot and return its path.

        The snapshot is published once Spark commits the job; if the job
        fails, the previous snapshot stays current.
        """
        taken = self._numbers(name, committed_only=False)
        path = self.snapshot_path(name, (taken[-1] if taken else 0) + 1)
        self._written.add(path)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def ensure(self, name: str, seed: DataFrame) -> bool:
        """Create the table from ``seed`` only if it has no snapshot; True if created."""
        if self.exists(name):
            return False
        self.write(name, seed)
        return True

    # -- pointers and releases --------------------------------------------
    def _pointer_numbers(self, name: str) -> list[int]:
        folder = self._Path(f"{self.root}/_pointers/{name}")
        if not self._fs.exists(folder):
            return []
        names = [s.getPath().getName() for s in self._fs.listStatus(folder)]
        return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())

    def point(self, name: str, content: dict) -> None:
        """Replace the document ``name`` at once: readers find the old or the new one, never a part."""
        number = (self._pointer_numbers(name) or [0])[-1] + 1
        path = f"{self.root}/_pointers/{name}/{number:08d}"
        self._write_text(path + ".part", json.dumps(content))
        if not self._fs.rename(self._Path(path + ".part"), self._Path(path + ".json")):
            raise OSError(f"could not publish {path}.json")

    def pointed(self, name: str) -> dict:
        """The newest document ``name``; empty if there is none."""
        numbers = self._pointer_numbers(name)
        return json.loads(self._read_text(f"{self.root}/_pointers/{name}/{numbers[-1]:08d}.json")) if numbers else {}

    def release(self, name: str, tables: dict[str, str]) -> None:
        """Switch readers of release ``name`` to the given snapshots (paths by table name) together."""
        self.point(name, {table: path.removeprefix(f"{self.root}/") for table, path in tables.items()})

    def released(self, name: str) -> dict[str, DataFrame]:
        """Every table of a release, all from the same publication."""
        return {table: self.spark.read.parquet(f"{self.root}/{path}") for table, path in self.pointed(name).items()}

    # -- retention ----------------------------------------------------------
    def cleanup(self, name: str, keep: int = 2) -> list[int]:
        """Delete superseded snapshots and what failed writes left; returns the deleted numbers.

        The newest ``keep`` published snapshots stay, and so does any that a
        release names.  Only folders that this store object has written itself
        are deleted, so a run never touches what it didn't make.
        """
        if keep < 1:
            raise ValueError("the current snapshot must be kept")
        safe = {self.snapshot_path(name, v) for v in self.versions(name)[-keep:]}
        pointers = self._Path(f"{self.root}/_pointers")
        if self._fs.exists(pointers):
            for status in self._fs.listStatus(pointers):
                safe |= {f"{self.root}/{path}" for path in self.pointed(status.getPath().getName()).values()}
        old = [n for n in self._numbers(name, committed_only=False) if self.snapshot_path(name, n) not in safe]
        return [n for n in old if self._delete(self.snapshot_path(name, n))]

    def retire(self, name: str, paths: list[str]) -> None:
        """Delete what was retired for ``name`` the last time; ``paths`` follow when readers have moved on."""
        for path in self._retired.get(name, []):
            self._delete(path)
        self._retired[name] = paths

    def _delete(self, path: str) -> bool:
        made = any(path == own or path.startswith(own + "/") for own in self._written)
        return made and bool(self._fs.delete(self._Path(path), True))

    def write_part(self, path: str, df: DataFrame, partition_by: str) -> None:
        """Write ``df`` into the new folder ``path``, one subfolder for each value of ``partition_by``."""
        self._written.add(path)
        df.write.mode("errorifexists").partitionBy(partition_by).parquet(path)

    # -- appends and schema evolution -------------------------------------
    def append(self, name: str, df: DataFrame) -> str:
        """Add rows to the published snapshot (append-only tables)."""
        path = self.current_path(name)
        if path is None:
            return self.write(name, df)
        df.write.mode("append").parquet(path)
        return path

    def _schema_file(self, name: str):
        return self._Path(f"{self.table_dir(name)}/_schema.json")

    def declared_schema(self, name: str) -> T.StructType | None:
        """The table's declared schema, if one was recorded."""
        f = self._schema_file(name)
        if not self._fs.exists(f):
            return None
        return T.StructType.fromJson(json.loads(self._read_text(f.toString())))

    def _read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        try:
            return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def _write_text(self, path: str, text: str) -> None:
        out = self._fs.create(self._Path(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def set_declared_schema(self, name: str, schema: T.StructType) -> None:
        """Record the table's schema.  Files written before a column was added
        keep their bytes; readers see NULL in the new column."""
        self._write_text(self._schema_file(name).toString(), json.dumps(schema.jsonValue()))

    def add_column(self, name: str, column: str, dtype: T.DataType) -> bool:
        """Add a nullable column without rewriting any file; False if present."""
        current = self.declared_schema(name) or self.read(name).schema
        if column in current.fieldNames():
            return False
        self.set_declared_schema(name, current.add(T.StructField(column, dtype, True)))
        return True

    def read_declared(self, name: str) -> DataFrame | None:
        """Read the published snapshot with the declared schema, if recorded."""
        return self.read(name, schema=self.declared_schema(name))
