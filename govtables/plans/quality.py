"""Data-quality reports over the raw extracts.

No key or foreign key is enforced by the source, and codes arrive in several
spellings.  These reports measure that before anything is written as a typed,
keyed table.  Each is a handful of aggregations whose partial results combine
before the shuffle; results from several tables are stacked with
``unionByName``, never joined to each other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from govtables.functions import code_key
from govtables.operators.constraints import rows_per_key
from govtables.operators.lookups import records_of

#: Code columns whose spellings are inventoried: (table, column).
CODE_COLUMNS = [
    ("reviews", "is_active"),
    ("reviews", "source_type"),
    ("review_links", "is_active"),
    ("review_links", "entity_type"),
    ("submissions", "submission_status"),
    ("tasks", "generic_type"),
    ("task_assignments", "status"),
]

#: Declared keys of the keyed tables.
TABLE_KEYS = {
    "reviews": "dsr_id",
    "review_links": "id",
    "review_platforms": "id",
    "review_children": "dsr_ims_association_id",
    "submissions": "submission_id",
    "tasks": "task_id",
    "task_assignments": "task_user_id",
    "people": "user_id",
    "load_requests": "request_id",
}


def code_variants(tables: Mapping[str, DataFrame], columns: Sequence[tuple[str, str]] = CODE_COLUMNS) -> DataFrame:
    """Raw spellings of each code, grouped under their case- and
    trailing-space-insensitive form."""
    parts = []
    for table, col in columns:
        parts.append(
            tables[table].groupBy(F.col(col).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(f"{table}.{col}").alias("source"), code_key("raw_value").alias("canonical"),
                "raw_value", "rows",
            )
        )
    return _stack(parts)


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _row_groups(df: DataFrame, key: str) -> DataFrame:
    """Per key value: rows holding it and distinct whole rows among them."""
    return rows_per_key(df, [key]).withColumnRenamed(key, "key_value")


def duplicate_row_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct whole rows, distinct first-column values and
    first-column values held by more than one row."""
    parts = []
    for name, df in tables.items():
        g = _row_groups(df, df.columns[0])
        parts.append(
            g.agg(
                F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
                F.coalesce(F.sum("distinct_rows"), F.lit(0)).cast("long").alias("distinct_rows"),
                F.count("key_value").alias("first_col_values"),
                F.count(F.when(F.col("rows") > 1, F.col("key_value"))).alias("repeated_keys"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    return _stack(parts)


def key_violations(tables: Mapping[str, DataFrame], keys: Mapping[str, str] = TABLE_KEYS) -> DataFrame:
    """Key values held by more than one row, per keyed table (NULL keys skipped)."""
    parts = []
    for name, key in keys.items():
        if name not in tables:
            continue
        g = _row_groups(tables[name], key)
        parts.append(
            g.where(F.col("key_value").isNotNull() & (F.col("rows") > 1)).select(
                F.lit(name).alias("table_name"), F.col("key_value").cast("long").alias("key_value"),
                F.col("rows").cast("long").alias("rows"), F.col("distinct_rows").cast("long").alias("distinct_rows"),
            )
        )
    return _stack(parts)


def orphan_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per referencing column: non-NULL references, those matching no target row,
    and the distinct missing values."""
    ref = tables["ref_records"]
    models = records_of(ref, "MODEL").select(F.col("record_id").alias("v"))
    impls = records_of(ref, "IMPL_SYSTEM").select(F.col("record_id").alias("v"))
    people = tables["people"].select(F.col("user_id").alias("v"))
    reviews = tables["reviews"].select(F.col("dsr_id").alias("v"))
    subs = tables["submissions"].select(F.col("submission_id").alias("v"))
    tasks = tables["tasks"].select(F.col("task_id").alias("v"))
    checks = [
        ("reviews", "model_id", models),
        ("review_children", "ims_model_number_child", models),
        ("submissions", "model_id", models),
        ("reviews", "dsr_reviewer_id", people),
        ("task_assignments", "user_id", people),
        ("reviews", "source_id", subs),
        ("review_links", "dsr_id", reviews),
        ("review_platforms", "dsr_id", reviews),
        ("review_children", "dsr_id", reviews),
        ("review_platforms", "fact_sys_id", impls),
        ("task_assignments", "task_id", tasks),
    ]
    parts = []
    for table, col, target in checks:
        refs = (
            tables[table].where(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        )
        known = target.where(F.col("v").isNotNull()).distinct().withColumn("hit", F.lit(True))
        j = refs.join(known, "v", "left")
        missing = F.col("hit").isNull()
        parts.append(
            j.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("checked"),
                F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).cast("long").alias("missing"),
                F.count(F.when(missing, 1)).alias("missing_values"),
            ).select(F.lit(f"{table}.{col}").alias("reference"), "*")
        )
    return _stack(parts)


def lookup_key_conflicts(ref_records: DataFrame) -> DataFrame:
    """Catalogue keys with several records (OI ids are not keys)."""
    return (
        ref_records.where(F.col("record_type") != "OI")
        .groupBy("record_type", "record_id")
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("name").alias("names"))
        .where(F.col("records") > 1)
    )
