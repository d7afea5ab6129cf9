"""Table maintenance: conform raw rows to declared tables, backfill, evolve,
draw sequence keys, and apply the review-workflow schema version as one job.

Every change is written as a new snapshot (see ``SnapshotStore``), so readers
keep the previous published table until the new one is complete.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from govtables.operators.constraints import conform, row_violations
from govtables.operators.numbering import assign_sequence, sequence_next_value
from govtables.operators.tables import add_column, update
from govtables.plans.common import status_seed, task_type_seed
from govtables.schemas import SPECS, STATUS_NAMES
from govtables.sources.snapshots import SnapshotStore

SEQUENCES_TABLE = "sequences"
SEQUENCE_SCHEMA = T.StructType([
    T.StructField("sequence_name", T.StringType(), False),
    T.StructField("next_value", T.DecimalType(24, 0), False),
])


def conform_table(store: SnapshotStore, name: str, raw: DataFrame) -> DataFrame:
    """Publish the rows of ``raw`` that satisfy the declared rules of table
    ``name`` as its next typed snapshot, and the others with their broken rule
    names to ``<name>_quarantine``.  Returns the published passing rows."""
    spec = SPECS[name]
    passing, quarantine = conform(raw, spec)
    store.write(f"{name}_quarantine", quarantine)
    path = store.write(name, passing)
    return store.spark.read.schema(spec.schema).parquet(path)


def review_row_violations(reviews: DataFrame) -> DataFrame:
    """Every broken NOT NULL or length rule of the review table, one row each."""
    return row_violations(reviews, SPECS["reviews"], ["dsr_id", "updated_date_time"])


def backfill_pre_dsr(store: SnapshotStore, ref_records: DataFrame) -> DataFrame:
    """Set the pre-review flag to 'Y' on every implementation system record.

    The catalogue gets a new snapshot with a ``pre_dsr`` column set on
    IMPL_SYSTEM rows; other rows are unchanged (their ``pre_dsr`` stays NULL).
    """
    impl = F.col("record_type") == "IMPL_SYSTEM"
    base = add_column(ref_records, "pre_dsr", T.StringType())
    updated = update(base, {"pre_dsr": "Y"}, where=impl)
    path = store.write("ref_records", updated)
    published = store.spark.read.parquet(path)
    return published.where(impl).select("record_id", "parent_id", "name", "flag", "pre_dsr")


def add_acknowledged_column(store: SnapshotStore, submissions: DataFrame) -> DataFrame:
    """Add the nullable one-character ``dsr_acknowledged`` flag to submissions.

    The table is created from ``submissions`` if missing.  The column is added
    to the declared schema only; no file is rewritten, and rows written
    without it read NULL.  A table that has the column is left as it is.
    """
    store.ensure("submissions", submissions)
    store.add_column("submissions", "dsr_acknowledged", T.StringType())
    return store.read_declared("submissions").select(
        "submission_id", "model_id", "submission_status", "created_date_time", "dsr_acknowledged"
    )


def sequence_keys(store: SnapshotStore, links: DataFrame, start: int = 1, step: int = 1,
                  sequence_name: str = "rel_dsr_association_seq") -> DataFrame:
    """Key review links from a bounded sequence and store its next value.

    Keys follow (dsr_id, id, association_date), NULLs first, and continue at
    the stored next value; ``start`` counts for a sequence not stored yet.  A
    key beyond the sequence's bound fails the job before anything is published.
    The next value is stored before the keys, so that a run interrupted between
    both leaves a gap and no key is ever drawn twice.
    """
    current = store.read(SEQUENCES_TABLE, schema=SEQUENCE_SCHEMA)
    if current is not None:
        stored = current.where(F.col("sequence_name") == sequence_name).first()
        start = int(stored["next_value"]) if stored else start
    keyed = assign_sequence(
        links, ["dsr_id", "id", "association_date"], key="new_id", start=start, step=step
    ).select("new_id", "id", "dsr_id").checkpoint(eager=True)
    n = keyed.count()
    nxt = sequence_next_value(start, step, n)
    seq = store.spark.createDataFrame([(sequence_name, Decimal(nxt))], SEQUENCE_SCHEMA)
    kept = current.where(F.col("sequence_name") != sequence_name) if current is not None else None
    store.write(SEQUENCES_TABLE, seq if kept is None else kept.unionByName(seq))
    return store.spark.read.parquet(store.write("review_links_keyed", keyed))


#: Sequences declared by the schema version; each starts at 1.
DECLARED_SEQUENCES = [
    "fact_dsr_seq", "rel_dsr_association_seq", "rel_dsr_platform_seq",
    "rel_dsr_ims_association_seq", "ref_dsr_status_seq",
]


def apply_schema_version(spark: SparkSession, store: SnapshotStore, ref_records: DataFrame,
                         submissions: DataFrame) -> DataFrame:
    """Apply the review-workflow schema version in one job.

    Creates the typed review tables (empty when new) and the key sequences,
    seeds the statuses (numbered from the status sequence) and task types,
    backfills the pre-review flag of implementation systems, adds the
    acknowledgement column to submissions, and registers both report views
    over the store's tables.  Each step is idempotent.  Returns one row per
    step with the table it touched and its row count.
    """
    steps = []
    for name in ["reviews", "review_links", "review_platforms", "review_children"]:
        created = store.ensure(name, spark.createDataFrame([], SPECS[name].schema))
        steps.append(("create_table", name, created))
    seq_rows = [(s, Decimal(len(STATUS_NAMES) + 1 if s == "ref_dsr_status_seq" else 1)) for s in DECLARED_SEQUENCES]
    created = store.ensure(SEQUENCES_TABLE, spark.createDataFrame(seq_rows, SEQUENCE_SCHEMA))
    steps.append(("create_sequences", SEQUENCES_TABLE, created))
    steps.append(("seed", "ref_dsr_status", store.ensure("ref_dsr_status", status_seed(spark))))
    steps.append(("seed", "ref_task_type", store.ensure("ref_task_type", task_type_seed(spark))))
    impl = backfill_pre_dsr(store, ref_records)
    steps.append(("backfill", "ref_records", True))
    subs = add_acknowledged_column(store, submissions)
    steps.append(("add_column", "submissions", True))
    store.read("ref_dsr_status").createOrReplaceTempView("REF_DSR_STATUS")
    store.read("ref_task_type").createOrReplaceTempView("REF_TASK_TYPE")
    impl.createOrReplaceTempView("FACT_IMPLEMENTATION_SYSTEM")
    subs.createOrReplaceTempView("FACT_SUBMISSION")
    counts = {
        "ref_records": impl.count(), "submissions": subs.count(),
        "ref_dsr_status": store.read("ref_dsr_status").count(), "ref_task_type": store.read("ref_task_type").count(),
    }
    out = [(step, table, bool(changed), counts.get(table, store.read(table).count())) for step, table, changed in steps]
    return spark.createDataFrame(out, "step string, table_name string, changed boolean, table_rows bigint")


def publish_by_year(store: SnapshotStore, reviews: DataFrame, keep: int = 2) -> DataFrame:
    """Publish the reviews created in each year one after another, then free superseded snapshots.

    Years ascend, those without a creation date first.  One row per snapshot:
    its number, year and rows, and whether it is among the newest ``keep``,
    which stay readable.
    """
    year = F.year("audit_created_date_time")
    counts = reviews.groupBy(year.alias("year")).count().orderBy("year").collect()  # one row per year
    numbers = []
    for own, _ in counts:
        store.write("reviews_by_year", reviews.where(year.eqNullSafe(F.lit(own))))
        numbers.append(store.versions("reviews_by_year")[-1])
    store.cleanup("reviews_by_year", keep)
    left = store.versions("reviews_by_year")
    rows = [(i, own, n, number in left) for i, ((own, n), number) in enumerate(zip(counts, numbers), 1)]
    return store.spark.createDataFrame(rows, "snapshot_no bigint, year int, rows bigint, kept boolean")
