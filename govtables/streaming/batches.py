"""Load batch files as they arrive, as a stream.

Each target's requested version and resume mark are fixed when the stream
starts (``resume_marks``).  As files arrive, in ``modified_at`` order (ties by
path), a file of that version with an all-digit sequence is attempted when its
sequence exceeds every sequence seen before it (initially the mark); the
first failed attempt stops the target.  Files at or below the high mark are
skipped for good, and only the first arrival of a path counts.

Per micro-batch, with ``foreachBatch``:

1. drop paths already seen (anti-join with the seen-path table);
2. per target, order the batch's files, without their payloads, and compare
   each sequence with the running maximum before it and the stored high mark
   (a target with most of the files is spread over ranges);
3. append the payload rows of applied files under a folder named by the batch
   id (overwritten if the batch is replayed);
4. publish the seen paths, the ledger that batch loads read too, and the new
   per-target state with the batch id it belongs to.

The ledger's mark of a target is the highest sequence up to which every file
has been applied or skipped for good, so a batch load on the same store adds
none of them again; it stays below a failed file.

A replayed batch id at or below the stored one is skipped, so a restart after
step 4 repeats nothing.  A restart before it redoes the same batch from the old
state: seen paths carry their batch id, so a redo ignores its own earlier
entries, and it writes the same marks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govtables.operators import loading as L
from govtables.operators.numbering import running_maximum
from govtables.plans.common import now_literal
from govtables.plans.loading import MARKS_TABLE, current_marks
from govtables.schemas import RAW_SCHEMAS
from govtables.sources.snapshots import SnapshotStore
from govtables.sources.tables import read_table, stream_table

STATE = "stream_load_state"
SEEN = "stream_load_seen_paths"
LOADED_DIR = "stream_loaded"

#: ``failed`` is the sequence of the file that stopped the target, if one did.
STATE_COLUMNS = (
    "target string, version string, previous_version string, high long, mark string, failed long, message string, "
    "batch_id long"
)


def _initial_state(requests: DataFrame, marks: DataFrame) -> DataFrame:
    resume = L.resume_marks(L.current_requests(requests), marks)
    return resume.select(
        "target", "version", "previous_version", F.expr("coalesce(try_cast(mark AS BIGINT), 0)").alias("high"), "mark",
        F.lit(None).cast("long").alias("failed"), F.lit("SUCCESS").alias("message"), F.lit(-1).cast("long").alias("batch_id"),
    )


def apply_batch(store: SnapshotStore, batch: DataFrame, batch_id: int) -> None:
    """Apply one micro-batch of batch-file rows (see module docstring)."""
    spark = store.spark
    state = store.read(STATE, schema=spark.createDataFrame([], STATE_COLUMNS).schema)
    if state.where(F.col("batch_id") >= batch_id).limit(1).count() > 0:
        return
    seen = store.read(SEEN)
    if seen is not None:
        # entries of this batch id come from an interrupted earlier attempt of it
        seen = seen.where(F.col("batch_id") < batch_id)
    # payload is the last column, so leaving it out picks the same arrivals
    arrivals = L.first_arrivals(batch.drop("payload"))
    if seen is not None:
        arrivals = arrivals.join(seen.select("path"), "path", "left_anti")
    parsed = L.parse_manifest(arrivals).select("path", "folder", "sequence", "seq_num")
    files = arrivals.select("path", "target", "modified_at", "attempt_output").join(parsed, "path")
    st = state.select("target", F.col("version").alias("s_version"), "high", F.col("failed").alias("s_failed"))
    mine = files.join(st, "target", "inner").where(
        (F.col("folder") == L.version_folder(F.col("s_version"))) & F.col("seq_num").isNotNull()
    )
    outcome = L.outcome_of(F.col("attempt_output"))
    judged = running_maximum(mine, "target", ["modified_at", "path"], "seq_num", "before").select(
        "*", outcome.alias("outcome"), outcome.startswith("ERROR:").alias("failed"), F.struct("modified_at", "path").alias("place"),
        ((F.col("seq_num") > F.greatest("high", "before")) & F.col("s_failed").isNull()).alias("attempted"),
    ).checkpoint(eager=True)
    first_fail = judged.where("attempted AND failed").groupBy("target").agg(F.min("place").alias("first_fail"))
    decided = judged.join(first_fail, "target", "left").withColumn(
        "applied", F.col("attempted") & ~F.col("failed") & (F.col("first_fail").isNull() | (F.col("place") < F.col("first_fail")))
    ).checkpoint(eager=True)

    applied = decided.where("applied").select("target", "path", F.col("seq_num").alias("seq"))
    payloads = L.first_arrivals(batch.join(applied.select("path"), "path", "left_semi").select(batch.columns))
    rows = payloads.select("path", F.explode("payload").alias("row")).join(applied, "path").select(
        "target", "path", "seq", "row.first_name", "row.last_name", "row.email_id"
    )
    rows.write.mode("overwrite").parquet(f"{store.root}/{LOADED_DIR}/batch={batch_id:010d}")

    attempted = F.col("attempted") & (F.col("first_fail").isNull() | (F.col("place") <= F.col("first_fail")))
    stops = decided.groupBy(F.col("target").alias("t")).agg(
        F.max("seq_num").alias("batch_high"),
        F.max(F.when(F.col("place") == F.col("first_fail"), F.col("seq_num"))).alias("batch_failed"),
        F.max_by("outcome", F.when(attempted, F.col("place"))).alias("batch_message"),
    )
    after = state.join(stops, F.col("target") == F.col("t"), "left").select(
        "target", "version", "previous_version", F.greatest("high", "batch_high").alias("high"), "mark",
        F.coalesce("failed", "batch_failed").alias("failed"), F.coalesce("batch_message", "message").alias("message"),
        F.lit(batch_id).cast("long").alias("batch_id"),
    )
    # files below the one that stopped the target are applied or skipped for good
    passed = decided.join(after.select(F.col("target"), F.col("failed").alias("limit"), "mark"), "target").where(
        "seq_num < coalesce(limit, seq_num + 1) and seq_num > coalesce(try_cast(mark AS BIGINT), 0)"
    )
    marks = passed.groupBy(F.col("target").alias("t")).agg(F.max_by("sequence", "seq_num").alias("new_mark"))
    new_state = after.join(marks, F.col("target") == F.col("t"), "left").withColumn(
        "mark", F.coalesce("new_mark", "mark")
    ).select(state.columns).checkpoint(eager=True)
    mine_seen = arrivals.select("path", F.lit(batch_id).cast("long").alias("batch_id"))
    new_seen = mine_seen if seen is None else seen.unionByName(mine_seen)
    store.write(SEEN, new_seen)
    touched = new_state.join(stops, F.col("target") == F.col("t"), "left_semi")
    book = store.read(MARKS_TABLE, schema=RAW_SCHEMAS["load_marks"])
    states, ledger = L.new_state_and_ledger(touched, book, now_literal(None))
    store.write(MARKS_TABLE, states.unionByName(ledger))
    store.write(STATE, new_state)


def batch_stream_load(spark: SparkSession, root: str, store: SnapshotStore, checkpoint: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over everything available; returns all applied payload rows.

    Its progress is kept with the store, so a later call takes only new files.
    """
    marks = current_marks(store, read_table(spark, root, "load_marks"))
    store.ensure(STATE, _initial_state(read_table(spark, root, "load_requests"), marks))
    feed = stream_table(spark, root, "batch_files", max_files_per_trigger)
    q = (
        feed.writeStream.foreachBatch(lambda batch, batch_id: apply_batch(store, batch, batch_id))
        .option("checkpointLocation", checkpoint or f"{store.root}/_checkpoints/batch-stream")
        .trigger(availableNow=True).start()
    )
    q.awaitTermination()
    loaded = f"{store.root}/{LOADED_DIR}"
    if not store.path_exists(loaded):
        return spark.createDataFrame([], "target string, path string, seq long, first_name string, last_name string, email_id string")
    return spark.read.parquet(loaded).select("target", "path", "seq", "first_name", "last_name", "email_id")
