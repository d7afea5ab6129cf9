"""Incremental loading of versioned batches into per-target users tables.

``plan_load`` derives everything a load needs from the batch listing, the
requests and the current bookkeeping (state and ledger rows).  ``run_load``
then performs it:

1. the rows of applied batches are numbered per target (identity keys after
   the target's highest existing key) and checkpointed, so the appended set is
   fixed before anything is published;
2. the reports (missing versions, bad names, user rows that break the users
   table's rules) are published, and the rows are written under ``users/target=../version=../sequence=..`` with
   dynamic partition overwrite, so a retry rewrites exactly the same folders;
3. the new state and ledger are published last, as one snapshot.

A run interrupted before step 3 leaves the old bookkeeping in place; the
rerun computes the same batches and overwrites the same folders.  A run after
step 3 finds nothing pending and appends nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from govtables.functions import format_stamp, parse_stamp, strip_whitespace
from govtables.operators import loading as L
from govtables.operators.constraints import row_violations
from govtables.operators.numbering import number_rows
from govtables.plans.common import now_literal
from govtables.schemas import RAW_SCHEMAS, SPECS
from govtables.session import checkpoint_dir
from govtables.sources.snapshots import SnapshotStore

MARKS_TABLE = "load_marks"
MISSING_TABLE = "load_missing_versions"
ISSUES_TABLE = "load_naming_issues"
VIOLATIONS_TABLE = "load_user_violations"
QUARANTINE_TABLE = "batch_quarantine"
USERS_DIR = "users"
#: Release that holds the tables of repaired loads, so that they change together.
REPAIR = "load_repair"
REPAIRED_USERS = "repaired_users"
REPAIRED_BATCHES = "repaired_batches"
REPAIR_QUARANTINE = "repair_quarantine"


@dataclass
class LoadPlan:
    batch_files: DataFrame
    arrivals: DataFrame
    parsed: DataFrame
    current: DataFrame
    missing: DataFrame
    selection: DataFrame
    resume: DataFrame
    resume_with_folder: DataFrame
    issues: DataFrame

    def pending(self, ordering: str = "numeric") -> DataFrame:
        return L.pending(self.selection, self.resume_with_folder, ordering)

    def outcomes(self, ordering: str = "numeric") -> DataFrame:
        return L.load_outcomes(self.pending(ordering), self.arrivals)

    def ledger(self, rule: str = "stop") -> DataFrame:
        ordering = "numeric" if rule == "stop" else "lexical"
        return L.ledger_update(self.outcomes(ordering), self.resume_with_folder, rule)


def plan_load(batch_files: DataFrame, requests: DataFrame, marks: DataFrame) -> LoadPlan:
    # payload is the last column, so leaving it out picks the same arrivals
    arrivals = L.first_arrivals(batch_files.drop("payload"))
    parsed = L.parse_manifest(arrivals)
    current = L.current_requests(requests)
    missing = L.missing_versions(batch_files, current)
    selection = L.version_selection(parsed, current)
    resume = L.resume_marks(current, marks)
    return LoadPlan(
        batch_files=batch_files, arrivals=arrivals, parsed=parsed, current=current, missing=missing, selection=selection,
        resume=resume, resume_with_folder=L.with_folders(resume, missing), issues=L.naming_issues(parsed),
    )


def appended_rows(plan: LoadPlan, existing_max: DataFrame | None = None, applied: DataFrame | None = None,
                  least_max: int = 0) -> DataFrame:
    """Rows a load appends: payload elements of applied files, with identity keys.

    ``existing_max`` holds (target, max_id) of rows already loaded; no key is at or below ``least_max``.
    """
    applied = L.applied_files(plan.outcomes("numeric")) if applied is None else applied
    files = plan.batch_files.join(applied.select("path"), "path", "left_semi").select(plan.batch_files.columns)
    rows = L.payload_rows(applied, L.first_arrivals(files))
    numbered = number_rows(
        rows.select("target", "apply_order", "pos", "version", "sequence", "path", "first_name", "last_name", "email_id"),
        ["apply_order", "pos"], name="rank", partition_by=["target"],
    )
    if existing_max is not None:
        numbered = numbered.join(existing_max, "target", "left")
        base = F.greatest("max_id", F.lit(least_max))
    else:
        base = F.lit(least_max)
    return numbered.select(
        "target", (base + F.col("rank")).cast("int").alias("user_id"), "first_name", "last_name", "email_id",
        "path", "version", "sequence",
    )


def current_marks(store: SnapshotStore, initial: DataFrame) -> DataFrame:
    """The published bookkeeping, imported from ``initial`` on first use."""
    store.ensure(MARKS_TABLE, initial.select(*RAW_SCHEMAS["load_marks"].fieldNames()))
    return store.read(MARKS_TABLE, schema=RAW_SCHEMAS["load_marks"])


def run_load(
    store: SnapshotStore,
    batch_files: DataFrame,
    requests: DataFrame,
    initial_marks: DataFrame,
    now: dt.datetime | None = None,
    existing_max: int = 0,
) -> dict[str, DataFrame]:
    """Perform one incremental load; returns the appended rows and reports.

    Identity keys follow the target's highest one, or ``existing_max`` if that is higher.
    """
    spark = store.spark
    marks = current_marks(store, initial_marks)
    plan = plan_load(batch_files, requests, marks)
    users_path = f"{store.root}/{USERS_DIR}"
    outcomes = plan.outcomes("numeric").checkpoint(eager=True)
    applied = L.applied_files(outcomes)
    rows = appended_rows(plan, _existing_max(store), applied, existing_max).checkpoint(eager=True)
    store.write(MISSING_TABLE, plan.missing)
    store.write(ISSUES_TABLE, plan.issues)
    store.write(VIOLATIONS_TABLE, row_violations(rows, SPECS["users"], ["target", "user_id", "path"]))
    # one file per batch folder: cluster the rows by the folder keys first
    (
        rows.repartition("target", "version", "sequence")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("target", "version", "sequence").parquet(users_path)
    )
    update = L.ledger_update(outcomes, plan.resume_with_folder, "stop")
    state, ledger = L.new_state_and_ledger(update, marks, now_literal(now))
    store.write(MARKS_TABLE, state.unionByName(ledger))
    return {
        "rows": rows.select("target", "user_id", "first_name", "last_name", "email_id", "path"),
        "missing": plan.missing,
        "issues": plan.issues,
        "update": update,
        "users": read_users(store),
    }


USERS_SCHEMA = (
    "user_id int, first_name string, last_name string, email_id string, path string, "
    "target string, version string, sequence string"
)


def read_users(store: SnapshotStore) -> DataFrame | None:
    """The loaded users (partition values read back as text, as written).

    Only batches up to the ledger's mark count: rows that an interrupted load
    has written beyond it stay hidden until a later load writes them again.
    Rows of repaired batches belong to the table too.
    """
    path = f"{store.root}/{USERS_DIR}"
    repaired = store.released(REPAIR).get(REPAIRED_USERS)
    if not store.path_exists(path):
        return repaired
    marks = L.ledger_rows(store.read(MARKS_TABLE, schema=RAW_SCHEMAS["load_marks"]))
    users = store.spark.read.schema(USERS_SCHEMA).parquet(path)
    covered = F.expr("try_cast(sequence AS BIGINT) <= try_cast(l_mark AS BIGINT)")
    loaded = users.join(marks, ["target", "version"]).where(covered).select(users.columns)
    return loaded if repaired is None else loaded.unionByName(repaired)


def _existing_max(store: SnapshotStore) -> DataFrame | None:
    """Highest identity per target.  A run restarted before its ledger was
    published finds none of its own rows, so it numbers them as before."""
    users = read_users(store)
    return None if users is None else users.groupBy("target").agg(F.max("user_id").alias("max_id"))


def loaded_user_duplicates(rows: DataFrame) -> DataFrame:
    """Per target: appended rows, distinct people and emails held by several rows."""
    people = rows.groupBy("target").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("first_name", "last_name", "email_id")).alias("distinct_people"),
    )
    shared = (
        rows.where(F.col("email_id").isNotNull()).groupBy("target", "email_id").count()
        .groupBy("target").agg(F.count(F.when(F.col("count") > 1, 1)).alias("shared_emails"))
    )
    return people.join(shared, "target", "left").select(
        "target", "rows", "distinct_people", F.coalesce(F.col("shared_emails"), F.lit(0)).alias("shared_emails")
    )


def identity_append(batch_files: DataFrame, existing_max: int = 0) -> DataFrame:
    """Every payload element of every batch row, with the next identity keys."""
    rows = batch_files.select(
        "modified_at", "path", F.posexplode("payload").alias("pos", "row")
    ).select(
        "modified_at", "path", "pos", F.col("row.first_name").alias("first_name"),
        F.col("row.last_name").alias("last_name"), F.col("row.email_id").alias("email_id"),
    )
    numbered = number_rows(rows, ["modified_at", "path", "pos"], name="rank", stable_input=True)
    return numbered.select(
        (F.lit(existing_max) + F.col("rank")).cast("int").alias("user_id"),
        "first_name", "last_name", "email_id", "path",
    )


def _broken_rules(row: Column) -> Column:
    """Names of the users table's rules that a payload row breaks."""
    rules = [rule for rule in SPECS["users"].rules if rule.column != "user_id"]
    checks = [F.when(row[r.column].isNull(), F.lit(f"not_null:{r.column}")) for r in rules]
    checks += [F.when(F.char_length(row[r.column]) > r.max_length, F.lit(f"length:{r.column}")) for r in rules]
    return F.array_compact(F.array(*checks))


def batch_preflight(store: SnapshotStore, batch_files: DataFrame) -> DataFrame:
    """Check every stored batch against the users table's rules before any load.

    Returns, per batch row, how many payload rows it holds, how many break a
    rule, and the rules broken.  The bad payload rows are published in
    ``batch_quarantine`` with their position and broken rules.
    """
    rows = batch_files.select("path", "target", "modified_at", F.posexplode("payload").alias("position", "row"))
    bad = rows.withColumn("broken_rules", _broken_rules(F.col("row"))).where(F.size("broken_rules") > 0)
    store.write(QUARANTINE_TABLE, bad.select("path", "target", "modified_at", "position", "row.*", "broken_rules"))
    checked = batch_files.select("path", "target", "modified_at", F.transform("payload", _broken_rules).alias("found"))
    bad_rows = F.size(F.filter("found", lambda x: F.size(x) > 0)).cast("long")
    return checked.select(
        "path", "target", "modified_at", F.size("found").cast("long").alias("rows"), bad_rows.alias("bad_rows"),
        F.array_sort(F.array_distinct(F.flatten("found"))).alias("broken_rules"), (bad_rows == 0).alias("loadable"),
    )


def lost_batches(batch_files: DataFrame, marks: DataFrame) -> DataFrame:
    """First arrivals that failed although the ledger's mark covers them (no payloads)."""
    mark = strip_whitespace("mark")
    number = F.when(mark.rlike("^[0-9]+$"), mark.try_cast("long"))
    ledger = marks.where("kind = 'ledger'").groupBy("target", strip_whitespace("version").alias("version")).agg(
        F.max(F.coalesce(number, F.lit(0))).alias("reached")
    ).withColumn("folder", L.version_folder(F.col("version")))
    # payload is the last column, so leaving it out picks the same arrivals
    arrivals = L.first_arrivals(batch_files.drop("payload"))
    failed = arrivals.where(F.lower("attempt_output").contains("msg"))
    parsed = L.parse_manifest(failed).select("path", "target", "folder", "sequence", "seq_num")
    return parsed.join(ledger, ["target", "folder"]).where("seq_num <= reached").select("path", "version", "sequence")


def repair_load(store: SnapshotStore, batch_files: DataFrame, initial_marks: DataFrame, existing_max: int = 0) -> DataFrame:
    """Load the good rows of batches that failed although the ledger moved past them.

    Returns the added rows.  They, the rows that break a rule, and the list of
    repaired batches are published together, so an interrupted run leaves
    nothing behind and a second one adds nothing.  The ledger stays as it is.
    """
    checkpoint_dir(store.spark)
    before = store.released(REPAIR)
    lost = lost_batches(batch_files, current_marks(store, initial_marks))
    if before:
        lost = lost.join(before[REPAIRED_BATCHES], "path", "left_anti")
    lost = lost.checkpoint(eager=True)
    files = L.first_arrivals(batch_files.join(lost, "path", "left_semi").select(batch_files.columns))
    rows = files.select("path", "target", "modified_at", F.posexplode("payload").alias("position", "row")).withColumn(
        "broken_rules", _broken_rules(F.col("row"))
    ).select("path", "target", "modified_at", "position", "row.*", "broken_rules")
    good = rows.where(F.size("broken_rules") == 0).drop("broken_rules").join(lost, "path")
    numbered = number_rows(good, ["modified_at", "path", "position"], name="rank", partition_by=["target"])
    base = F.lit(existing_max)
    highest = _existing_max(store)
    if highest is not None:
        numbered = numbered.join(highest, "target", "left")
        base = F.greatest("max_id", base)
    users = numbered.select(
        (base + F.col("rank")).cast("int").alias("user_id"), "first_name", "last_name", "email_id", "path",
        "target", "version", "sequence",
    ).checkpoint(eager=True)
    new = {REPAIRED_USERS: users, REPAIRED_BATCHES: lost.select("path"), REPAIR_QUARANTINE: rows.where(F.size("broken_rules") > 0)}
    store.release(REPAIR, {
        name: store.write(name, df.unionByName(before[name]) if before else df) for name, df in new.items()
    })
    return users.select("target", "user_id", "first_name", "last_name", "email_id", "path")


def initial_load_state(requests: DataFrame, marks: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """A zero state row for every requesting target without one."""
    targets = requests.select("target").distinct()
    have = marks.where(F.col("kind") == "state").select("target").distinct()
    new = targets.join(have, "target", "left_anti")
    return new.select(
        "target", F.lit("0").alias("previous_version"), F.lit("0").alias("version"), F.lit("0").alias("mark"),
        format_stamp(now_literal(now)).alias("stamped"), F.lit("").alias("message"),
    )


def state_stamp_parse(marks: DataFrame) -> DataFrame:
    """State rows with their text stamp parsed back to a timestamp."""
    st = marks.where(F.col("kind") == "state").select("target", "stamped").distinct()
    parsed = parse_stamp(F.col("stamped"))
    return st.select("target", "stamped", parsed.alias("stamp"), parsed.isNotNull().alias("ok"))
