"""Bookkeeping rules for loading versioned data batches incrementally.

Batches are files ``batches/<target>/version-X.Y.Z/<sequence>-<stem>``.  Each
target (tenant) requests a version; the files of exactly that version whose
sequence lies above the target's resume mark are pending and are applied in
sequence order.  A state row per target remembers the current version, the
mark and the last message; a ledger row per (target, version) remembers the
mark reached in that version.

Every rule is a DataFrame operation over all targets at once.  Ordering inside
a target uses ``number_rows`` (distributed, safe for a target owning most
files); "last outcome" and "first failure" are aggregates with map-side
combine, never a sort of a whole target in one task.

Two behaviours of the original single-machine loader are kept as options:
``ordering='lexical'`` compares sequence and mark as text (after mark ``9``
file ``10`` never runs), and the ``continue`` ledger rule advances the mark
past failed files.  The defaults are numeric ordering and stopping before the
first failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from govtables.functions import format_stamp, remove_chars, strip_whitespace
from govtables.operators.latest import earliest_per_key, latest_per_key
from govtables.operators.numbering import number_rows

BOOTSTRAP_FOLDER = "version-0"
#: A valid version holds three groups of 1-3 digits joined by dots (unanchored).
VERSION_PATTERN = r"[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}"
MISSING_VERSION_MESSAGE = "ERROR: No such folder exist which contains version "
MISSING_VERSION_SUFFIX = " , please check again.."


# -- manifest --------------------------------------------------------------
def first_arrivals(batch_files: DataFrame) -> DataFrame:
    """One row per path: its first arrival (least ``modified_at``)."""
    return earliest_per_key(batch_files, ["path"], [F.col("modified_at")])


def parse_manifest(listing: DataFrame) -> DataFrame:
    """Version, sequence and naming checks per path.

    ``listing`` needs ``path``, ``target``, ``folder`` and ``file_name``, one
    row per path (for raw batch rows, pass ``first_arrivals``: a repeated
    path is described by its first arrival).
    """
    files = listing.select("path", "target", "folder", "file_name").distinct()
    version = F.get(F.split(F.col("folder"), "-"), 1)
    sequence = F.substring_index(F.col("file_name"), "-", 1)
    digits_only = sequence.rlike("^[0-9]+$")
    return files.select(
        "path", "target", "folder", "file_name",
        version.alias("version"),
        sequence.alias("sequence"),
        (F.col("folder") == BOOTSTRAP_FOLDER).alias("bootstrap"),
        F.coalesce(version.rlike(VERSION_PATTERN), F.lit(False)).alias("folder_ok"),
        sequence.rlike("[0-9]").alias("file_ok"),
        F.when(digits_only, F.expr("try_cast(substring_index(file_name, '-', 1) AS BIGINT)")).alias("seq_num"),
    )


def naming_issues(parsed: DataFrame) -> DataFrame:
    """Bad folder names (one row per target and folder) and, in good folders,
    file names whose sequence is not all digits.  Bootstrap folders are skipped."""
    regular = parsed.where(~F.col("bootstrap"))
    folders = regular.where(~F.col("folder_ok")).select(
        "target", "folder", F.lit(None).cast("string").alias("file_name"),
        F.lit("folder").alias("issue"), F.col("folder").alias("name"),
    ).distinct()
    files = regular.where(F.col("folder_ok") & F.col("seq_num").isNull() & ~F.col("sequence").rlike("^[0-9]+$")).select(
        "target", "folder", "file_name", F.lit("file").alias("issue"), F.col("file_name").alias("name")
    )
    return folders.unionByName(files)


def first_bootstrap_file(batch_files: DataFrame) -> DataFrame:
    """Per target: least file name in its bootstrap folder, and its file count."""
    boot = batch_files.where(F.col("folder") == BOOTSTRAP_FOLDER)
    return boot.groupBy("target").agg(
        F.min("file_name").alias("file_name"), F.count_distinct("path").alias("files")
    )


def batch_counts(batch_files: DataFrame) -> DataFrame:
    """Per target and folder: files, distinct paths, payload rows, last change."""
    return batch_files.groupBy("target", "folder").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_distinct("path").alias("distinct_paths"),
        F.sum(F.size("payload")).cast("long").alias("payload_rows"),
        F.max("modified_at").alias("last_modified"),
    )


# -- requests and marks ----------------------------------------------------
def current_requests(requests: DataFrame) -> DataFrame:
    """Per target: its latest request by (requested_at, request_id), version
    with all whitespace removed."""
    latest = latest_per_key(requests, ["target"], [F.col("requested_at"), F.col("request_id")])
    return latest.select("target", "request_id", "requested_at", strip_whitespace("version").alias("version"))


def version_transitions(requests: DataFrame) -> DataFrame:
    """Per request in time order: previous and current version, and whether it changed.

    Requests are numbered per target with ``number_rows`` and each is joined
    to its predecessor on (target, number - 1), so a target with a huge
    request history is still spread over many tasks.
    """
    v = strip_whitespace("version")
    base = requests.select("target", "request_id", "requested_at", v.alias("current_version"))
    numbered = number_rows(base, ["requested_at", "request_id"], name="k", partition_by=["target"])
    prev = numbered.select(
        F.col("target").alias("p_target"), (F.col("k") + 1).alias("p_k"), F.col("current_version").alias("p_version")
    )
    out = numbered.join(prev, (F.col("target") == F.col("p_target")) & (F.col("k") == F.col("p_k")), "left")
    previous = F.coalesce(F.col("p_version"), F.lit("0"))
    return out.select(
        "target", "request_id", "requested_at", previous.alias("previous_version"), "current_version",
        (F.col("current_version") != previous).alias("changed"),
    )


def version_folder(version: Column) -> Column:
    return F.concat(F.lit("version-"), version)


def target_folders(batch_files: DataFrame) -> DataFrame:
    return batch_files.select("target", "folder").distinct()


def version_selection(parsed: DataFrame, current: DataFrame) -> DataFrame:
    """Files of exactly each target's requested version (no catch-up)."""
    req = current.select(F.col("target").alias("r_target"), F.col("version").alias("r_version"))
    joined = parsed.join(
        req, (F.col("target") == F.col("r_target")) & (F.col("folder") == version_folder(F.col("r_version"))), "inner"
    )
    return joined.select("target", F.col("r_version").alias("version"), "path", "file_name", "sequence", "seq_num")


def missing_versions(batch_files: DataFrame, current: DataFrame) -> DataFrame:
    """Current requests whose version has no folder for their target."""
    folders = target_folders(batch_files).withColumnRenamed("target", "f_target")
    missing = current.join(
        folders,
        (F.col("target") == F.col("f_target")) & (version_folder(F.col("version")) == F.col("folder")),
        "left_anti",
    )
    return missing.select(
        "target", "request_id", "version",
        F.concat(F.lit(MISSING_VERSION_MESSAGE), F.col("version"), F.lit(MISSING_VERSION_SUFFIX)).alias("message"),
    )


def normalise_mark(c: Column) -> Column:
    m = strip_whitespace(c)
    return F.when(m.isNull() | (m == ""), F.lit("0")).otherwise(m)


def state_rows(marks: DataFrame) -> DataFrame:
    """One state row per target (copies collapse)."""
    st = marks.where(F.col("kind") == "state").select(
        "target", strip_whitespace("version").alias("s_version"),
        strip_whitespace("previous_version").alias("s_previous"),
        normalise_mark(F.col("mark")).alias("s_mark"), F.col("stamped"), F.col("message"),
    )
    return st.groupBy("target").agg(F.min(F.struct("s_version", "s_previous", "s_mark", "stamped", "message")).alias("s")).select(
        "target", "s.*"
    )


def ledger_rows(marks: DataFrame) -> DataFrame:
    """One ledger row per (target, version)."""
    led = marks.where(F.col("kind") == "ledger").select(
        "target", strip_whitespace("version").alias("version"), normalise_mark(F.col("mark")).alias("l_mark")
    )
    return led.groupBy("target", "version").agg(F.max("l_mark").alias("l_mark"))


def resume_marks(current: DataFrame, marks: DataFrame) -> DataFrame:
    """Where each requesting target resumes: its state mark when the version is
    unchanged, else the ledger's mark for the version, else zero."""
    st = state_rows(marks)
    led = ledger_rows(marks).withColumnRenamed("target", "l_target").withColumnRenamed("version", "l_version")
    j = current.join(st, "target", "left").join(
        led, (F.col("target") == F.col("l_target")) & (F.col("version") == F.col("l_version")), "left"
    )
    previous = F.coalesce(F.col("s_version"), F.lit("0"))
    from_state = F.col("s_version").isNotNull() & (F.col("version") == previous)
    from_ledger = F.col("l_mark").isNotNull()
    return j.select(
        "target", "version", previous.alias("previous_version"),
        F.when(from_state, F.col("s_mark")).when(from_ledger, F.col("l_mark")).otherwise(F.lit("0")).alias("mark"),
        F.when(from_state, F.lit("state")).when(from_ledger, F.lit("ledger")).otherwise(F.lit("none")).alias("source"),
    )


# -- pending batches -------------------------------------------------------
def pending(selection: DataFrame, resume: DataFrame, ordering: str = "numeric") -> DataFrame:
    """Selected files still to load, numbered 1..n per target in apply order.

    ``numeric``: all-digit sequences whose value exceeds the mark, ordered by
    value then file name.  ``lexical``: sequences containing a digit that sort
    after the mark as case-insensitive text, ordered by file name.
    """
    marks = resume.select(F.col("target").alias("m_target"), F.col("mark"))
    j = selection.join(marks, F.col("target") == F.col("m_target"), "inner")
    if ordering == "numeric":
        mark_num = F.expr("try_cast(mark AS BIGINT)")
        kept = j.where(F.col("seq_num").isNotNull() & (F.col("seq_num") > mark_num))
        order = ["seq_num", "file_name"]
    elif ordering == "lexical":
        kept = j.where(F.col("sequence").rlike("[0-9]") & (F.lower("sequence") > F.lower("mark")))
        order = ["file_name"]
    else:
        raise ValueError(f"unknown ordering {ordering!r}")
    rows = kept.select("target", "version", "path", "sequence", "seq_num", "file_name")
    numbered = number_rows(rows, order, name="apply_order", partition_by=["target"])
    return numbered.select("target", "version", "path", "sequence", "apply_order", "seq_num")


def outcome_of(output: Column) -> Column:
    """'ERROR:' plus the text without apostrophes when it mentions 'msg' (any
    case); otherwise, NULL included, 'SUCCESS'."""
    failed = F.coalesce(F.lower(output).contains("msg"), F.lit(False))
    return F.when(failed, F.concat(F.lit("ERROR:"), remove_chars(output, "'"))).otherwise(F.lit("SUCCESS"))


def load_outcomes(pending_files: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Outcome of every pending file and the last outcome of its target."""
    out = arrivals.select(F.col("path").alias("o_path"), "attempt_output")
    j = pending_files.join(out, F.col("path") == F.col("o_path"), "left")
    classified = j.select(
        "target", "version", "path", "sequence", "apply_order",
        outcome_of(F.col("attempt_output")).alias("outcome"),
    ).withColumn("failed", F.col("outcome").startswith("ERROR:"))
    last = classified.groupBy(F.col("target").alias("t")).agg(F.max_by("outcome", "apply_order").alias("last_message"))
    return classified.join(last, F.col("target") == F.col("t"), "inner").drop("t")


def ledger_update(outcomes: DataFrame, resume: DataFrame, rule: str = "stop") -> DataFrame:
    """New state mark and message per target with a folder for its version.

    ``stop``: files are attempted up to and including the first failure; the
    mark is the last success before it (the resume mark when the first file
    fails).  ``continue``: every pending file is attempted and the mark is the
    last one, failed or not.  With nothing pending the mark stays and the
    message is 'SUCCESS'.
    """
    per = outcomes.groupBy(F.col("target").alias("o_target")).agg(
        F.min(F.when(F.col("failed"), F.col("apply_order"))).alias("first_fail"),
        F.max("apply_order").alias("n"),
    )
    if rule == "stop":
        attempted = F.coalesce(F.col("first_fail"), F.col("n"))
        mark_at = F.coalesce(F.col("first_fail") - 1, F.col("n"))
    elif rule == "continue":
        attempted = F.col("n")
        mark_at = F.col("n")
    else:
        raise ValueError(f"unknown rule {rule!r}")
    # apply_order is unique within a target, so each max picks one file
    picked = outcomes.join(per, F.col("target") == F.col("o_target"), "inner").groupBy("o_target").agg(
        F.max(F.when(F.col("apply_order") == mark_at, F.col("sequence"))).alias("new_mark"),
        F.max(F.when(F.col("apply_order") == attempted, F.col("outcome"))).alias("new_message"),
        F.first(attempted).alias("attempted"),
    )
    j = resume.join(picked, F.col("target") == F.col("o_target"), "left")
    return j.select(
        "target", "version", "previous_version",
        F.coalesce(F.col("new_mark"), F.col("mark")).alias("mark"),
        F.coalesce(F.col("new_message"), F.lit("SUCCESS")).alias("message"),
        F.coalesce(F.col("attempted"), F.lit(0)).cast("long").alias("attempted"),
    )


def with_folders(resume: DataFrame, missing: DataFrame) -> DataFrame:
    """Resume marks of targets whose requested version has a folder."""
    return resume.join(missing.select(F.col("target").alias("x")), F.col("target") == F.col("x"), "left_anti")


def new_state_and_ledger(update: DataFrame, marks: DataFrame, stamp: Column) -> tuple[DataFrame, DataFrame]:
    """State and ledger tables after a load, in the ``load_marks`` layout.

    The state row of every loaded target is replaced; the ledger row of its
    (target, version) is inserted or replaced.  Other rows are kept.
    """
    cols = ["target", "kind", "version", "previous_version", "mark", "stamped", "message"]
    states = update.select(
        "target", F.lit("state").alias("kind"), "version", "previous_version", "mark",
        format_stamp(stamp).alias("stamped"), "message",
    )
    ledgers = update.select(
        "target", F.lit("ledger").alias("kind"), "version", F.lit(None).cast("string").alias("previous_version"),
        "mark", F.lit(None).cast("string").alias("stamped"), F.lit(None).cast("string").alias("message"),
    )
    old = marks.select(*cols).distinct()
    keep_states = old.where(F.col("kind") == "state").join(
        update.select(F.col("target").alias("u")), F.col("target") == F.col("u"), "left_anti"
    )
    keep_ledger = old.where(F.col("kind") == "ledger").join(
        update.select(F.col("target").alias("u"), F.col("version").alias("uv")),
        (F.col("target") == F.col("u")) & (strip_whitespace("version") == F.col("uv")),
        "left_anti",
    )
    return keep_states.unionByName(states), keep_ledger.unionByName(ledgers)


def applied_files(outcomes: DataFrame) -> DataFrame:
    """Pending files that load: those before the target's first failure."""
    first_fail = outcomes.groupBy(F.col("target").alias("f_target")).agg(
        F.min(F.when(F.col("failed"), F.col("apply_order"))).alias("first_fail")
    )
    j = outcomes.join(first_fail, F.col("target") == F.col("f_target"), "inner")
    return j.where(F.col("first_fail").isNull() | (F.col("apply_order") < F.col("first_fail"))).drop(
        "f_target", "first_fail"
    )


def payload_rows(files: DataFrame, arrivals: DataFrame) -> DataFrame:
    """One row per payload element of each file (first arrival of its path)."""
    pay = arrivals.select(F.col("path").alias("p_path"), "payload")
    j = files.join(pay, F.col("path") == F.col("p_path"), "inner")
    return j.select(
        "target", "version", "path", "sequence", "apply_order", F.posexplode("payload").alias("pos", "row")
    ).select(
        "target", "version", "path", "sequence", "apply_order", "pos",
        F.col("row.first_name").alias("first_name"), F.col("row.last_name").alias("last_name"),
        F.col("row.email_id").alias("email_id"),
    )


def replay_history(requests: DataFrame, parsed: DataFrame, arrivals: DataFrame, batch_files: DataFrame) -> DataFrame:
    """Replay every request of every target in time order from an empty state.

    A request of version v resumes from the last mark reached in v (the state
    keeps it while v is unchanged, the ledger when v comes back) or from zero.
    Each (target, version) is therefore an independent chain
    ``m0 = '0', m(k+1) = step(m(k))``.  The chains are advanced together, one
    distributed round per step, until no mark changes; later requests of a
    chain then repeat the fixed point.  The number of rounds is the longest
    run of mark changes in one chain, not the number of requests; each round
    is checkpointed to cut the plan's lineage.
    """
    v = strip_whitespace("version")
    reqs = requests.select("target", "request_id", "requested_at", v.alias("version"))
    reqs = number_rows(reqs, ["requested_at", "request_id"], name="k", partition_by=["target", "version"], start=0)

    outcome = arrivals.select(F.col("path").alias("a_path"), outcome_of(F.col("attempt_output")).alias("outcome"))
    files = (
        parsed.where(F.col("seq_num").isNotNull())
        .join(outcome, F.col("path") == F.col("a_path"), "inner")
        .where(F.col("folder").startswith("version-"))
        .select("target", F.expr("substring(folder, 9)").alias("version"), "file_name",
                "sequence", "seq_num",
                F.col("outcome").startswith("ERROR:").alias("failed"))
    )
    has_folder = (
        batch_files.where(F.col("folder").startswith("version-"))
        .select("target", F.expr("substring(folder, 9)").alias("version"))
        .distinct().withColumn("folder_exists", F.lit(True))
    )
    chains = reqs.select("target", "version").distinct().join(has_folder, ["target", "version"], "left")

    def step(state: DataFrame) -> DataFrame:
        """state: target, version, folder_exists, mark -> adds mark_after, applied."""
        cand = state.where(F.col("folder_exists")).join(files, ["target", "version"], "inner").where(
            F.col("seq_num") > F.expr("try_cast(mark AS BIGINT)")
        )
        order = F.struct("seq_num", "file_name")
        first_fail = cand.groupBy("target", "version").agg(F.min(F.when(F.col("failed"), order)).alias("ff"))
        c2 = cand.join(first_fail, ["target", "version"], "inner")
        upto = F.col("ff").isNull() | (order <= F.col("ff"))
        ok = upto & ~F.col("failed")
        res = c2.groupBy("target", "version").agg(
            F.count(F.when(upto, 1)).alias("applied"),
            F.max_by(F.when(ok, F.col("sequence")), F.when(ok, order)).alias("last_ok"),
        )
        out = state.join(res, ["target", "version"], "left")
        return out.select(
            "target", "version", "folder_exists", "mark",
            F.coalesce(F.col("last_ok"), F.col("mark")).alias("mark_after"),
            F.coalesce(F.col("applied"), F.lit(0)).cast("long").alias("applied"),
        )

    # a mark only ever moves to a strictly higher sequence, so the rounds end
    state = chains.withColumn("mark", F.lit("0"))
    rounds = []
    k = 0
    while True:
        done = step(state).withColumn("k", F.lit(k)).checkpoint(eager=True)
        rounds.append(done)
        changed = done.where(F.col("mark_after") != F.col("mark")).limit(1).count()
        k += 1
        if changed == 0:
            break
        state = done.select("target", "version", "folder_exists", F.col("mark_after").alias("mark"))
    table = rounds[0]
    for r in rounds[1:]:
        table = table.unionByName(r)
    last_k = k - 1
    j = reqs.withColumn("kk", F.least(F.col("k"), F.lit(last_k))).join(
        table.withColumnRenamed("k", "kk"), ["target", "version", "kk"], "inner"
    )
    return j.select(
        "target", "request_id", "version", F.col("mark").alias("mark_before"), "mark_after", "applied"
    )
