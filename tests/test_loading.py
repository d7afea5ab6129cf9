"""Incremental loading rules on small made-up batches."""

import datetime as dt

import pytest

from govtables.operators import loading as L
from govtables.plans import loading as ld
from govtables.sources.snapshots import SnapshotStore
from tests.helpers import data_dir, frame

T0 = dt.datetime(2024, 1, 1)


def batches(spark, target, version, seqs, fail=(), rows_each=1):
    # made-up people with example.com addresses
    out = []
    for i, seq in enumerate(seqs):
        name = f"{seq}-users.parquet"
        out.append(dict(
            path=f"batches/{target}/version-{version}/{name}", target=target, folder=f"version-{version}",
            file_name=name, modified_at=T0 + dt.timedelta(minutes=i),
            attempt_output="Msg 547, Level 16: it's broken" if seq in fail else "(1 row affected)",
            payload=[(f"F{seq}", f"L{j}", f"u{seq}@example.com") for j in range(rows_each)],
        ))
    return out


def requests(spark, rows):
    return frame(spark, "load_requests", [
        dict(request_id=i + 1, target=t, requested_at=T0 + dt.timedelta(days=i), version=v) for i, (t, v) in enumerate(rows)
    ])


def marks(spark, rows):
    return frame(spark, "load_marks", rows)


def test_numeric_and_lexical_pending(spark):
    files = frame(spark, "batch_files", batches(spark, "t1", "2.6.9", [str(i) for i in range(1, 11)]))
    plan = ld.plan_load(files, requests(spark, [("t1", "2.6.9")]),
                        marks(spark, [dict(target="t1", kind="state", version="2.6.9", mark="6 ")]))
    numeric = [r["sequence"] for r in plan.pending("numeric").orderBy("apply_order").collect()]
    lexical = [r["sequence"] for r in plan.pending("lexical").orderBy("apply_order").collect()]
    assert numeric == ["7", "8", "9", "10"]
    assert lexical == ["7", "8", "9"]


def test_stop_and_continue_rules(spark):
    files = frame(spark, "batch_files", batches(spark, "t1", "2.6.5", ["1", "2", "3"], fail={"2"}))
    plan = ld.plan_load(files, requests(spark, [("t1", "2.6.5")]), marks(spark, []))
    stop = plan.ledger("stop").collect()[0]
    cont = plan.ledger("continue").collect()[0]
    assert (stop["mark"], stop["attempted"]) == ("1", 2)
    assert stop["message"] == "ERROR:Msg 547, Level 16: its broken"
    assert (cont["mark"], cont["message"], cont["attempted"]) == ("3", "SUCCESS", 3)


def test_first_file_failing_keeps_the_resume_mark(spark):
    files = frame(spark, "batch_files", batches(spark, "t1", "2.6.5", ["5", "6"], fail={"5"}))
    plan = ld.plan_load(files, requests(spark, [("t1", "2.6.5")]),
                        marks(spark, [dict(target="t1", kind="ledger", version="2.6.5", mark="4")]))
    row = plan.ledger("stop").collect()[0]
    assert (row["mark"], row["attempted"]) == ("4", 1)


def test_missing_version_loads_nothing(spark):
    files = frame(spark, "batch_files", batches(spark, "t1", "2.6.5", ["1"]))
    plan = ld.plan_load(files, requests(spark, [("t1", " 2.6.11\r\n")]), marks(spark, []))
    missing = plan.missing.collect()
    assert [(r["version"], r["message"]) for r in missing] == [
        ("2.6.11", "ERROR: No such folder exist which contains version 2.6.11 , please check again..")
    ]
    assert plan.ledger("stop").count() == 0


def test_load_rerun_adds_nothing(spark, scratch):
    rows = batches(spark, "t1", "2.6.5", ["01", "02", "03", "09", "13"], rows_each=2)
    rows += batches(spark, "t2", "2.6.9", ["1", "2"], rows_each=1)
    files = frame(spark, "batch_files", rows)
    reqs = requests(spark, [("t1", "2.6.5"), ("t2", "2.6.9")])
    store = SnapshotStore(spark, scratch)
    first = ld.run_load(store, files, reqs, marks(spark, []))
    got = sorted((r["target"], r["user_id"], r["first_name"]) for r in first["rows"].collect())
    assert got == [("t1", 1, "F01"), ("t1", 2, "F01"), ("t1", 3, "F02"), ("t1", 4, "F02"), ("t1", 5, "F03"),
                   ("t1", 6, "F03"), ("t1", 7, "F09"), ("t1", 8, "F09"), ("t1", 9, "F13"), ("t1", 10, "F13"),
                   ("t2", 1, "F1"), ("t2", 2, "F2")]
    second = ld.run_load(store, files, reqs, marks(spark, []))
    assert second["rows"].count() == 0
    assert second["users"].count() == 12
    state = store.read(ld.MARKS_TABLE).where("kind = 'state'").orderBy("target").collect()
    assert [(r["target"], r["version"], r["mark"]) for r in state] == [("t1", "2.6.5", "13"), ("t2", "2.6.9", "2")]


def test_late_file_at_or_below_mark_is_skipped(spark, scratch):
    store = SnapshotStore(spark, scratch)
    reqs = requests(spark, [("t1", "2.6.5")])
    files = frame(spark, "batch_files", batches(spark, "t1", "2.6.5", ["01", "13"]))
    ld.run_load(store, files, reqs, marks(spark, []))
    late = frame(spark, "batch_files", batches(spark, "t1", "2.6.5", ["01", "13", "07"]))
    assert ld.run_load(store, late, reqs, marks(spark, []))["rows"].count() == 0


def test_interrupted_load_restarts_to_the_same_result(spark, scratch, monkeypatch):
    rows = batches(spark, "t1", "2.6.5", ["1", "2", "3"], rows_each=2)
    files = frame(spark, "batch_files", rows)
    reqs = requests(spark, [("t1", "2.6.5")])
    store = SnapshotStore(spark, scratch)
    original = SnapshotStore.write

    def crash_on_bookkeeping(self, name, df, partition_by=None):
        if name == ld.MARKS_TABLE and self.exists(name):
            raise RuntimeError("executor lost before the ledger was written")
        return original(self, name, df, partition_by)

    monkeypatch.setattr(SnapshotStore, "write", crash_on_bookkeeping)
    with pytest.raises(RuntimeError):
        ld.run_load(store, files, reqs, marks(spark, []))
    monkeypatch.setattr(SnapshotStore, "write", original)
    done = ld.run_load(store, files, reqs, marks(spark, []))
    users = sorted((r["user_id"], r["first_name"]) for r in done["users"].collect())
    assert users == [(1, "F1"), (2, "F1"), (3, "F2"), (4, "F2"), (5, "F3"), (6, "F3")]


def _brute_force_replay(batch_rows, request_rows):
    first = {}
    for r in sorted(batch_rows, key=lambda r: (r["modified_at"], r["target"], r["folder"], r["file_name"],
                                                 (r["attempt_output"] is not None, r["attempt_output"] or ""))):
        first.setdefault(r["path"], r)
    out = []
    for target in sorted({r["target"] for r in request_rows}):
        version, mark, ledger = "0", "0", {}
        mine = sorted((r for r in request_rows if r["target"] == target), key=lambda r: (r["requested_at"], r["request_id"]))
        for req in mine:
            v = "".join(req["version"].split())
            before = mark if v == version else ledger.get(v, "0")
            version = v
            if not any(r["target"] == target and r["folder"] == "version-" + v for r in batch_rows):
                out.append((target, req["request_id"], v, before, before, 0))
                mark = before
                continue
            files = []
            for r in first.values():
                seq = r["file_name"].split("-", 1)[0]
                if r["target"] == target and r["folder"] == "version-" + v and seq.isascii() and seq.isdigit():
                    if int(seq) > int(before):
                        files.append((int(seq), r["file_name"], seq, "msg" in (r["attempt_output"] or "").lower()))
            after, applied = before, 0
            for _, _, seq, failed in sorted(files):
                applied += 1
                if failed:
                    break
                after = seq
            ledger[v] = after
            mark = after
            out.append((target, req["request_id"], v, before, after, applied))
    return sorted(out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replay_equals_brute_force(spark, scale):
    from govtables.sources.tables import read_table

    root = data_dir(scale)
    files, reqs = read_table(spark, root, "batch_files"), read_table(spark, root, "load_requests")
    arrivals = L.first_arrivals(files)
    got = sorted(tuple(r) for r in L.replay_history(reqs, L.parse_manifest(arrivals), arrivals, files).collect())
    want = _brute_force_replay([r.asDict() for r in files.drop("payload").collect()],
                               [r.asDict() for r in reqs.collect()])
    assert got == want


def test_naming_rules(spark):
    names = [
        ("version-2.6.x", "1-a.parquet"), ("v2.6.9", "1-a.parquet"), ("version-1.2.3x", "07-a.parquet"),
        ("version-1.2.3x", "readme"), ("version-1.2.3x", "notes-1.parquet"), ("version-0", "readme"),
    ]
    rows = [dict(path=f"batches/t/{f}/{n}", target="t", folder=f, file_name=n, modified_at=T0, payload=[])
            for f, n in names]
    parsed = L.parse_manifest(L.first_arrivals(frame(spark, "batch_files", rows)))
    flags = {(r["folder"], r["file_name"]): (r["version"], r["folder_ok"], r["file_ok"], r["seq_num"], r["bootstrap"])
             for r in parsed.collect()}
    assert flags[("version-2.6.x", "1-a.parquet")] == ("2.6.x", False, True, 1, False)
    assert flags[("v2.6.9", "1-a.parquet")] == (None, False, True, 1, False)
    assert flags[("version-1.2.3x", "07-a.parquet")] == ("1.2.3x", True, True, 7, False)
    assert flags[("version-1.2.3x", "readme")][2:4] == (False, None)
    assert flags[("version-0", "readme")][4] is True
    issues = sorted((r["folder"], r["file_name"], r["issue"]) for r in L.naming_issues(parsed).collect())
    assert issues == [
        ("v2.6.9", None, "folder"), ("version-1.2.3x", "notes-1.parquet", "file"),
        ("version-1.2.3x", "readme", "file"), ("version-2.6.x", None, "folder"),
    ]


def test_empty_or_padded_marks_read_as_numbers(spark):
    reqs = requests(spark, [("t1", "2.6.9"), ("t2", "2.6.9 "), ("t3", "2.6.5")])
    marks_df = marks(spark, [
        dict(target="t1", kind="state", version="2.6.9", mark=""),
        dict(target="t2", kind="state", version="2.6.5", mark="4"),
        dict(target="t2", kind="ledger", version="2.6.9", mark="12 \n"),
    ])
    got = {r["target"]: (r["previous_version"], r["mark"], r["source"])
           for r in L.resume_marks(L.current_requests(reqs), marks_df).collect()}
    assert got == {"t1": ("2.6.9", "0", "state"), "t2": ("2.6.5", "12", "ledger"), "t3": ("0", "0", "none")}
