"""Whole operators against plain versions of themselves; all texts, chat turns and pages are made up for the tests."""

import random
import re
from collections import defaultdict

import corpus_pipeline
from govtables.llm import chat, warc


def _shingles(text, size=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def test_rendered_conversations_equal_a_plain_search(spark):
    rng, logs = random.Random(2), {}
    for i in range(150):
        turns = list(logs[rng.randrange(i)]) if i and rng.random() < 0.6 else []
        turns = turns[: rng.randint(0, len(turns))] + [(rng.choice(["user", None]), rng.choice(["a", "b", "", None])) for _ in range(rng.randint(0, 3))]
        logs[i] = turns or [("user", "a")]
    logs[150] = [("user", str(n)) for n in range(3000)]
    kept = {
        c: own for c, own in logs.items()
        if not any(o[: len(own)] == own and (len(o) > len(own) or other < c) for other, o in logs.items() if other != c)
    }
    rows = [(c, n, *turn, "extra") for c, turns in logs.items() for n, turn in enumerate(turns)]
    table = spark.createDataFrame(rows + rows[:50], "conv_id bigint, turn bigint, role string, text string, position string")
    found = defaultdict(str)
    for r in chat.render_conversations(table, part_chars=500).orderBy("conv_id", "part").collect():
        found[r.conv_id] += r.text
    assert found == {c: "".join(f"<|{role or ''}|>\n{text or ''}\n" for role, text in own) for c, own in kept.items()}


def test_archived_pages_refer_to_the_first_equal_one(spark, scratch):
    rng = random.Random(3)
    bodies = [None, "", "short", "x" * 99, "x" * 100, "é" * 50, "é" * 49 + "x", "long " * 50_000]
    pages = [(i, rng.choice([None, "", f"http://h{i % 7}/{i}"]), rng.choice(bodies)) for i in rng.sample(range(10**6), 300)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string").selectExpr("*", "1 AS payload", "2 AS key")
    warc.write_archives(table, f"{scratch}/a", file_bytes=3000)
    first = {}
    for i, _, html in sorted(pages, key=lambda p: p[0]):
        first.setdefault(html, i)
    want = {i: first[h] if len((h or "").encode()) >= 100 and first[h] != i else None for i, _, h in pages}
    rows = warc.read_archives(spark, f"{scratch}/a").collect()
    assert len(rows) == len(pages) and {r.page_id: r.refers_to for r in rows} == want


def test_archives_are_the_same_from_any_partitions(spark, scratch, monkeypatch):
    rng = random.Random(4)
    pages = [(i, f"http://h{i % 9}/{i}", rng.randbytes(rng.randrange(900)).hex()) for i in range(300)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    for ranges in (10_000, 4):
        monkeypatch.setattr(warc, "MOST_RANGES", ranges)
        manifests = []
        for parts in (2, 7):
            folder = f"{scratch}/{ranges}-{parts}"
            warc.write_archives(table.repartition(parts), folder, file_bytes=10_000)
            manifests.append(sorted(tuple(r) for r in spark.read.parquet(f"{folder}/manifest").collect()))
            assert {r.page_id: bytes(r.payload).decode() for r in warc.read_archives(spark, folder).collect()} == {i: h for i, _, h in pages}
        assert manifests[0] == manifests[1] and max(size for _, _, size, _ in manifests[0]) < 13_000
        assert len({name.split("-")[1] for name, *_ in manifests[0]}) <= min(ranges, len(manifests[0]))
        assert len(manifests[0]) > 10
