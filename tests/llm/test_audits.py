"""Filter audits, source comparison and window packing against plain versions; all texts are made up for the tests."""

import os
import random
import re
import zlib
from array import array
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from govtables.llm import filter_audit, source_divergence, window_packing
from govtables.llm.tables import find_package

#: ``part``, ``value`` and ``rank`` clash with columns of the results.
COLUMNS = "doc_id bigint, text string, lang string, source string, part string, value string, rank string"


@pytest.fixture(scope="module", autouse=True)
def workers(spark):
    find_package(spark)


def made_up_texts(count: int, seed: int = 1) -> list:
    """Texts of all sorts: null, empty, repeated, in capitals, with symbols, very long."""
    r = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["Ärger", "été", "漢字", "NASA", "It's", "a&b", "100%", "don't"]
    texts = [None, "", " \t\n", "A" * 300, "<|endoftext|>", "word " * 30_000]
    while len(texts) < count:
        texts.append(r.choice(texts) if r.random() < 0.2 else " ".join(r.choices(words, k=r.choice([1, 5, 99, 100, 140]))))
    r.shuffle(texts)
    return texts


def corpus(spark, texts, seed: int = 2):
    r = random.Random(seed)
    rows = [(i * 7, t, r.choice(["en", "de", None]), r.choice(["a", "b", "c", None]), "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(5), rows


def test_galloping_merges():
    r = random.Random(3)
    for _ in range(200):
        lists = [sorted(r.sample(range(60), r.choice([0, 1, 5, 40]))) for _ in range(r.randint(1, 5))]
        plain = Counter(sum(1 << i for i, ids in enumerate(lists) if x in ids) for x in {x for ids in lists for x in ids})
        assert filter_audit.combination_sizes(lists) == plain
        assert filter_audit.difference(lists[0], lists[-1]) == sorted(set(lists[0]) - set(lists[-1]))


def test_filter_audit_equals_applying_every_order(spark):
    docs, rows = corpus(spark, made_up_texts(300))
    r = random.Random(4)
    labels = {row[0]: (r.choice([0, 1, None]), r.choice([0, 1, None])) for row in rows if r.random() < 0.5}
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()] + [(None, 1, 1)], "doc_id bigint, quality int, toxic int")
    fails, first = {}, {}
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[doc_id] = {
            name
            for name, failed in {
                "A": len(words) < 100,
                "B": 100 * len(set(words)) < 80 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                "D": re.search(r"[#$%&*|]", text),
                "E": first.setdefault(text, doc_id) != doc_id,
            }.items()
            if failed
        }
    parts = defaultdict(list)
    for doc_id, _, lang, *_ in rows:
        parts[lang or ""].append(doc_id)
    expected, shapley = {}, Counter()
    for part, ids in parts.items():
        for order in permutations("ABCDE"):
            gone = set()
            for step, name in enumerate(order, 1):
                removed = {i for i in ids if name in fails[i]} - gone
                expected[part, "".join(order), step] = (
                    len(ids) - len(gone) - len(removed),
                    len(removed),
                    sum(name in fails[i] for i in gone),
                    sum(fails[i] == {name} for i in ids),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in removed),
                    sum(labels.get(i, (0, 0))[1] == 1 for i in removed),
                )
                gone |= removed
                shapley[part, name] += len(removed)
    found = filter_audit.audit_filters(docs, marks).collect()
    assert {tuple(x[:3]): tuple(x[3:9]) for x in found} == expected and len(found) == len(expected)
    assert all(x.shapley == shapley[x.part, x.filter_order[x.step - 1]] for x in found)


def test_filter_audit_without_documents_and_with_repeated_ids(spark):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert filter_audit.audit_filters(spark.createDataFrame([], COLUMNS), labels).count() == 0
    rows = [(1, "same", "en"), (1, "same", "en"), (None, "same", "en"), (2, "same", "en"), (9000, "same", "en")]
    docs = spark.createDataFrame([(*r, "", "", "", "") for r in rows], COLUMNS)
    (last,) = filter_audit.audit_filters(docs, labels).where("filter_order = 'EDCBA' and step = 1").collect()
    assert (last.kept, last.removed) == (1, 3)  # the row without an id comes first


def plain_comparison(rows, least: int, listed: int) -> set:
    counts, holding = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in terms]
        counts[lang or "", source or ""].update(terms)
        holding[lang or ""].update(set(terms))
    result = set()
    for lang, held in holding.items():
        kept = [t for t, n in held.items() if n >= least]
        sources = {s: c for (own, s), c in counts.items() if own == lang}
        sources[None] = sum(sources.values(), Counter())
        shares = {}
        for source, own in sources.items():
            total = sum(own[t] for t in kept)
            shares[source] = {t: 1 + 10**9 * (own[t] + 5) // (total + 5 * len(kept)) for t in kept}
        for source in sources.keys() - {None}:
            p, q = shares[source], shares[None]
            far = {o: sum(abs(p[t] - shares[o][t]) for t in kept) for o in sources if o not in (source, None)}
            more = {t: p[t] - q[t] for t in kept if sources[source][t] and p[t] > q[t]}
            for part, values, most in (("pair", far, None), ("term", more, listed)):
                ranked = sorted(values, key=lambda item: (-values[item], item.encode()))[:most]
                result |= {(lang, source, part, item, values[item], rank) for rank, item in enumerate(ranked, 1)}
    return result


@pytest.mark.parametrize("least", [5, 10_000])
def test_source_comparison_equals_plain_sums(spark, least):
    docs, rows = corpus(spark, made_up_texts(300))
    found = source_divergence.compare_sources(docs, least, 7).collect()
    expected = plain_comparison(rows, least, 7)
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert source_divergence.compare_sources(docs.limit(0), least).count() == 0


def test_vocabulary_in_blocks_gives_the_same_distances(spark, monkeypatch):
    docs, rows = corpus(spark, made_up_texts(300))
    monkeypatch.setattr(source_divergence, "_CELLS", 30)
    found = source_divergence.compare_sources(docs, 5, 7).collect()
    assert {tuple(r) for r in found} == plain_comparison(rows, 5, 7)


def test_shares_of_very_common_terms_are_exact(spark):
    huge = 3 * 10**17
    (found,) = spark.range(1).select(source_divergence._share(F.lit(huge), F.lit(7 * huge), F.lit(9))).first()
    assert found == source_divergence.share(huge, 7 * huge, 9) == 1 + 10**9 * (huge + 5) // (7 * huge + 45)


def test_runs_intersect():
    r = np.random.default_rng(5)
    table, lengths = r.integers(0, 3, (50, 4)), r.integers(1, 9, 50)
    runs = source_divergence.clustered_runs(table, lengths, [90, 80, 70, 60], 250)
    shares = [[source_divergence.share(int(c), n, 250) for c in column] for column, n in zip(table.T, [90, 80, 70, 60])]
    for i in range(4):
        for j in range(4):
            assert runs[i].distance(runs[j]) == sum(abs(a - b) * n for a, b, n in zip(shares[i], shares[j], lengths.tolist()))


def check_windows(found, texts: dict, tokens: int) -> list[int]:
    """Every id lies in one piece and every place in one window; returns the windows' lengths."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_window = defaultdict(list), defaultdict(list)
    for row in found:
        by_doc[row.doc_id].append(row)
        by_window[row.sequence_id].append(row)
    assert by_doc.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids, at = tokenizer.encode(text or "", add_special_tokens=False).ids + [0], 0
        for row in sorted(by_doc[doc_id], key=lambda r: r.start):
            own = array("I", ids[at : at + row.length]).tobytes()
            assert (row.start, row.ids_crc32, row.doc_tokens, row.ids) == (at, zlib.crc32(own), len(ids), own)
            at += row.length
        assert at == len(ids)
    lengths = []
    for rows in by_window.values():
        lengths.append(0)
        for row in sorted(rows, key=lambda r: r.offset):
            assert row.offset == lengths[-1]
            lengths[-1] += row.length
    return sorted(lengths)


@pytest.mark.parametrize("together", [4096, 2])
def test_windows_hold_every_id_without_padding(spark, monkeypatch, together):
    monkeypatch.setattr(window_packing, "_MERGED_TOGETHER", together)
    docs, rows = corpus(spark, made_up_texts(200))
    found = window_packing.pack_windows(docs, tokens=128, open_windows=4, keep_ids=True).collect()
    short = [n for n in check_windows(found, {r[0]: r[1] for r in rows}, 128) if n != 128]
    assert len(set(short)) == len(short) and all(n & (n - 1) == 0 for n in short)


def test_windows_of_no_documents_and_repeated_rows(spark):
    assert window_packing.pack_windows(spark.createDataFrame([], COLUMNS)).count() == 0
    docs = spark.createDataFrame([(1, "twice"), (1, "twice"), (None, None)], "doc_id bigint, text string")
    found = window_packing.pack_windows(docs).collect()
    twice = [r for r in found if r.doc_id == 1]
    assert sum(r.length for r in twice) == 2 * twice[0].doc_tokens
    assert sum(r.length for r in found if r.doc_id is None) == 1
