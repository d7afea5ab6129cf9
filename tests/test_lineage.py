"""Model lineage against a brute-force breadth-first search."""

from collections import deque

import pytest

from govtables.operators import graph
from govtables.sources.tables import read_table
from tests.helpers import data_dir, frame


def _bfs(edges):
    succ = {}
    for p, c in edges:
        succ.setdefault(p, set()).add(c)
    out = {}
    for start in succ:
        seen, q = {}, deque([(start, 0)])
        while q:
            node, d = q.popleft()
            for nxt in succ.get(node, ()):
                if nxt not in seen:
                    seen[nxt] = d + 1
                    q.append((nxt, d + 1))
        for n, d in seen.items():
            out[(start, n)] = d
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_closure_cycles_and_roots(spark, scale):
    edges_df = graph.model_edges(read_table(spark, data_dir(scale), "review_children"))
    edges = [tuple(r) for r in edges_df.collect()]
    want = _bfs(edges)
    closure = graph.transitive_closure(edges_df).checkpoint(eager=True)
    got = {(r["ancestor"], r["descendant"]): r["depth"] for r in closure.collect()}
    assert got == want
    assert {r["model_id"]: r["cycle_length"] for r in graph.cycles(closure).collect()} == {
        a: d for (a, b), d in want.items() if a == b
    }
    on_cycles = graph.transitive_closure(graph.cyclic_part(edges_df))
    assert sorted(graph.cycles(on_cycles).collect()) == sorted(graph.cycles(closure).collect())
    parents, children = {p for p, _ in edges}, {c for _, c in edges}
    roots = parents - children
    want_roots = {(m, r): d for (r, m), d in want.items() if r in roots} | {(r, r): 0 for r in roots}
    assert {(r["model_id"], r["root"]): r["depth"] for r in graph.roots(edges_df).collect()} == want_roots


def test_self_link_and_unreachable_cycle(spark):
    rows = [dict(dsr_ims_association_id=i, dsr_id=1, ims_model_number_parent=p, ims_model_number_child=c, is_active="1")
            for i, (p, c) in enumerate([(1, 2), (2, 3), (5, 5), (7, 8), (8, 7), (3, None)])]
    edges = graph.model_edges(frame(spark, "review_children", rows))
    closure = graph.transitive_closure(edges)
    assert sorted(tuple(r) for r in graph.cycles(closure).collect()) == [(5, 1), (7, 2), (8, 2)]
    assert sorted(tuple(r) for r in graph.roots(edges).collect()) == [(1, 1, 0), (2, 1, 1), (3, 1, 2)]
