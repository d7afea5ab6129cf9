"""Impact of model changes against a plain search, and sequences that continue."""

from collections import defaultdict

from govtables import jobs
from govtables.sources.tables import read_table


def test_change_impact_equals_plain_search(spark, sf0001):
    def rows(name, *columns):
        return [tuple(r) for r in read_table(spark, sf0001, name).select(*columns).collect()]

    below = defaultdict(set)
    covers = {(m, d) for m, d in rows("reviews", "model_id", "dsr_id") if m is not None}
    for parent, child, dsr in rows("review_children", "ims_model_number_parent", "ims_model_number_child", "dsr_id"):
        if child is not None:
            covers.add((child, dsr))
            if parent is not None:
                below[parent].add(child)
    records = rows("ref_records", "record_type", "record_id", "parent_id", "name")
    systems = defaultdict(list)
    for kind, key, _, name in records:
        if kind == "SYSTEM":
            systems[key].append(name)
    parents = defaultdict(set)
    for kind, key, parent, _ in records:
        if kind == "IMPL_SYSTEM" and parent in systems:
            parents[key].add(parent)
    deployed = defaultdict(set)
    for dsr, impl in rows("review_platforms", "dsr_id", "fact_sys_id"):
        deployed[dsr] |= parents.get(impl, set())
    runs = defaultdict(set)
    for model, dsr in covers:
        runs[model] |= deployed.get(dsr, set())
    want = set()
    for model in set(runs) | set(below):
        depth, level = {model: 0}, [model]
        while level:
            level = [c for m in level for c in below.get(m, ()) if depth.setdefault(c, depth[m] + 1) == depth[m] + 1 and c != m]
            level = list(dict.fromkeys(level))
        touched = defaultdict(list)
        for other, d in depth.items():
            for system in runs.get(other, ()):
                touched[system].append(d)
        for system, depths in touched.items():
            name = min((n for n in systems[system] if n is not None), default=None)
            want.add((model, system, name, len(depths), min(depths)))
    got = [tuple(r) for r in jobs.model_change_impact(spark, sf0001).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_sequence_continues_in_the_same_store(spark, sf0001, scratch):
    first = {int(r.new_id) for r in jobs.sequence_keys(spark, sf0001, store_root=scratch).collect()}
    again = {int(r.new_id) for r in jobs.sequence_keys(spark, sf0001, store_root=scratch).collect()}
    assert first == set(range(1, len(first) + 1))
    assert again == {k + len(first) for k in first}
