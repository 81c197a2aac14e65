"""Key changes against the same list applied one at a time to plain rows."""

import random
from collections import Counter

import pytest

from circulo.operators.key_changes import KEYED_TABLES, REFERENCES, changed_tables, decide_changes
from circulo.plans import jobs
from circulo.sources.schemas import LEDGER_TABLES
from circulo.sources.storage import Scratch
from circulo.sources.tables import read_tables


def columns(table):
    return [LEDGER_TABLES[table].fieldNames()[0], *[c for child, c, _, _ in REFERENCES if child == table]]


def one_at_a_time(tables, changes):
    """``tables`` holds lists [key, reference, ...] per table, in the order of :func:`columns`; changed in place."""
    place = {(child, c): columns(child).index(c) for child, c, _, _ in REFERENCES}
    keys = {name: {r[0] for r in rows} for name, rows in tables.items()}
    lost = {name: set() for name in tables}
    for child, c, parent, _ in REFERENCES:
        lost[parent] |= {r[place[child, c]] for r in tables[child]} - keys[parent]
    outcomes = {}
    for change in sorted(changes, key=lambda c: (c[0], c[1], c[2], c[3], c[4] or "")):
        _, table, action, old, new = change
        links = [(child, place[child, c], restrict) for child, c, parent, restrict in REFERENCES if parent == table]
        rows = tables.get(table, [])
        if action not in ("RENAME", "DELETE") or (action == "RENAME" and new is None):
            outcome = "INVALID_CHANGE"
        elif not any(r[0] == old for r in rows):
            outcome = "UNKNOWN_KEY"
        elif action == "DELETE":
            if any(restrict and any(r[at] == old for r in tables[child]) for child, at, restrict in links):
                outcome = "BLOCKED"
            else:
                outcome = "DELETED"
                tables[table] = [r for r in rows if r[0] != old]
                for child, at, _ in links:
                    tables[child] = [r for r in tables[child] if r[at] != old]
        elif any(r[0] == new for r in rows) or new in lost[table]:
            outcome = "KEY_TAKEN"
        else:
            outcome = "RENAMED"
            for r in rows:
                r[0] = new if r[0] == old else r[0]
            for child, at, _ in links:
                for r in tables[child]:
                    r[at] = new if r[at] == old else r[at]
        outcomes[change] = outcome
    return outcomes


def plain(t):
    return {name: [list(r) for r in t.get(name).select(*columns(name)).collect()] for name in KEYED_TABLES}


def compare(t, changes, spark):
    decided = decide_changes(t, changes, Scratch(spark, "test-key-changes"))
    after = {name: Counter(tuple(r) for r in df.select(*columns(name)).collect()) for name, df in changed_tables(t, decided).items()}
    tables = plain(t)
    want = one_at_a_time(tables, {tuple(r) for r in changes.collect()})
    got = {(r.seq, r.table_name, r.action, r.old_key, r.new_key): r.outcome for r in decided.collect()}
    assert got == want
    assert after == {name: Counter(map(tuple, rows)) for name, rows in tables.items()}
    return Counter(want.values())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_listed_changes(spark, folder, request):
    t = read_tables(spark, request.getfixturevalue(folder))
    outcomes = compare(t, t.key_changes, spark)
    assert outcomes["RENAMED"] and outcomes["DELETED"]


def test_many_changes_of_few_keys(spark, sf0001):
    """Made-up changes that free, swap and reuse the keys of a few related rows, orphans included."""
    t = read_tables(spark, sf0001)
    rng = random.Random(5)
    pools = {}
    for child, column, parent, _ in REFERENCES:
        rows = t.get(child).orderBy(columns(child)[0]).limit(4).select(columns(child)[0], column).collect()
        pools.setdefault(child, set()).update(r[0] for r in rows)
        pools.setdefault(parent, set()).update(r[1] for r in rows if r[1])
    changes = []
    for seq in range(400):
        table = rng.choice(sorted(pools))
        names = [*sorted(pools[table]), "new-1", "new-2"]
        action = rng.choice(["RENAME", "RENAME", "DELETE", "MOVE"] if seq % 50 == 0 else ["RENAME", "DELETE"])
        changes.append((seq, table, action, rng.choice(names), rng.choice([*names, None]) if action == "RENAME" else None))
    outcomes = compare(t, spark.createDataFrame(changes, "seq long, table_name string, action string, old_key string, new_key string"), spark)
    assert set(outcomes) == {"RENAMED", "DELETED", "BLOCKED", "UNKNOWN_KEY", "KEY_TAKEN", "INVALID_CHANGE"}


def test_job_writes_every_table(spark, sf0001, tmp_path):
    t = read_tables(spark, sf0001)
    report = jobs.cascade_changes(t, str(tmp_path / "out"))
    assert report.count() == t.key_changes.distinct().count()
    for name in KEYED_TABLES:
        assert spark.read.parquet(str(tmp_path / "out" / "tables" / name)).columns == t.get(name).columns
