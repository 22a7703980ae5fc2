"""Shared gate sequences against a plain search, and archiving of shots. All rows are made up for the test."""

import datetime as dt
import random
from collections import Counter, defaultdict

from ketframe.plans.gate_sequences import common_sequences
from ketframe.sources.archive import ShotArchive


def plain_sequences(rows, min_share):
    wires, programs, uses = defaultdict(list), defaultdict(set), Counter()
    for p, step, op, args in sorted(rows):
        for i, q in enumerate(args):
            wires[p, q].append(f"{op}.{i}")
    for (p, _), w in wires.items():
        for a in range(len(w)):
            for b in range(a + 2, len(w) + 1):
                programs[tuple(w[a:b])].add(p)
                uses[tuple(w[a:b])] += 1
    total = len({r[0] for r in rows})
    common = {s: len(p) for s, p in programs.items() if len(p) >= 2 and len(p) / total >= min_share}
    closed = {s for s, n in common.items() if not any(m == n and len(t) == len(s) + 1 and s in (t[1:], t[:-1]) for t, m in common.items())}
    return {(" ".join(s), len(s), common[s], uses[s]) for s in closed}


def test_sequences_equal_a_plain_search(spark):
    r, rows = random.Random(3), []
    block = [("H", [0]), ("CX", [0, 1]), ("T", [1]), ("CX", [0, 1]), ("H", [0])]
    for p in range(40):
        ops = [(r.choice(["H", "X", "T"]), [r.randrange(3)]) if r.random() < 0.6 else ("CX", r.sample(range(3), 2)) for _ in range(r.randint(1, 12))]
        rows += [(p, 2 * i, *x) for i, x in enumerate(ops + block * (p % 3 == 0))]
    df = spark.createDataFrame(rows, "program_id long, step int, opcode string, args array<int>")
    for share in (0.05, 0.3):
        assert {(x["sequence"], x["length"], x["programs"], x["uses"]) for x in common_sequences(df, share).collect()} == plain_sequences(rows, share)
    assert common_sequences(df.limit(0)).count() == 0


def test_archiving_neither_loses_nor_doubles_shots(spark, scratch):
    day = lambda n: dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)
    make = lambda rows: spark.createDataFrame([(r, s, o, day(d)) for r, s, o, d in rows], "run_id long, shot long, outcome long, measured_at timestamp")
    t = ShotArchive(spark, f"{scratch}/archive")
    t.archive(make([(1, 0, 3, 0), (1, 0, 3, 0), (1, 1, 3, 0), (1, 2, None, 0), (1, 3, 3, 10), (1, 3, 3, 10), (2, 0, 1, 100)]))
    both = lambda: (sorted(map(str, t.counts().collect())), sorted(map(str, t.recent().collect())))
    assert {(r["run_id"], r["outcome"]): r["shots"] for r in t.counts().collect()} == {(1, 3): 2, (1, None): 1}
    assert t.recent().count() == 3  # the day at the limit stays, with its copy
    before, version = both(), t.table.current_version()
    t.archive()
    assert both() == before and t.table.current_version() == version
    make([(9, 9, 9, 9)]).write.parquet(f"{scratch}/archive/version-2-stopped")  # made up: a run that stopped before its commit
    t.archive(make([(1, 4, 3, 0), (2, 1, 1, 101)]))
    assert {(r["run_id"], str(r["day"]), r["outcome"]): r["shots"] for r in t.counts().collect()} == {
        (1, "2026-01-01", 3): 3, (1, "2026-01-01", None): 1, (1, "2026-01-11", 3): 1}
    assert sorted((r["run_id"], r["shot"]) for r in t.recent().collect()) == [(2, 0), (2, 1)]
