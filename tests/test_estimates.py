"""Estimates over built rows: queue waits, changes of level, gate errors, repeated runs and what backends would report."""

import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from ketframe.operators import records
from ketframe.operators.ordering import stack_tables
from ketframe.plans import calibration, change_points, circuits, devices, gate_errors, waits
from ketframe.plans.circuits import resolve
from ketframe.sources.tables import read_table
from tests.conftest import data_dir

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_waits_that_were_cut_short_count_as_at_risk(spark):
    """Worked by hand: six runs, of which three started, one was cancelled and two still wait."""
    log = [(1, 1, "queued", 0), (1, 2, "running", 10), (2, 1, " QUEUED", 0), (2, 2, "running", 100), (3, 1, "queued", 0), (3, 2, "cancelled", 50),
           (4, 1, "queued", 0), (4, 3, "running", 100), (4, 2, "queued", 5), (5, 1, "queued", 900), (6, 1, "queued", 0), (7, 1, "running", 1), (8, 1, "queued", 0), (1, 1, "queued", 0)]
    df = spark.createDataFrame([(r, s, st, at(t), None) for r, s, st, t in log], "run_id long, seq int, status string, logged_at timestamp, detail string")
    runs = spark.createDataFrame([(i, "qpu-a") for i in range(1, 8)], "run_id long, backend string")
    got = [tuple(r) for r in waits.survival(waits.queue_waits(df, runs)).orderBy("wait_us").collect()]
    # waits: 0 (run 5, cut), 10, 50 (run 3, cut), 100, 100, 900 (run 6, cut)
    assert [g[:4] for g in got] == [("qpu-a", 10_000_000, 5, 1), ("qpu-a", 100_000_000, 3, 2)]
    assert [g[4] for g in got] == pytest.approx([4 / 5, 4 / 5 / 3])


def every_cut(values):
    """All ways to cut a series into stretches of three values or more, with their price."""
    n, s = len(values), np.median(np.abs(np.diff(values)))
    for k in range(n // 3):
        for cuts in combinations(range(3, n - 2), k):
            edges = [0, *cuts, n]
            if all(b - a >= 3 for a, b in zip(edges, edges[1:])):
                parts = [values[a:b] for a, b in zip(edges, edges[1:])]
                yield round(sum(np.abs(p - np.median(p)).sum() for p in map(np.array, parts)) + 8 * s * len(parts), 10), len(parts), edges[:-1]


def test_stretches_equal_exhaustive_search():
    rng = np.random.default_rng(3)
    cut = 0
    for n in [*range(6, 16)] * 3:
        levels = np.repeat(rng.choice([1.0, 2.0, 5.0], 1 + n // 5), 5)[:n]
        values = [*levels, *levels][:n] + rng.integers(0, 3, n) * 0.01
        found = change_points.stretches(values.tolist())
        assert found == min(every_cut(values))[2]
        cut += len(found) > 1
    assert cut > 10 and change_points.stretches([1.0, 5.0, 9.0, 1.0, 5.0]) == [0]
    values = rng.random(41).tolist()
    assert change_points.spreads(values) == pytest.approx([np.abs(np.array(values[:i]) - np.median(values[:i])).sum() for i in range(1, 42)])


def test_levels_of_a_qubit(spark):
    rows = [("qpu-a", 3, at(86_400 * i), p, p, None, None) for i, p in enumerate([0.01, 0.011, 0.01, 0.012, 0.05, 0.051, 0.05])]
    cal = spark.createDataFrame([*rows, rows[2], rows[5]], "backend string, qubit int, measured_at timestamp, p01 double, p10 double, t1_us double, t2_us double")
    a, b = change_points.level_changes(cal).orderBy("stretch").collect()
    assert (a["sweeps"], b["sweeps"], a["change"]) == (4, 3, None) and (a["level"], b["level"], b["change"]) == pytest.approx((0.0105, 0.05, 0.0395))
    assert b["started_at"].timestamp() == at(86_400 * 4).timestamp()


def test_planted_gate_errors_are_found(spark):
    rng, gates = np.random.default_rng(6), {"H": 0.002, "CX": 0.03, "T": 0.0}
    uses = {p: dict(zip(gates, rng.integers(0, 12, 3).tolist())) for p in range(400)}
    instructions = [(p, g) for p, n in uses.items() for g, k in n.items() for _ in range(k)]
    left = {p: np.prod([(1 - gates[g]) ** k for g, k in n.items()]) for p, n in uses.items()}
    signals = [(p, b, x, float(x * (left[p] if b == "qpu-a" else 1.0))) for p in uses for b in ("qpu-a", "qpu-b") for x in (0.9, 0.5)]
    got = gate_errors.gate_losses(spark.createDataFrame(signals, "program_id long, backend string, x double, y double"),
                                  spark.createDataFrame(instructions, "program_id long, opcode string")).collect()
    error = {(r["backend"], r["opcode"]): r["error"] for r in got}
    assert [error["qpu-a", g] for g in gates] == pytest.approx(list(gates.values()), abs=1e-5)
    assert [error["qpu-b", g] for g in gates] == [0.0, 0.0, 0.0]
    assert {r["opcode"]: r["uses"] for r in got if r["backend"] == "qpu-a"} == {g: 2 * sum(n[g] for n in uses.values()) for g in gates}


def test_noisy_gate_errors_are_the_least_of_their_sum(spark):
    """At the minimum no rate can move without making the sum larger."""
    rng = np.random.default_rng(9)
    n, w, c = rng.integers(0, 9, (60, 4)).astype(float), rng.random(60), rng.normal(0.3, 0.5, 60)
    rows = spark.createDataFrame([("q", a.tolist(), float(x), float(y)) for a, x, y in zip(n, w, c)], "backend string, uses array<double>, w double, c double")
    r = gate_errors.fit_rates(rows, 4)["q"]
    slope = c @ n - (w * np.exp(-n @ r)) @ n + 0.002 * r
    assert (r >= 0).all() and np.abs(slope[r > 0]).max(initial=0) < 1e-7 and slope[r == 0].min(initial=0) > -1e-7


def test_only_programs_with_hardware_runs_are_split_for_gate_errors(spark, monkeypatch):
    split = []
    monkeypatch.setattr(gate_errors, "resolve", lambda programs, library: split.append(programs) or resolve(programs, library))
    assert gate_errors.gate_error_rates(spark, data_dir("sf0.01")).count() > 0
    runs = read_table(spark, data_dir("sf0.01"), "runs").where("backend like 'qpu%'")
    assert split and split[0].count() > 0 and split[0].join(runs, "program_id", "left_anti").isEmpty()


def test_siblings_differ_by_the_same_distance(spark):
    counts = spark.createDataFrame([(1, 0, 6), (1, 1, 4), (2, 1, 10), (2, 2, 10), (3, 0, 5)], "run_id long, outcome long, shots long")
    runs = spark.createDataFrame([(1, 7, "qpu-a", "hardware"), (2, 7, "qpu-a", "hardware"), (3, 7, "qpu-b", "hardware")], "run_id long, program_id long, backend string, kind string")
    one, two = devices.agreement_of_repeats(counts, runs).orderBy("run_id").collect()
    assert (one["siblings"], one["shots"], one["outcomes"], two["shots"]) == (1, 10, 3, 20)
    assert one["tvd"] == pytest.approx(0.6) and two["tvd"] == pytest.approx(0.6) and one["chi2"] == pytest.approx(two["chi2"])


@pytest.fixture(scope="module")
def device(spark):
    cal = [("qpu-a", q, at(t), p, 2 * p, None, None) for q, t, p in ((0, 0, 0.4), (0, 9, 0.1), (1, 0, 0.02), (2, 0, 0.0))]
    return spark.createDataFrame(cal, "backend string, qubit int, measured_at timestamp, p01 double, p10 double, t1_us double, t2_us double")


def test_expected_results_equal_a_dense_product(spark, device):
    ideal = np.array([0.5, 0.0, 0.2, 0.3])
    rows = spark.createDataFrame([(5, i, float(p)) for i, p in enumerate(ideal) if p], "program_id long, outcome long, p double")
    programs = spark.createDataFrame([(5, 2, [1, 0]), (6, 1, [2])], "program_id long, width int, measurements array<int>")
    pairs = spark.createDataFrame([(5, "qpu-a"), (6, "qpu-a")], "program_id long, backend string")
    got = {r["bits"]: float(r["probability"]) for r in calibration.expected_results(rows, programs, pairs, device).collect()}
    m = {0: np.array([[0.9, 0.2], [0.1, 0.8]]), 1: np.array([[0.98, 0.04], [0.02, 0.96]])}
    assert got == pytest.approx({f"{i:02b}": p for i, p in enumerate((np.kron(m[0], m[1]) @ ideal).round(4))})


def test_trust_in_the_top_outcome(spark, device):
    counts = spark.createDataFrame([(1, 2, 5, 0.5), (1, 1, 5, 0.5), (2, 0, 9, 1.0), (3, 0, 9, 1.0)], "run_id long, outcome long, shots long, share double")
    runs = spark.createDataFrame([(1, "qpu-a", "hardware", 2, [0, 1]), (2, "qpu-a", "hardware", 1, [8]), (3, "sim", "simulator", 1, [0])],
                                 "run_id long, backend string, kind string, width int, measurements array<int>")
    [r] = calibration.trusted_outcomes(counts, runs, device).collect()
    assert (r["run_id"], r["bits"], r["weakest_qubit"]) == (1, "01", 0) and r["chance"] == pytest.approx(0.8 * 0.98)


def test_decimals_keep_their_value_when_stacked(spark):
    a = spark.sql("select cast('1234567890123456789.25' as decimal(21,2)) as v union all select null")
    b = spark.sql("select cast('0.12345' as decimal(6,5)) as v")
    assert {str(r["v"]) for r in stack_tables(a, b, spark.range(3, 4).toDF("v")).collect()} == {"1234567890123456789.25000", "0.12345", "3.00000", "None"}
    with pytest.raises(ValueError, match="digits"):
        stack_tables(spark.sql("select cast(1 as decimal(38,0)) as v"), b)


def test_an_argument_that_is_no_int_raises(spark):
    df = spark.createDataFrame([(1, "H: 99999999999"), (1, "X: 1, 2")], "k int, rec string")
    with pytest.raises(Exception, match="not a list of ints"):
        records.extract_records(df, ["k"], "rec").collect()
    assert [r["args"] for r in records.extract_records(df, ["k"], "rec", oversized="null").collect()] == [None, [1, 2]]


def test_no_transitions_give_no_forecast(spark):
    assert circuits.markov_forecast(spark.createDataFrame([], "from_opcode string, to_opcode string, p double")).count() == 0
