"""Jobs without a reference SQL statement: checked by brute force, exact properties or held-out data."""

import datetime as dt
import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ketframe.plans import calibration, circuits, devices, gates, models, operators, outcomes, runs, states
from ketframe.plans.runs import run_catalog_of
from ketframe.sources.tables import read_table
from tests.conftest import data_dir

BASE = "sf0.001"


def approx(a, b, tol):
    return all(abs(x - y) <= tol for x, y in zip(a, b))


def test_gate_catalog_text_prints_every_row(spark):
    out = {r["opcode"]: r for r in gates.gate_catalog_text(spark, data_dir(BASE)).collect()}
    lib = read_table(spark, data_dir(BASE), "gate_library").collect()
    assert set(out) == {r["opcode"] for r in lib}
    for r in lib:
        txt = out[r["opcode"]]["matrix_text"]
        if out[r["opcode"]]["status"] != "bad_shape":
            assert len(txt.split("\n")) == 2 ** r["arity"]
    assert "0.707107" in out["H"]["matrix_text"]


def test_readout_mitigation_matches_dense_inverse(spark):
    base = data_dir(BASE)
    got = outcomes_by_run(calibration.readout_error_mitigation(spark, base))
    cat = {r["run_id"]: r for r in run_catalog_of(spark, base).collect()}
    cal = {}
    for r in calibration.calibration_asof(spark, base).collect():
        cal.setdefault(r["run_id"], {})[r["bit"]] = (r["p01"], r["p10"])
    counts = outcomes_by_run(outcomes.outcome_counts(spark, base), "share")
    checked = 0
    for run_id, obs in counts.items():
        c = cat[run_id]
        bits = cal.get(run_id)
        if c["kind"] != "hardware" or bits is None or len(bits) != c["width"]:
            continue
        if any(p is None or q is None or p + q == 1 for p, q in bits.values()):
            assert run_id not in got
            continue
        w = c["width"]
        full = np.array([[1.0]])
        for j in reversed(range(w)):
            p01, p10 = bits[j]
            full = np.kron(full, np.array([[1 - p01, p10], [p01, 1 - p10]]))
        vec = np.zeros(2 ** w)
        for o, s in obs.items():
            vec[o] = s
        want = np.linalg.solve(full, vec)
        for o in range(2 ** w):
            if abs(want[o]) >= 1e-6:
                assert abs(got[run_id][o] - want[o]) < 1e-9
        assert abs(sum(got[run_id].values()) - 1) < 1e-6
        checked += 1
    assert checked > 0


def outcomes_by_run(df, value="corrected"):
    out = {}
    for r in df.collect():
        out.setdefault(r["run_id"], {})[r["outcome"]] = r[value]
    return out


def test_operator_order_matches_numpy_powers(spark):
    base = data_dir(BASE)
    got = {r["op_id"]: r["order"] for r in operators.operator_order(spark, base).collect()}
    cells = read_table(spark, base, "operator_cells").toPandas()
    for op_id, g in cells.groupby("op_id"):
        n = 2 ** int(g["qubits"].max())
        if n > 64:
            continue
        m = np.zeros((n, n), dtype=complex)
        for r in g.drop_duplicates(["row", "col"]).itertuples():
            m[r.row, r.col] = complex(r.re, r.im)
        p, want = np.eye(n, dtype=complex), None
        for k in range(1, 65):
            p = p @ m
            if np.all(np.abs(p.real - np.eye(n)) <= 1e-9) and np.all(np.abs(p.imag) <= 1e-9):
                want = k
                break
        assert got[op_id] == want, op_id


def test_drift_forecast_extends_a_linear_trend(spark):
    # made-up calibration rows with p01 rising by 0.001 per day and constant p10
    start = dt.datetime(2026, 3, 1, 9, 0)
    rows = [("qpu-test", 0, start + dt.timedelta(days=d), 0.01 + 0.001 * d, 0.02, 100.0, 90.0) for d in range(10)]
    cal = spark.createDataFrame(rows, "backend string, qubit int, measured_at timestamp, p01 double, p10 double, "
                                      "t1_us double, t2_us double")
    r = calibration.drift_forecast(cal).first()
    assert abs(r["p01_forecast"] - (0.01 + 0.001 * 10)) < 1e-12
    assert abs(r["p10_forecast"] - 0.02) < 1e-12
    assert r["forecast_day"] == dt.date(2026, 3, 11)


def test_drift_forecast_beats_no_change_on_held_out_day(spark):
    cal = read_table(spark, data_dir(BASE), "calibrations")
    last = cal.agg(F.max("measured_at")).first()[0].date()
    train = cal.filter(F.to_date("measured_at") < F.lit(last))
    f = calibration.drift_forecast(train).toPandas()
    truth = calibration.daily(cal.filter(F.to_date("measured_at") == F.lit(last))).toPandas()
    j = f.merge(truth, on=["backend", "qubit"])
    assert len(j) > 0
    assert (j["p01_forecast"].between(0, 1)).all()
    before = calibration.daily(train).toPandas().sort_values("day").groupby(["backend", "qubit"])["p01_mean"].last().rename("before")
    j = j.merge(before.reset_index(), on=["backend", "qubit"])
    assert (j["p01_forecast"] - j["p01_mean"]).abs().mean() < (j["before"] - j["p01_mean"]).abs().mean()


def test_duration_quantiles_within_rank_tolerance(spark):
    base = data_dir("sf0.01")
    got = runs.run_duration_quantiles(spark, base).toPandas().set_index("backend")
    d = runs.durations(read_table(spark, base, "run_log")).join(
        read_table(spark, base, "runs").select("run_id", "backend"), "run_id").toPandas()
    for backend, g in d.groupby("backend"):
        assert got.loc[backend, "runs"] == len(g)
        for col, name in (("wait_s", "wait"), ("total_s", "total")):
            vals = np.sort(g[col].dropna().to_numpy())
            n = len(vals)
            for q, tag in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
                v = got.loc[backend, f"{name}_{tag}"]
                exact = int(np.ceil(q * n))
                ranks = np.nonzero(vals == v)[0] + 1
                assert len(ranks) > 0
                assert min(abs(ranks - exact)) <= max(1, 0.01 * n)


def test_sample_drops_copies_itself(spark):
    # made-up shots, each twice: 30 of run 1 over several blocks of shot numbers, 3 of run 2
    shots = spark.range(66).selectExpr("IF(id % 33 < 30, 1L, 2L) AS run_id", "id % 33 AS shot", "0L AS outcome", "timestamp_seconds(id % 33) AS measured_at")
    got = outcomes.sample(shots, k=10, block=8).toPandas()
    assert got.groupby("run_id").size().to_dict() == {1: 10, 2: 3} and not got.duplicated(["run_id", "shot"]).any()


def test_shot_sample_is_min_100_distinct_valid_shots(spark):
    base = data_dir("sf0.01")
    sample = outcomes.shot_sample_per_run(spark, base).toPandas()
    valid = outcomes.ingest_shots(spark, base).toPandas()
    n = valid.groupby("run_id").size()
    k = sample.groupby("run_id").size()
    assert set(k.index) == set(n.index)
    assert (k == n.clip(upper=100)).all()
    assert not sample.duplicated(["run_id", "shot"]).any()
    merged = sample.merge(valid, on=["run_id", "shot", "outcome"], how="left", indicator=True)
    assert (merged["_merge"] == "both").all()


def test_bootstrap_intervals_cover_the_observed_share(spark):
    b = outcomes.bootstrap_outcome_intervals(spark, data_dir(BASE)).toPandas()
    counts = outcomes.outcome_counts(spark, data_dir(BASE)).toPandas()
    assert len(b) == len(counts)
    assert (b["lower"] <= b["upper"]).all()
    inside = ((b["lower"] <= b["share"] + 1e-12) & (b["share"] <= b["upper"] + 1e-12)).mean()
    assert inside > 0.9


def test_failure_model_finds_a_planted_cause_and_scores_open_runs(spark):
    # made-up runs that fail exactly when readout errors are high; every tenth has no result yet
    rng = np.random.default_rng(4)
    rows = [(i, [i % 2, 1 - i % 2], 100, 5, 3, 10, 4, 6, i % 24, float(e), None if i % 10 == 0 else int(e > 0.1))
            for i, e in enumerate(rng.uniform(0, 0.2, 1000))]
    df = spark.createDataFrame(rows, "run_id long, backend_flags array<int>, shots int, qubits int, width int, instructions long, "
                                     "entangling long, depth int, hour int, readout_error double, failed int")
    out = models.predict_failures(df).toPandas().set_index("run_id")
    cause = pd.Series({r[0]: int(r[9] > 0.1) for r in rows})
    assert len(out) == 1000 and (out["split"] == "open").sum() == 100
    for split in ("test", "open"):
        part = out[out["split"] == split]
        assert (part["predicted"] == cause[part.index]).mean() > 0.93
    assert models.predict_failures(df.filter("failed is null")).count() == 0


def test_failure_scores_are_plain_columns(spark, capsys):
    # made-up runs, every other one failed
    df = spark.range(40).selectExpr("id AS run_id", "array(1) AS backend_flags", "100 AS shots", "5 AS qubits", "3 AS width", "10L AS instructions",
                                    "4L AS entangling", "6 AS depth", "int(id % 24) AS hour", "id % 2 / 10D AS readout_error", "int(id % 2) AS failed")
    models.predict_failures(df).explain()
    assert "UDF(" not in capsys.readouterr().out


def test_signal_left_is_one_for_ideal_and_zero_for_flat_results(spark):
    # made-up results: backend qpu-a reproduces the ideal distribution, qpu-b gives every outcome equally often
    catalog = spark.createDataFrame([(1, 7, "qpu-a", "hardware"), (2, 7, "qpu-b", "hardware")], "run_id long, program_id long, backend string, kind string")
    ideal = spark.createDataFrame([(7, 2, 0, 0.75), (7, 2, 3, 0.25)], "program_id long, width int, outcome long, p double")
    counts = spark.createDataFrame([(1, 0, 0.75), (1, 3, 0.25), *((2, o, 0.25) for o in range(4))], "run_id long, outcome long, share double")
    got = devices.signal_by_depth(counts, catalog, ideal, spark.createDataFrame([(7, 5)], "program_id long, two_qubit_depth int"))
    assert {r["backend"]: (r["depth"], r["runs"], round(r["fidelity"], 12)) for r in got.collect()} == {"qpu-a": (5, 1, 1.0), "qpu-b": (5, 1, 0.0)}


def test_lines_that_cannot_run_and_why(spark):
    gate = [[(1.0, 0.0), (0.0, 0.0)], [(0.0, 0.0), (1.0, 0.0)]]
    library = spark.createDataFrame([("I", 1, gate), ("torn", 1, gate[:1]), ("D", 1, gate), ("d ", 1, gate)],
                                    "opcode string, arity int, matrix array<array<struct<re:double,im:double>>>")
    source = "i: 0;\n-- note\nTORN: 0\nD: 1\nQ: 0\nI: 0,1\nI: 2\nI 0"
    programs = spark.createDataFrame([(1, 2, source)], "program_id long, qubits int, source string")
    got = {r["step"]: r["reason"] for r in circuits.quarantine_lines(programs, library).collect()}
    assert got == {3: "unusable_gate", 4: "unusable_gate", 5: "unknown_opcode", 6: "arity", 7: "out_of_range", 8: "syntax"}
    assert [r["step"] for r in circuits.resolve(programs, library).collect()] == [1]


def test_distinct_outcomes_are_exact(spark):
    rows = [(1, i) for i in range(999)] + [(2, i) for i in range(20000)] + [(2, 5)] * 10
    df = spark.createDataFrame(rows, "run_id long, outcome long")
    got = {r["run_id"]: r for r in outcomes.distinct_outcomes(df).collect()}
    assert got[1]["distinct_outcomes"] == 999
    assert got[2]["distinct_outcomes"] == 20000
    assert got[2]["shots"] == 20010


def test_sessions_split_on_gaps_across_hour_buckets(spark):
    t0 = dt.datetime(2026, 1, 5, 10, 50)
    offsets = [0, 20, 45, 80, 200, 229]  # minutes; gaps over 30 start a session
    runs_df = spark.createDataFrame([(i, 7, t0 + dt.timedelta(minutes=m)) for i, m in enumerate(offsets)],
                                    "run_id long, program_id long, submitted_at timestamp")
    progs = spark.createDataFrame([(7, "grp/u")], "program_id long, owner string")
    out = sorted((r["session"], r["runs"]) for r in runs.sessions(runs_df, progs).collect())
    assert out == [(1, 3), (2, 1), (3, 2)]


@pytest.mark.parametrize("perm", list(itertools.permutations(range(3)))[:3])
def test_sessions_do_not_depend_on_input_order(spark, perm):
    t0 = dt.datetime(2026, 1, 5, 0, 0)
    rows = [(i, 7, t0 + dt.timedelta(minutes=17 * i)) for i in range(30)]
    order = [rows[i::3] for i in perm]
    df = spark.createDataFrame([r for part in order for r in part], "run_id long, program_id long, submitted_at timestamp")
    progs = spark.createDataFrame([(7, "grp/u")], "program_id long, owner string")
    out = runs.sessions(df.repartition(5), progs)
    assert out.count() == 1 and out.first()["runs"] == 30


def test_histogram_arrays_sum_to_valid_shots(spark):
    h = outcomes.outcome_histogram_arrays(spark, data_dir(BASE)).toPandas()
    c = outcomes.outcome_counts(spark, data_dir(BASE)).toPandas().groupby("run_id")["shots"].sum()
    for r in h.itertuples():
        assert len(r.counts) == 2 ** r.width
        assert sum(r.counts) == c[r.run_id]


def test_queue_wait_by_hour_against_pandas(spark):
    base = data_dir("sf0.01")
    got = runs.queue_wait_by_hour_job(spark, base).toPandas().set_index(["backend", "hour"])
    d = runs.durations(read_table(spark, base, "run_log")).select("run_id", "wait_s").toPandas()
    r = read_table(spark, base, "runs").select("run_id", "backend", "submitted_at").toPandas()
    r = r[r["submitted_at"].notna()]
    r["hour"] = pd.to_datetime(r["submitted_at"]).dt.hour
    j = d[d["wait_s"].notna()].merge(r, on="run_id")
    assert len(got) == j.groupby(["backend", "hour"]).ngroups
    for (backend, hour), g in j.groupby(["backend", "hour"]):
        row = got.loc[(backend, hour)]
        vals = np.sort(g["wait_s"].to_numpy())
        n = len(vals)
        assert row["runs"] == n
        assert abs(row["mean_wait_s"] - vals.mean()) <= 1e-9 * max(1.0, abs(vals.mean()))
        assert row["max_wait_s"] == vals[-1]
        ranks = np.nonzero(vals == row["p90_wait_s"])[0] + 1
        assert len(ranks) > 0
        assert min(abs(ranks - int(np.ceil(0.9 * n)))) <= max(1, 0.01 * n)


def test_calibration_alerts_against_brute_force(spark):
    # made-up calibration sweeps: a steady qubit (one row copied), a qubit drifting up, a qubit jumping late
    t0 = dt.datetime(2026, 3, 1, 9, 0)
    data = []
    for d in range(20):
        t = t0 + dt.timedelta(days=d)
        data.append(("b", 0, t, 0.01, 0.02))
        data.append(("b", 1, t, 0.01, 0.02 + 0.005 * d))
        data.append(("b", 2, t, 0.01 if d < 17 else 0.03 + 0.01 * (d - 17), 0.02))
    data.append(("b", 0, t0, 0.01, 0.02))
    cal = spark.createDataFrame([(b, q, t, p01, p10, 50.0, 60.0) for b, q, t, p01, p10 in data],
                                "backend string, qubit int, measured_at timestamp, p01 double, p10 double, "
                                "t1_us double, t2_us double")
    got = {r["qubit"]: r for r in calibration.alerts(calibration.drift_forecast(cal), cal).collect()}

    want = {}
    for q in (0, 1, 2):
        rows_q = sorted({(t, p01, p10) for b, qq, t, p01, p10 in data if qq == q})
        days = np.array([(t.date() - dt.date(1970, 1, 1)).days for t, _, _ in rows_q], dtype=float)
        fc = []
        for col in (1, 2):
            y = np.array([r[col] for r in rows_q])
            slope, icpt = np.polyfit(days - days.max(), y, 1, w=np.sqrt(0.5 ** ((days.max() - days) / 5)))
            fc.append(min(max(icpt + slope, 0.0), 1.0))
        med = [float(np.median([r[c] for r in rows_q])) for c in (1, 2)]
        if fc[0] > 0.1 or fc[1] > 0.1:
            want[q] = "above_ceiling"
        elif fc[0] > 2 * med[0] or fc[1] > 2 * med[1]:
            want[q] = "jump"
        if q in got:
            assert approx((got[q]["p01_forecast"], got[q]["p10_forecast"]), fc, 1e-9)
            assert approx((got[q]["p01_median"], got[q]["p10_median"]), med, 1e-12)
    assert {q: r["reason"] for q, r in got.items()} == want
    assert want == {1: "above_ceiling", 2: "jump"}


def _pair_stats(weights, width):
    """Connected ZZ of every bit pair j < k under outcome weights, by brute force."""
    n = sum(weights.values())
    z = {o: [1 - 2 * ((o >> j) & 1) for j in range(width)] for o in weights}
    out = {}
    for j in range(width):
        for k in range(j + 1, width):
            zz = sum(w * z[o][j] * z[o][k] for o, w in weights.items()) / n
            za = sum(w * z[o][j] for o, w in weights.items()) / n
            zb = sum(w * z[o][k] for o, w in weights.items()) / n
            out[(j, k)] = zz - za * zb
    return out


def test_crosstalk_pairs_against_brute_force(spark):
    base = data_dir("sf0.01")
    got = states.crosstalk_pairs(spark, base).toPandas().set_index(["backend", "qubit_a", "qubit_b"])
    cat = run_catalog_of(spark, base).toPandas().set_index("run_id")
    counts = outcomes.outcome_counts(spark, base).toPandas()
    fin = states.finals(read_table(spark, base, "amplitudes"))
    ideal = states.ideal_per_program(fin, run_catalog_of(spark, base)).toPandas()
    ideal_stats = {pid: _pair_stats(dict(zip(g["outcome"], g["p"])), int(g["width"].iloc[0]))
                   for pid, g in ideal.groupby("program_id")}
    excess = {}
    for run_id, g in counts.groupby("run_id"):
        row = cat.loc[run_id]
        if row["kind"] != "hardware" or row["program_id"] not in ideal_stats:
            continue
        m = list(row["measurements"])
        hw = _pair_stats(dict(zip(g["outcome"], g["shots"])), int(row["width"]))
        for (j, k), c in hw.items():
            key = (row["backend"], min(m[j], m[k]), max(m[j], m[k]))
            excess.setdefault(key, []).append(c - ideal_stats[row["program_id"]][(j, k)])
    assert set(got.index) == set(excess)
    flagged = 0
    for key, xs in excess.items():
        r = got.loc[key]
        xs = np.array(xs)
        assert r["runs"] == len(xs)
        assert abs(r["mean_excess"] - xs.mean()) <= 1e-9
        sd = xs.std(ddof=1) if len(xs) > 1 else None
        if sd is None:
            assert pd.isna(r["sd_excess"])
        else:
            assert abs(r["sd_excess"] - sd) <= 1e-9
        t = xs.mean() / (sd / np.sqrt(len(xs))) if sd else None
        suspect = len(xs) >= 3 and abs(xs.mean()) >= 0.05 and (t is None or abs(t) >= 3.0)
        assert bool(r["suspect"]) == suspect
        flagged += suspect
    assert flagged > 0


def test_run_cost_against_pandas(spark):
    base = data_dir("sf0.01")
    got = circuits.run_cost(spark, base).toPandas()
    gc = circuits.program_gate_counts(spark, base).toPandas()
    dp = circuits.circuit_depth(spark, base).toPandas()
    cat = run_catalog_of(spark, base).toPandas()
    per = gc.assign(two_qubit_gates=gc["two_qubit"] + gc["multi_qubit"])[["program_id", "instructions", "two_qubit_gates"]]
    per = per.merge(dp, on="program_id", how="outer").fillna(0)
    b = cat[(cat["status"] == "done") & cat["shots"].notna()].merge(per, on="program_id", how="left").fillna(
        {"instructions": 0, "two_qubit_gates": 0, "depth": 0, "two_qubit_depth": 0})
    day = pd.to_datetime(b["submitted_at"]).dt.normalize()
    b["week_start"] = (day - pd.to_timedelta(day.dt.weekday, unit="D")).dt.date
    for c in ("instructions", "two_qubit_gates", "depth", "two_qubit_depth"):
        b[f"{c}_shots"] = b[c].astype("int64") * b["shots"].astype("int64")
    want = b.groupby(["owner", "week_start"], dropna=False).agg(
        runs=("run_id", "size"), shots=("shots", "sum"), instructions_shots=("instructions_shots", "sum"),
        two_qubit_gates_shots=("two_qubit_gates_shots", "sum"), depth_shots=("depth_shots", "sum"),
        two_qubit_depth_shots=("two_qubit_depth_shots", "sum")).reset_index()
    cols = ["owner", "week_start", "runs", "shots", "instructions_shots", "two_qubit_gates_shots", "depth_shots",
            "two_qubit_depth_shots"]
    def key(df):
        rows_ = [tuple(None if pd.isna(v) else (int(v) if isinstance(v, (int, np.integer, float)) else v) for v in r)
                 for r in df[cols].itertuples(index=False)]
        return sorted(rows_, key=lambda t: tuple((v is None, "" if v is None else v) for v in t))
    assert len(got) > 0
    assert key(got) == key(want)


def test_bootstrap_matches_numpy_replicates(spark):
    # made-up outcome counts: one run with many outcomes (one of them seen once), one run with a single outcome
    data = [(1, o, int(c)) for o, c in enumerate([40, 25, 10, 5, 1, 19])] + [(2, 3, 7)]
    tot = {1: sum(c for r, _, c in data if r == 1), 2: 7}
    counts = spark.createDataFrame([(r, o, c, c / tot[r]) for r, o, c in data],
                                   "run_id bigint, outcome bigint, shots bigint, share double")
    reps, seed = 50, 11
    got = {(r["run_id"], r["outcome"]): r for r in outcomes.bootstrap(counts, replicates=reps, seed=seed).collect()}
    draws = {(r, o): np.random.default_rng([seed, r, o]).poisson(float(c), reps) for r, o, c in data}
    for r, o, c in data:
        totals = sum(v for (rr, _), v in draws.items() if rr == r)
        s = np.where(totals > 0, draws[(r, o)] / np.where(totals > 0, totals, 1), 0.0)
        row = got[(r, o)]
        assert row["shots"] == c and row["replicates"] == reps
        assert approx((row["lower"], row["upper"]), np.percentile(s, [2.5, 97.5]), 1e-12)
        assert abs(row["std_error"] - s.std(ddof=1)) <= 1e-12


def test_bootstrap_of_runs_spread_over_tasks_equals_that_of_whole_runs(spark):
    counts = spark.createDataFrame([(r, o, o % 7 + r, 0.1) for r, n in ((1, 90), (2, 5), (3, 40)) for o in range(n)],
                                   "run_id bigint, outcome bigint, shots bigint, share double").repartition(5)
    whole, spread = ({(r["run_id"], r["outcome"]): tuple(r) for r in outcomes.bootstrap(counts, replicates=20, whole=w).collect()} for w in (100, 30))
    assert len(whole) == 135 and whole == spread


def test_bootstrap_draws_wide_outcomes_independently(spark):
    outs = [5, 5 + (1 << 31), 5 + (1 << 40), 5 - (1 << 63)]
    counts = spark.createDataFrame([(1, o, 1000, 0.25) for o in outs], "run_id bigint, outcome bigint, shots bigint, share double")
    errors = [r["std_error"] for r in outcomes.bootstrap(counts, replicates=20).collect()]
    assert len(set(errors)) == 4 and min(errors) > 0.002


def test_readout_budget_matches_dense_confusion(spark):
    base = data_dir(BASE)
    got = {r["run_id"]: r for r in calibration.readout_error_budget(spark, base).collect()}
    tvd = {r["run_id"]: r for r in states.hardware_vs_ideal_tvd(spark, base).collect()}
    width = {r["run_id"]: r["width"] for r in run_catalog_of(spark, base).collect()}
    cal = {}
    for r in calibration.calibration_asof(spark, base).where("p01 is not null").collect():
        cal.setdefault(r["run_id"], {})[r["bit"]] = (r["p01"], r["p10"])
    counts = outcomes_by_run(outcomes.outcome_counts(spark, base), "share")
    _, cat, final = states.comparison_inputs(spark, base)
    ideal = outcomes_by_run(states.ideal_probabilities(final, cat), "p")
    assert set(got) == {i for i in tvd if i in counts and len(cal.get(i, ())) == width[i]} and got
    for i, r in got.items():
        confusion = np.array([[1.0]])
        for j in reversed(range(width[i])):
            p01, p10 = cal[i][j]
            confusion = np.kron(confusion, np.array([[1 - p01, p10], [p01, 1 - p10]]))
        seen, true = np.zeros(len(confusion)), np.zeros(len(confusion))
        seen[list(counts[i])] = list(counts[i].values())
        true[list(ideal[tvd[i]["ideal_run"]])] = list(ideal[tvd[i]["ideal_run"]].values())
        want = [abs(a - b).sum() / 2 for a, b in ((seen, true), (confusion @ true, true), (seen, confusion @ true))]
        assert approx((r["tvd"], r["readout_tvd"], r["residual_tvd"]), want, 1e-9)
        assert abs(r["tvd"] - tvd[i]["tvd"]) < 1e-9


def test_cancelling_instructions_go(spark):
    base = data_dir(BASE)
    pairs = circuits.gate_pairs(read_table(spark, base, "gate_library"))
    cases = {  # program: instructions that stay
        "H 0; H 0": [], "H 0; CX 0 1; CX 0 1; H 0": [], "CX 0 1; CX 1 0": [0, 1], "CZ 0 1; CZ 1 0": [], "SWAP 0 1; SWAP 1 0": [],
        "S 0; SDG 0; S 0": [2], "X 0; H 1; X 0": [1], "X 0; CX 0 1; X 0": [0, 1, 2], "S 0; S 0": [0, 1], "CCX 0 1 2; CCX 1 0 2": [],
        "CCX 0 1 2; CCX 0 2 1": [0, 1], "H 0; H 1; CX 0 1; H 0": [0, 1, 2, 3], "RESET 0; RESET 0": [0, 1],
    }
    for text, want in cases.items():
        steps = [s.split() for s in text.split("; ")]
        assert pairs.remaining([s[0] for s in steps], [[int(q) for q in s[1:]] for s in steps]) == want, text


def test_simplified_programs_match_repeated_search_for_pairs(spark):
    base = data_dir(BASE)
    pairs = circuits.gate_pairs(read_table(spark, base, "gate_library"))
    got = {r["program_id"]: r for r in circuits.simplify_programs(spark, base).collect()}
    text = {r["program_id"]: r["text"] for r in circuits.canonical_program_text(spark, base).collect()}
    depth = {r["program_id"]: r["depth"] for r in circuits.circuit_depth(spark, base).collect()}
    assert set(got) == set(text)

    def parse(t):
        return [(line.split(": ")[0], [int(q) for q in line.split(": ")[1][:-1].split(",")]) for line in t.split("\n") if line]

    def cancelling(steps):
        for i, j in itertools.combinations(range(len(steps)), 2):
            (a, x), (b, y) = steps[i], steps[j]
            if set(x) == set(y) and not any(set(x) & set(s[1]) for s in steps[i + 1:j]) and pairs.undoes(b, a, tuple(map(x.index, y))):
                return i, j
        return None

    for i, r in got.items():
        steps = parse(text[i])
        assert r["instructions"] == len(steps) and r["depth"] == depth[i]
        while (pair := cancelling(steps)) is not None:
            steps = [s for k, s in enumerate(steps) if k not in pair]
        left = parse(r["text"])
        assert len(left) == len(steps) == r["instructions"] - r["removed"] and cancelling(left) is None
        level = {}
        for _, qubits in left:
            level |= dict.fromkeys(qubits, 1 + max(level.get(q, 0) for q in qubits))
        assert r["new_depth"] == max(level.values(), default=0)
    assert any(r["removed"] for r in got.values())
