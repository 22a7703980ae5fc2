"""Generic operators on small tables built here: hand-worked cases, round trips and NumPy checks."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ketframe import operators as op
from ketframe.functions import bits as B
from ketframe.operators.linalg import matmul, matvec, propagate


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def approx(a, b, tol=1e-9):
    return all(abs(x - y) <= tol for x, y in zip(a, b))


def test_combine_signals_subtracts_with_missing_as_zero(spark):
    a = spark.createDataFrame([(1, 1.0, 2.0), (2, 5.0, 0.0)], "k int, re double, im double")
    b = spark.createDataFrame([(1, 3.0, 5.0), (3, 1.0, 1.0)], "k int, re double, im double")
    out = rows(op.combine_signals(a, b, ["k"], sign=-1), "k", "re", "im")
    assert out == [(1, -2.0, -3.0), (2, 5.0, 0.0), (3, -1.0, -1.0)]


def test_cross_correlate_uses_conjugate_of_second(spark):
    a = spark.createDataFrame([(1, 0, 1.0, 2.0)], "g int, t int, re double, im double")
    b = spark.createDataFrame([(1, 0, 3.0, 4.0)], "g int, t int, re double, im double")
    r = op.cross_correlate(a, b, ["g", "t"], ["g"]).first()
    assert (r["re"], r["im"]) == (11.0, 2.0)


def test_calibrate_divides_and_zero_baseline_raises(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0)], "g int, re double, im double")
    base = spark.createDataFrame([(1, 3.0, 4.0)], "g int, re double, im double")
    r = op.calibrate(df, base, ["g"]).first()
    assert approx((r["re"], r["im"]), (0.44, 0.08))
    zero = spark.createDataFrame([(1, 0.0, 0.0)], "g int, re double, im double")
    with pytest.raises(Exception):
        op.calibrate(df, zero, ["g"]).collect()


def test_complex_sum_skips_nulls_and_all_null_is_null(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0), (1, None, None), (1, 3.0, -5.0), (2, None, None)],
                               "g int, re double, im double")
    out = {r["g"]: (r["re"], r["im"], r["n"]) for r in op.complex_sum(df, ["g"]).collect()}
    assert out[1] == (4.0, -3.0, 2)
    assert out[2] == (None, None, 0)


def test_harmonics_single_term(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0)], "g int, t double, v double")
    r = op.harmonics(df, ["g"], "t", "v", 4.0, [1]).first()
    assert approx((r["re"], r["im"]), (0.0, -2.0), 1e-12)


def test_signal_power(spark):
    df = spark.createDataFrame([(1, 3.0, 4.0), (1, 0.0, 1.0)], "g int, re double, im double")
    r = op.signal_power(df, ["g"]).first()
    assert (r["energy"], r["mean_magnitude"], r["peak"]) == (26.0, 3.0, 5.0)


def test_to_signal_polar_and_null(spark):
    df = spark.createDataFrame([(2.0, math.pi / 2), (None, 0.0)], "v double, ph double")
    out = op.to_signal(df, "v", phase="ph").collect()
    assert approx((out[0]["re"], out[0]["im"]), (0.0, 2.0), 1e-12)
    assert out[1]["re"] is None and out[1]["im"] is None


def test_matvec_complex_cell(spark):
    cells = spark.createDataFrame([(5, 0, 3.0, 4.0)], "row long, col long, re double, im double")
    vec = spark.createDataFrame([(0, 1.0, 2.0)], "idx long, re double, im double")
    assert rows(matvec(cells, vec), "idx", "re", "im") == [(5, -5.0, 10.0)]


def test_matvec_and_matmul_match_numpy(spark):
    rng = np.random.default_rng(3)
    n = 6
    m = (rng.normal(size=(n, n)) + 1j * rng.normal(size=(n, n))) * (rng.random((n, n)) < 0.5)
    k = rng.normal(size=(n, n)) + 1j * rng.normal(size=(n, n))
    v = rng.normal(size=n) + 1j * rng.normal(size=n)

    def cells(a):
        return spark.createDataFrame([(int(r), int(c), float(a[r, c].real), float(a[r, c].imag))
                                      for r in range(n) for c in range(n) if a[r, c] != 0],
                                     "row long, col long, re double, im double")
    vec = spark.createDataFrame([(i, float(v[i].real), float(v[i].imag)) for i in range(n)],
                                "idx long, re double, im double")
    got = {r["idx"]: complex(r["re"], r["im"]) for r in matvec(cells(m), vec).collect()}
    want = m @ v
    for i, z in got.items():
        assert abs(z - want[i]) < 1e-9
    prod = {(r["row"], r["col"]): complex(r["re"], r["im"]) for r in matmul(cells(m), cells(k)).collect()}
    want = m @ k
    for (i, j), z in prod.items():
        assert abs(z - want[i, j]) < 1e-9


def test_propagate_conserves_stochastic_weight_and_empty_schedule(spark):
    cells = spark.createDataFrame([("a", 0, 0, 0.5, 0.0), ("a", 1, 0, 0.5, 0.0), ("a", 1, 1, 1.0, 0.0),
                                   ("b", 0, 1, 1.0, 0.0), ("b", 0, 0, 1.0, 0.0)],
                                  "name string, row long, col long, re double, im double")
    vec = spark.createDataFrame([(1, 0, 1.0, 0.0)], "k int, idx long, re double, im double")
    out = propagate(vec, cells, ["a", "b", "a"], keys=["k"], checkpoint_every=1)
    assert abs(sum(r["re"] for r in out.collect()) - 1.0) < 1e-12
    same = propagate(vec, cells, [], keys=["k"])
    assert rows(same, "k", "idx", "re") == [(1, 0, 1.0)]


def test_transform_flags_leaves_other_bits(spark):
    df = spark.createDataFrame([(1, 1, 10.0), (1, 3, 100.0)], "k int, mask long, re double")
    cells = spark.createDataFrame([(0, 0, 1.0, 0.0), (0, 1, 2.0, 0.0), (1, 0, 3.0, 0.0), (1, 1, 4.0, 0.0)],
                                  "row long, col long, re double, im double")
    out = rows(op.transform_flags(df, ["k"], "mask", [1], cells), "mask", "re")
    assert out == [(1, 210.0), (3, 430.0)]


def test_marginalize_complex_weight(spark):
    df = spark.createDataFrame([(0, 1.0, 0.0), (1, 0.0, 2.0), (3, 3.0, 4.0)], "mask long, re double, im double")
    out = rows(op.marginalize(df, [], "mask", "re", [0], complex_im="im"), "value", "re")
    assert out == [(0, 1.0), (1, 29.0)]


def test_distribution_report_rounds_before_threshold(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 0.00005), (3, 0.00004)], "mask long, share double")
    out = [(r["bits"], float(r["probability"])) for r in op.distribution_report(df, [], "mask", "share", 2).collect()]
    assert out == [("01", 1.0), ("10", 0.0001)]


def test_missing_members_never_null(spark):
    df = spark.createDataFrame([(1, m) for m in range(5)] + [(2, m) for m in range(3)], "k int, m int")
    out = {r["k"]: r["missing"] for r in op.missing_members(df, ["k"], "m", 9).collect()}
    assert out[1] == [5, 6, 7, 8]
    full = spark.createDataFrame([(1, 0), (1, 1)], "k int, m int")
    assert op.missing_members(full, ["k"], "m", 2).first()["missing"] == []


def test_gather_and_scatter(spark):
    df = spark.createDataFrame([(22,)], "mask long")
    g = op.remap_flags(df, "mask", [4, 0, 1], "gather").first()["mask"]
    assert g == 5
    s = op.remap_flags(spark.createDataFrame([(5,)], "mask long"), "mask", [4, 0, 1], "scatter").first()["mask"]
    assert s == 18
    back = spark.createDataFrame([(5,)], "mask long").select(
        B.gather(B.scatter(F.col("mask"), [40, 3, 62]), [40, 3, 62]).alias("m")).first()["m"]
    assert back == 5
    with pytest.raises(ValueError):
        B.gather(F.col("mask"), [1, 1])


def test_per_row_positions_match_fixed_positions(spark):
    df = spark.createDataFrame([(22, [4, 0, 1]), (5, [])], "mask long, b array<int>")
    out = df.select(B.gather_by("mask", "b").alias("g"), B.scatter_by("mask", "b").alias("s")).collect()
    assert (out[0]["g"], out[1]["g"], out[1]["s"]) == (5, 0, 0)


def test_pack_unpack_round_trip(spark):
    df = spark.createDataFrame([(1, 0), (1, 3), (1, None), (2, None)], "k int, bit int")
    packed = {r["k"]: r["mask"] for r in op.pack_flags(df, ["k"], "bit").collect()}
    assert packed == {1: 9, 2: 0}
    back = rows(op.unpack_flags(spark.createDataFrame([(1, 9)], "k int, mask long"), ["k"], "mask", 5), "k", "bit")
    assert back == [(1, 0), (1, 3)]


def test_vector_and_matrix_round_trips(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0, 3.0, 4.0])], "k int, v array<double>")
    cells = op.vector_to_rows(df, ["k"], "v")
    assert op.rows_to_vector(cells, ["k"], "idx", "value").first()["vector"] == [1.0, 2.0, 3.0, 4.0]
    m = op.matrix_to_cells(df, ["k"], "v", width=2)
    assert op.cells_to_matrix(m, ["k"], "row", "col", "value", (2, 2)).first()["matrix"] == [[1.0, 2.0], [3.0, 4.0]]
    gaps = spark.createDataFrame([(1, 0, 1.0), (1, 3, 4.0)], "k int, idx long, value double")
    dense = op.rows_to_vector(gaps, ["k"], "idx", "value", size=5, fill=0.0).first()["vector"]
    assert dense == [1.0, 0.0, 0.0, 4.0, 0.0]


def test_densify_and_one_hot(spark):
    df = spark.createDataFrame([(1, 2, 5.0)], "k int, idx long, v double")
    assert rows(op.densify(df, ["k"], "idx", ["v"], 4), "idx", "v") == [(0, 0.0), (1, 0.0), (2, 5.0), (3, 0.0)]
    oh = op.one_hot(spark.createDataFrame([(2,), (None,)], "c int"), "c", 4).collect()
    assert oh[0]["c_onehot"] == [0, 0, 1, 0] and oh[1]["c_onehot"] == [0, 0, 0, 0]


def test_drop_zeros_keeps_either_part(spark):
    df = spark.createDataFrame([(0.0, 0.0), (-0.0, 0.0), (0.0, 1e-3), (None, None)], "re double, im double")
    assert op.drop_zeros(df, ["re", "im"]).count() == 1


def test_split_and_extract_records(spark):
    # the record text is made up for the test
    df = spark.createDataFrame([(1, "a: 1; junk; b: 2 , 3;")], "k int, text string")
    parts = op.split_records(df, ["k"], "text", ";", record="rec").withColumn("rec", F.trim("rec"))
    out = rows(op.extract_records(parts, ["k"], "rec", keep=["step"]), "step", "name", "args")
    assert out == [(1, "a", [1]), (3, "b", [2, 3])]


def test_resolve_codes_unknown(spark):
    log = spark.createDataFrame([("X",), ("Q",)], "code string")
    cat = spark.createDataFrame([("X", 1)], "code string, arity int")
    assert op.resolve_codes(log, cat, "code", unknown="drop").count() == 1
    with pytest.raises(Exception):
        op.resolve_codes(log, cat, "code").collect()


def test_ordered_concat_and_final_rows(spark):
    df = spark.createDataFrame([(1, 2, "b"), (1, 1, "a"), (1, 3, "c")], "k int, s int, v string")
    assert op.ordered_concat(df, ["k"], "s", "v", ">").first()["v"] == "a>b>c"
    last = op.final_rows(df, ["k"], "s").first()
    assert (last["s"], last["v"], last["steps"]) == (3, "c", 3)


def test_first_n_and_stack_tables(spark):
    df = spark.createDataFrame([(1, None), (2, 5.0), (3, 7.0)], "k int, w double")
    assert [r["k"] for r in op.first_n(df, [("w", "desc")], 2).collect()] == [3, 2]
    a = spark.createDataFrame([(1, 2)], "k int, n int")
    b = spark.createDataFrame([(1, 2.5)], "k int, n double")
    s = op.stack_tables(a, b)
    assert s.schema["n"].dataType.typeName() == "double" and s.count() == 2
    c = spark.createDataFrame([(2, (1.0, -1.0))], "k int, n struct<re: double, im: double>")
    lifted = sorted((r["k"], tuple(r["n"])) for r in op.stack_tables(a, c).collect())
    assert lifted == [(1, (2.0, 0.0)), (2, (1.0, -1.0))]


def test_plans_have_no_python_evaluation(spark):
    from ketframe.plans import outcomes
    from tests.conftest import data_dir
    plan = outcomes.outcome_distribution(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_matrix_lookup_in_and_out_of_range(spark):
    mats = spark.createDataFrame([("a", [[1.0, 2.0], [3.0, 4.0]])], "k string, matrix array<array<double>>")
    facts = spark.createDataFrame([(1, "a", 1, 0), (2, "a", 2, 0), (3, "a", 0, -1), (4, "b", 0, 0), (5, None, 0, 0)],
                                  "id int, k string, r int, c int")
    out = rows(op.matrix_lookup(facts, mats, ["k"], "r", "c"), "id", "cell")
    assert out == [(1, 3.0), (2, None), (3, None), (4, None), (5, None)]


def test_top_k_per_group_matches_sorting_with_a_heavy_group(spark):
    rng = np.random.default_rng(5)
    data = [(0, int(i), int(rng.integers(0, 50))) for i in range(6000)]  # one group holds most rows
    data += [(g, int(i), int(rng.integers(0, 5))) for g in range(1, 40) for i in range(int(rng.integers(1, 9)))]
    data += [(None, 7, 3), (None, 8, 3)]
    df = spark.createDataFrame(data, "g int, item int, score int")
    k = 5
    top = op.top_k_per_group(df, ["g"], [("score", "desc"), "item"], k, spread=["item"], slices=16)
    got = [(r["g"], r["rank"], r["item"], r["score"]) for r in top.collect()]
    want = []
    groups = {}
    for g, item, score in data:
        groups.setdefault(g, []).append((item, score))
    for g, members in groups.items():
        best = sorted(members, key=lambda m: (-m[1], m[0]))[:k]
        want += [(g, i + 1, item, score) for i, (item, score) in enumerate(best)]
    key = lambda t: (t[0] is not None, t[0] if t[0] is not None else 0, t[1])
    assert sorted(got, key=key) == sorted(want, key=key)


def test_null_part_makes_a_sum_null(spark):
    a = spark.createDataFrame([(1, 1.0, None), (2, 1.0, 1.0)], "k int, re double, im double")
    b = spark.createDataFrame([(1, 3.0, 5.0)], "k int, re double, im double")
    assert rows(op.combine_signals(a, b, ["k"]), "k", "re", "im") == [(1, None, None), (2, 1.0, 1.0)]


def test_densify_keeps_values_of_a_null_key(spark):
    df = spark.createDataFrame([(None, 1, 5.0)], "k int, i int, v double")
    assert rows(op.densify(df, ["k"], "i", ["v"], 2), "i", "v") == [(0, 0.0), (1, 5.0)]


def test_stacked_whole_numbers_keep_their_value(spark):
    a, b = spark.createDataFrame([(1,)], "x int"), spark.createDataFrame([(2**53 + 1,)], "x long")
    assert rows(op.stack_tables(a, b), "x") == [(1,), (2**53 + 1,)]


def test_imaginary_cells_need_a_complex_weight(spark):
    df = spark.createDataFrame([(1, 0, 1.0)], "k int, mask long, re double")
    cells = spark.createDataFrame([(0, 0, 0.0, 1.0)], "row long, col long, re double, im double")
    with pytest.raises(Exception, match="imaginary"):
        op.transform_flags(df, ["k"], "mask", [0], cells).collect()


def test_unknown_matrix_name_raises(spark):
    vec = spark.createDataFrame([(0, 1.0, 0.0)], "idx long, re double, im double")
    cells = spark.createDataFrame([("a", 0, 0, 1.0, 0.0)], "name string, row long, col long, re double, im double")
    with pytest.raises(ValueError, match="'b'"):
        op.propagate(vec, cells, ["a", "b"])


def test_vectors_fill_gaps_at_both_ends(spark):
    df = spark.createDataFrame([(1, 5, 2.0), (1, 2, 1.0), (1, 9, 7.0)], "k int, i int, v double")
    assert op.rows_to_vector(df, ["k"], "i", "v", size=7, fill=0.0).first()["vector"] == [0, 0, 1, 0, 0, 2, 0]
    m = spark.createDataFrame([(1, 1, 0, 4.0)], "k int, r int, c int, v double")
    assert op.cells_to_matrix(m, ["k"], "r", "c", "v", (2, 2)).first()["matrix"] == [[0, 0], [4, 0]]
