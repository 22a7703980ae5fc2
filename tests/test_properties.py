"""Properties: round trips, agreement with NumPy, and results that do not depend on partitioning."""

import datetime as dt

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ketframe import operators as op
from ketframe.functions import bits as B
from ketframe.plans import circuits, outcomes
from ketframe.sources.programs import valid_programs
from tests.conftest import data_dir


@settings(max_examples=15, deadline=None)
@given(masks=st.lists(st.integers(0, 2 ** 62 - 1), min_size=1, max_size=5),
       positions=st.lists(st.integers(0, 62), min_size=1, max_size=6, unique=True))
def test_gather_undoes_scatter(spark, masks, positions):
    k = len(positions)
    small = [m & ((1 << k) - 1) for m in masks]
    df = spark.createDataFrame([(m,) for m in small], "mask long")
    out = df.select(B.gather(B.scatter(F.col("mask"), positions), positions).alias("m")).collect()
    assert [r["m"] for r in out] == small
    direct = df.select(B.scatter_by(F.col("mask"), F.array(*[F.lit(p) for p in positions])).alias("a"),
                       B.scatter(F.col("mask"), positions).alias("b")).collect()
    assert all(r["a"] == r["b"] for r in direct)


def test_transform_flags_matches_numpy(spark):
    rng = np.random.default_rng(11)
    n_bits, bits = 4, [2, 0]
    weights = rng.integers(0, 5, size=2 ** n_bits).astype(float)
    m = rng.normal(size=(4, 4)) + 1j * rng.normal(size=(4, 4))
    df = spark.createDataFrame([(1, i, float(w), 0.0) for i, w in enumerate(weights) if w],
                               "k int, mask long, re double, im double")
    cells = spark.createDataFrame([(r, c, float(m[r, c].real), float(m[r, c].imag)) for r in range(4) for c in range(4)],
                                  "row long, col long, re double, im double")
    got = {r["mask"]: complex(r["re"], r["im"])
           for r in op.transform_flags(df, ["k"], "mask", bits, cells, re="re", im="im").collect()}
    want = np.zeros(2 ** n_bits, dtype=complex)
    for b, w in enumerate(weights):
        g = sum(((b >> p) & 1) << j for j, p in enumerate(bits))
        rest = b & ~sum(1 << p for p in bits)
        for r in range(4):
            want[rest | sum(((r >> j) & 1) << p for j, p in enumerate(bits))] += m[r, g] * w
    for i, z in enumerate(want):
        assert abs(got.get(i, 0) - z) < 1e-9


def test_marginalize_conserves_weight(spark):
    df = spark.createDataFrame([(i, float(i % 7)) for i in range(64)], "mask long, w double")
    total = sum(r["w"] for r in op.marginalize(df, [], "mask", "w", [5, 1]).collect())
    assert total == sum(float(i % 7) for i in range(64))


def test_results_do_not_depend_on_partitioning(spark):
    base = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, outcomes.outcome_counts(spark, base).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = sorted(map(tuple, outcomes.outcome_counts(spark, base).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_parsing_keeps_line_numbers_and_accepts_no_space(spark):
    # a made-up program exercising the line rules: CRLF, blank and comment lines, no space after the colon
    src = "\r\nh:0\r\n-- note\r\n\r\nCX : 0 , 1 ;\rX: q1;\n# done\nBAD LINE\nZ: 1;"
    progs = spark.createDataFrame([(1, "grp/u", dt.datetime(2026, 1, 5), 2, [0, 1], src)],
                                  "program_id long, owner string, submitted_at timestamp, qubits int, "
                                  "measurements array<int>, source string")
    parsed = [(r["step"], r["opcode"], r["args"]) for r in circuits.parse_programs(valid_programs(progs)).collect()]
    assert sorted(parsed) == [(2, "H", [0]), (5, "CX", [0, 1]), (9, "Z", [1])]
