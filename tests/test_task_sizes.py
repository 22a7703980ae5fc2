"""Work on large tables is dealt by rows, so that the memory of a task doesn't grow with the table."""

from functools import reduce

import numpy as np
from pyspark.sql import functions as F

from ketframe.plans import calibration, states
from ketframe.plans.circuits import near_duplicates
from ketframe.sources.tables import spread_rows


def test_tasks_keep_their_size_when_a_table_grows(spark):
    for n in (10_000, 40_000):
        sizes = spread_rows(spark.range(n), "id", rows=1000).groupBy(F.spark_partition_id()).count()
        assert sizes.agg(F.max("count")).first()[0] < 1300


def test_pairs_of_copied_programs_are_complete(spark):
    lines = [f"H: {i};" for i in range(9)]
    texts = [(i, "\n".join(lines if i % 2 else lines[:8])) for i in range(40)]
    got = near_duplicates(spark.createDataFrame(texts, "program_id long, text string")).collect()
    assert sorted((r[0], r[1]) for r in got) == [(a, b) for a in range(40) for b in range(a + 1, 40) if (a + b) % 2]
    assert {r["jaccard"] for r in got} == {8 / 9}


def test_readout_matrices_are_applied_in_tasks_of_a_fixed_number_of_entries(spark):
    rng = np.random.default_rng(3)
    widths, vectors, matrices = {1: 7, 2: 3, 3: 1}, {}, {}
    for run, w in widths.items():
        vectors[run], matrices[run] = rng.random(2 ** w), rng.random((w, 2, 2))
    factors = spark.createDataFrame([(r, widths[r], j, *map(float, m.ravel())) for r, all_bits in matrices.items() for j, m in enumerate(all_bits)],
                                    "run_id long, width int, bit int, i00 double, i01 double, i10 double, i11 double")
    start = spark.createDataFrame([(r, o, float(x)) for r, v in vectors.items() for o, x in enumerate(v)], "run_id long, outcome long, v double")
    out = calibration.through_bits(start, factors, task_rows=10)
    assert out.rdd.getNumPartitions() >= (2 ** 7 + 2 ** 3 + 2) // 10
    got = {(r["run_id"], r["outcome"]): r["v"] for r in out.collect()}
    for run, w in widths.items():
        want = reduce(lambda whole, m: np.kron(m, whole), matrices[run], np.eye(1)) @ vectors[run]
        assert np.allclose([got.pop((run, o)) for o in range(2 ** w)], want)
    assert not got


def test_a_long_state_takes_little_more_than_its_row(spark):
    """A state of 9 million entries takes 288 MB as a row, within the 1 GB that a session has by default."""
    cells = spark.createDataFrame([(1, 0, 3, 1.0, 0.0), (1, 0, 9_000_000, 0.0, 1.0)], "run_id long, step int, basis long, re double, im double")
    arrays = states.to_arrays(cells)
    got = arrays.select("size", F.size("amplitudes").alias("n"), *(F.get("amplitudes", F.lit(i)).alias(f"a{i}") for i in (0, 3, 9_000_000))).first()
    assert got[:2] == (9_000_001, 9_000_001) and [tuple(a) for a in got[2:]] == [(0, 0), (1, 0), (0, 1)]
