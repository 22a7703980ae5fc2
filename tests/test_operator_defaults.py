"""Jobs over stored operators pick operators that fit each other when none are given. All rows are made up for the test."""

import datetime as dt

from ketframe.plans import operators


def write_operators(spark, base):
    # ids 13 and 15 differ in width, and 33 is missing; X on one qubit has ids 13 and 20, a two-qubit identity 15 and 16
    flip = [(i, "flip", 1, r, 1 - r, 1.0, 0.0) for i in (13, 20) for r in (0, 1)]
    same = [(i, "same", 2, r, r, 1.0, 0.0) for i in (15, 16) for r in range(4)]
    spark.createDataFrame(flip + same, "op_id long, op_name string, qubits int, row long, col long, re double, im double").write.parquet(
        f"{base}/operator_cells.parquet")


def test_composes_two_operators_of_one_width(spark, scratch):
    write_operators(spark, scratch)
    got = {tuple(r) for r in operators.compose_operators(spark, scratch).collect()}
    assert got == {(r, r, 1.0, 0.0) for r in range(4)}


def test_propagates_through_operators_of_one_width(spark, scratch):
    write_operators(spark, scratch)
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    tables = {"programs": ([(1, "lab/a", at, 1, [0], "X: 0;")], "program_id long, owner string, submitted_at timestamp, qubits int, measurements array<int>, source string"),
              "runs": ([(5, 1, "sim-statevector", None, None, at)], "run_id long, program_id long, backend string, shots int, seed long, submitted_at timestamp"),
              "run_log": ([(5, 1, "queued", at, None)], "run_id long, seq int, status string, logged_at timestamp, detail string"),
              "amplitudes": ([(5, 0, 0, 1.0, 0.0)], "run_id long, step int, basis long, re double, im double")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    assert operators.operators_of_one_width(spark.read.parquet(f"{scratch}/operator_cells.parquet"), (13, 15, 33)) == [13, 20, 20]
    assert [tuple(r) for r in operators.propagate_operators(spark, scratch).collect()] == [(5, 1, 1.0, 0.0)]
