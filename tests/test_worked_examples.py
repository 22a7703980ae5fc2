"""Jobs on a few rows whose results were worked out by hand."""

from datetime import datetime, timedelta, timezone

from ketframe.plans import circuits, runs
from ketframe.sources.tables import read_table
from tests.conftest import data_dir

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def write_programs(spark, base, sources):
    rows = [(i, "lab", START, 6, [0], source) for i, source in enumerate(sources, 1)]
    spark.createDataFrame(rows, "program_id long, owner string, submitted_at timestamp, qubits int, measurements array<int>, source string").write.parquet(
        f"{base}/programs.parquet")
    read_table(spark, data_dir("sf0.001"), "gate_library").write.parquet(f"{base}/gate_library.parquet")


def write_log(spark, base, histories):
    """One run per history, on backend a for odd numbers and b for even ones; the last run is missing from the runs."""
    log = [(i, seq, status, START + timedelta(minutes=minute), detail)
           for i, history in enumerate(histories, 1) for seq, status, minute, detail in history]
    spark.createDataFrame(log, "run_id long, seq int, status string, logged_at timestamp, detail string").write.parquet(f"{base}/run_log.parquet")
    known = [(i, 1, "a" if i % 2 else "b", 10, None, START) for i in range(1, len(histories))]
    spark.createDataFrame(known, "run_id long, program_id long, backend string, shots int, seed long, submitted_at timestamp").write.parquet(f"{base}/runs.parquet")


def test_depth_counts_layers_of_instructions_that_share_no_qubit(spark, scratch):
    write_programs(spark, scratch, [
        "H: 0;\nH: 1;\nCX: 0,1;\nX: 5;\nCX: 1,2;\nCX: 3,4;",  # layers 1, 1, 2, 1, 3, 1
        "X: 0;\nx: 0\n-- a remark\nX: 0;",
        "CX: 0,1;\nX: 1;\nX: 1;\nCX: 1,2;",
    ])
    assert rows_of(circuits.circuit_depth(spark, scratch)) == [(1, 3, 2), (2, 3, 0), (3, 4, 2)]


def test_components_join_qubits_over_several_instructions(spark, scratch):
    write_programs(spark, scratch, ["CX: 4,3;\nCX: 1,0;\nCX: 3,1;\nH: 5;", "CCX: 5,2,4;\nCX: 0,1;"])
    assert rows_of(circuits.interaction_components(spark, scratch)) == [
        (1, 0, 0, 4), (1, 1, 0, 4), (1, 3, 0, 4), (1, 4, 0, 4), (1, 5, 5, 1),
        (2, 0, 0, 2), (2, 1, 0, 2), (2, 2, 2, 3), (2, 4, 2, 3), (2, 5, 2, 3)]


def test_near_duplicates_pair_programs_of_different_texts(spark, scratch):
    lines = ["H: 0;", "H: 1;", "H: 2;", "H: 3;", "H: 4;"]
    write_programs(spark, scratch, ["\n".join(x) for x in (lines, lines, lines[::-1], lines[:4], lines[:3])])
    assert rows_of(circuits.near_duplicate_programs(spark, scratch)) == [(1, 3, 1.0), (1, 4, 0.8), (2, 3, 1.0), (2, 4, 0.8), (3, 4, 0.8)]


def test_histories_that_break_the_life_cycle_are_named(spark, scratch):
    write_log(spark, scratch, [
        [(1, "queued", 0, None), (2, " Running", 1, None), (3, "done", 2, None), (3, "done", 2, None)],
        [(1, "queued", 0, None), (2, "done", 1, None)],
        [(1, "queued", 0, None), (3, "running", 1, None)],
        [(1, "queued", 0, None), (2, "paused", 1, None)],
        [(1, "queued", 5, None), (2, "running", 1, None)],
        [(1, "queued", 0, None), (2, "cancelled", 1, None)],
    ])
    assert rows_of(runs.run_transition_check(spark, scratch)) == [
        (2, "queued>done", "bad_order"), (3, "queued>running", "seq_gap"), (4, "queued>paused", "unknown_status"), (5, "queued>running", "bad_order")]


def test_failures_count_by_reason_without_digits(spark, scratch):
    def failed(detail):
        return [(1, "queued", 0, None), (2, "running", 1, None), (3, "failed", 2, detail)]

    write_log(spark, scratch, [
        failed("Timeout after 30 s\nmore"), failed(None), failed(" timeout after 7 s"), failed("  "), failed("Laser off"),
        [(1, "queued", 0, None)], failed("timeout after 1 s"), failed("lost"),
    ])
    assert rows_of(runs.failure_reasons(spark, scratch)) == [
        ("a", "laser off", 1, 0.25), ("a", "timeout after # s", 3, 0.75), ("b", "unknown", 2, 1.0), (None, "lost", 1, 1.0)]
