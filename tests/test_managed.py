"""Managed tables and incremental loads: merges in any batches, replays and restarts give one answer."""

import glob
import os

from pyspark.sql import functions as F

from ketframe.plans.runs import run_catalog_of
from ketframe.sources.amplitudes import amplitude_quarantine, clean_amplitudes, write_clean_amplitudes
from ketframe.sources.programs import ProgramTable, valid_programs
from ketframe.sources.runlog import RunStatusTable, current_status
from ketframe.sources.shots import ingest_shots_stream, shot_quarantine, valid_shots, write_shots
from ketframe.sources.tables import VersionedTable, read_table
from tests.conftest import data_dir


def same(a, b):
    cols = a.columns
    return sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.select(*cols).collect()), key=repr)


def parts(df, keys, n):
    b = F.pmod(F.xxhash64(*keys), F.lit(n))
    return [df.filter(b == i) for i in range(n)]


def test_program_merges_equal_one_load(spark, scratch):
    rows = read_table(spark, data_dir("odd"), "programs")
    p = parts(rows, ["program_id", "submitted_at"], 3)
    t = ProgramTable(spark, f"{scratch}/programs")
    t.load(p[2])
    t.merge(p[0])
    t.merge(p[1])
    t.merge(p[0])
    assert same(t.clean(), valid_programs(rows))
    assert t.quarantine().filter(F.col("reason").isNull()).count() == 0


def test_run_status_merges_in_any_order_with_replays(spark, scratch):
    log = read_table(spark, data_dir("odd"), "run_log")
    p = parts(log, ["run_id", "seq"], 4)
    t = RunStatusTable(spark, f"{scratch}/status")
    for piece in (p[3], p[1], p[3], p[0], p[2], p[1]):
        t.merge(piece)
    assert same(t.read(), current_status(log))


def _land(df, inbox):
    df.coalesce(1).write.mode("append").parquet(inbox)


def test_shot_ingest_resumes_without_loss_or_repeats(spark, scratch):
    base = data_dir("odd")
    shots = read_table(spark, base, "shots")
    widths = run_catalog_of(spark, base).select("run_id", "width")
    inbox, clean, bad, ck = (f"{scratch}/{n}" for n in ("inbox", "clean", "bad", "ck"))
    p = parts(shots, ["run_id", "shot"], 2)
    _land(p[0], inbox)
    for q in ingest_shots_stream(spark, inbox, widths, clean, bad, ck, schema=shots.schema):
        q.awaitTermination()
    _land(p[1], inbox)
    _land(p[0], inbox)  # a replayed delivery of the first file
    for q in ingest_shots_stream(spark, inbox, widths, clean, bad, ck, schema=shots.schema):
        q.awaitTermination()
    got = spark.read.parquet(clean)
    assert glob.glob(os.path.join(clean, "day=*"))
    want = valid_shots(shots, widths)
    assert same(got.select("run_id", "shot", "outcome", "measured_at", "day"), want)
    assert same(spark.read.parquet(bad).select("run_id", "shot", "outcome", "measured_at", "reason"),
                shot_quarantine(shots, widths))


def test_loading_again_adds_only_new_shots_in_few_files(spark, scratch):
    base, path = data_dir("odd"), f"{scratch}/shots"
    shots, widths = read_table(spark, base, "shots").repartition(7), run_catalog_of(spark, base).select("run_id", "width")
    early = widths.filter("run_id % 2 = 0")  # the other runs are registered later
    write_shots(shots.filter("shot % 3 = 0"), early, path)
    first = len(glob.glob(f"{path}/*/*/*.parquet"))
    assert first <= 1.2 * len(glob.glob(f"{path}/*/*"))
    assert same(write_shots(shots, widths, path), valid_shots(shots, widths))
    before = len(glob.glob(f"{path}/*/*/*.parquet"))
    assert same(write_shots(shots, widths, path), valid_shots(shots, widths))
    assert len(glob.glob(f"{path}/*/*/*.parquet")) == before


def test_clean_amplitudes_write_and_quarantine(spark, scratch):
    amps = read_table(spark, data_dir("odd"), "amplitudes")
    write_clean_amplitudes(amps, scratch)
    clean = write_clean_amplitudes(amps, scratch)
    bad = VersionedTable(spark, f"{scratch}/quarantine").read()
    assert same(clean, clean_amplitudes(amps))
    bad = bad
    assert same(bad, amplitude_quarantine(amps))
    assert bad.filter(F.col("re").isNull() | F.col("im").isNull()).count() > 0


def test_half_written_version_is_never_read_and_an_empty_one_is(spark, scratch):
    t = VersionedTable(spark, f"{scratch}/table")
    assert t.read() is None
    t.commit(spark.range(200))
    spark.range(50).write.parquet(f"{scratch}/table/version-2-stopped")  # made up: a job that stopped before its commit
    assert t.read().count() == 200
    t.commit(spark.range(0))
    assert t.current_version() == 2 and t.read().count() == 0 and t.read().columns == ["id"]
