"""Alerts on stuck runs from a stream that is stopped and started again. The log rows are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from ketframe.streaming.stuck_runs import read_stuck_runs, start_stuck_run_alerts, stuck_changes

SCHEMA = "run_id long, seq int, status string, logged_at timestamp, detail string"


def at(minute):
    return dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)


def test_alerts_are_raised_in_time_once_and_withdrawn(spark, scratch):
    inbox, out = f"{scratch}/in", f"{scratch}/out"
    seen = []

    def arrive(*rows):
        spark.createDataFrame([(*r[:3], at(r[3]), None) for r in rows], SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
        start_stuck_run_alerts(spark, inbox, out, f"{scratch}/checkpoint", spark.read.parquet(inbox).schema).awaitTermination()
        log = spark.read.parquet(out).where("alert").select("batch_id", "run_id", "seq").collect()
        seen.append(sorted((r["run_id"], r["seq"]) for r in log))

    arrive((1, 1, " Queued", 0), (2, 1, "queued", 0), (2, 2, "running", 60), (3, 1, "queued", 10), (3, 3, "done", 200))
    assert seen[-1] == [(1, 1), (2, 2), (3, 1)]  # run 2 was queued for the limit exactly; runs 1 and 2 have no later row
    arrive((4, 1, "queued", 210), (1, 1, "queued", 0))
    assert seen[-1] == [(1, 1), (2, 2), (3, 1)]  # neither lost nor repeated after the restart
    arrive((3, 2, "running", 30), (1, 2, "running", 20), (5, 1, "done", 300))
    now = {(r["run_id"], r["seq"]): (r["status"], r["stuck_s"] / 60, r["open"]) for r in read_stuck_runs(
        spark, out, spark.read.parquet(inbox).agg(F.max("logged_at").alias("logged_at"))).collect()}
    assert now == {(1, 2): ("running", 280, True), (2, 2): ("running", 240, True), (3, 2): ("running", 170, False), (4, 1): ("queued", 90, True)}
    assert seen[-1] == [(1, 1), (1, 2), (2, 2), (3, 1), (3, 2), (4, 1)]


def test_runs_share_states_however_many_there_are(spark, scratch):
    spark.range(300).selectExpr("id as run_id", "1 as seq", "'queued' as status", "timestamp_seconds(id) as logged_at").coalesce(1).write.parquet(f"{scratch}/in")
    log = spark.readStream.schema("run_id long, seq int, status string, logged_at timestamp").parquet(f"{scratch}/in")
    query = stuck_changes(log, groups=8).writeStream.outputMode("update").foreachBatch(lambda batch, i: batch.write.parquet(f"{scratch}/out/batch_id={i}"))
    query = query.option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    assert query.recentProgress[-1]["stateOperators"][0]["numRowsTotal"] == 8
    assert spark.read.parquet(f"{scratch}/out").select("run_id").distinct().count() == 300
