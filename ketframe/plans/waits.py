"""How long runs wait in the queue, counting those that never started."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ketframe.plans import reference_views as V
from ketframe.sources.runlog import TERMINAL, normalized_log
from ketframe.sources.tables import read_table

MINUTE_US = 60_000_000


def queue_waits(run_log: DataFrame, runs: DataFrame) -> DataFrame:
    """``(backend, wait_us, started)`` per run with a queue time.

    A wait that no 'running' row ends is cut short at the run's final row, or at the latest time in the log if there is none.
    """
    log = normalized_log(run_log)
    first = lambda status: F.min(F.when(F.col("status") == status, F.struct("seq", "logged_at")))
    g = log.groupBy("run_id").agg(first("queued").alias("q"), first("running").alias("r"), F.max(F.struct("seq", "status", "logged_at")).alias("last"))
    clock = run_log.agg(F.max("logged_at").alias("clock"))  # one row
    end = F.coalesce("r.logged_at", F.when(F.col("last.status").isin(*TERMINAL), F.col("last.logged_at")), "clock")
    waits = g.where("q is not null").join(F.broadcast(clock)).select(
        "run_id", (F.unix_micros(end) - F.unix_micros("q.logged_at")).alias("wait_us"), F.col("r").isNotNull().alias("started"))
    return waits.where("wait_us >= 0").join(runs.select("run_id", "backend"), "run_id").select("backend", "wait_us", "started")


def survival(waits: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per backend: the share of runs that still wait after each time at which one started.

    Running totals are taken minute by minute, on top of one total per minute, so a backend with very many runs is spread over
    its minutes.
    """
    each = waits.groupBy("backend", "wait_us").agg(F.count("*").alias("n"), F.count_if("started").alias("started"))
    each = each.withColumn("minute", F.floor(F.col("wait_us") / MINUTE_US))
    minutes = Window.partitionBy("backend").orderBy("minute")
    later = each.groupBy("backend", "minute").agg(F.sum("n").alias("n")).select(
        "backend", "minute", F.coalesce(F.sum("n").over(minutes.rowsBetween(1, Window.unboundedFollowing)), F.lit(0)).alias("later"))
    inside = Window.partitionBy("backend", "minute").orderBy("wait_us")
    left = F.sum("n").over(inside.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    risk = each.join(later, ["backend", "minute"]).withColumn("at_risk", F.col("later") + left)
    steps = risk.where("started > 0").withColumn("stay", 1 - F.col("started") / F.col("at_risk"))
    before = steps.groupBy("backend", "minute").agg(F.product("stay").alias("stay")).select(
        "backend", "minute", F.coalesce(F.product("stay").over(minutes.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0)).alias("before"))
    within = F.product("stay").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return steps.join(before, ["backend", "minute"]).select("backend", "wait_us", "at_risk", "started", (F.col("before") * within).alias("waiting"))


def queue_wait_survival(spark: SparkSession, base: str) -> DataFrame:
    """Share of runs still waiting after any time, per backend."""
    return survival(queue_waits(read_table(spark, base, "run_log"), read_table(spark, base, "runs")))


QUEUE_WAIT_SURVIVAL_SQL = V.sql([V.STATUS, """
w AS (SELECT run_id, min_by(logged_at, seq) FILTER (WHERE status = 'queued') AS q, min_by(logged_at, seq) FILTER (WHERE status = 'running') AS r,
             arg_max(status, seq) AS st, arg_max(logged_at, seq) AS e FROM log_d GROUP BY run_id),
waits AS (SELECT backend, r IS NOT NULL AS started, epoch_us(coalesce(r, CASE WHEN st IN ('done', 'failed', 'cancelled') THEN e END,
                 (SELECT max(logged_at) FROM run_log))) - epoch_us(q) AS wait_us FROM w JOIN runs USING (run_id) WHERE q IS NOT NULL),
each AS (SELECT backend, wait_us, count(*) AS n, count(*) FILTER (WHERE started) AS started FROM waits WHERE wait_us >= 0 GROUP BY ALL),
risk AS (SELECT *, CAST(sum(n) OVER (PARTITION BY backend ORDER BY wait_us DESC) AS BIGINT) AS at_risk FROM each)"""], """
SELECT backend, wait_us, at_risk, started, product(1 - started / at_risk) OVER (PARTITION BY backend ORDER BY wait_us) AS waiting
FROM risk WHERE started > 0""")
