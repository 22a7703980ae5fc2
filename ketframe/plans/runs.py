"""Runs and their status log: catalog, durations, failures, usage and sessions.

Per-run facts are folded from the status log with grouped aggregates over
structs ordered by ``seq`` (max, min), never with a sort of a whole run.
Usage reports pre-aggregate shots per run before joining anything, so the
largest table crosses the network once, already reduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ketframe.functions.text import strip
from ketframe.functions.timeutil import seconds_between, utc_date, week_start
from ketframe.functions.timeutil import epoch_seconds
from ketframe.operators.ordering import first_n
from ketframe.operators.reshape import densify, rows_to_vector
from ketframe.operators.signals import harmonics, to_signal
from ketframe.plans import reference_views as V
from ketframe.sources.programs import valid_programs
from ketframe.sources.runlog import LIFECYCLE, TERMINAL, RunStatusTable, current_status, normalized_log
from ketframe.sources.tables import VersionedTable, new_folder, read_table

SESSION_GAP_US = 30 * 60 * 1_000_000
HOUR_US = 3_600_000_000


def catalog(runs: DataFrame, programs: DataFrame, status: DataFrame) -> DataFrame:
    """One wide row per run whose program is valid."""
    p = programs.select("program_id", "owner", "qubits", "measurements", "width")
    s = status.select("run_id", "status")
    j = runs.select("run_id", "program_id", "backend", "shots", "submitted_at").join(p, "program_id").join(
        s, "run_id", "left")
    kind = F.when(F.col("backend").startswith("qpu-"), "hardware").otherwise("simulator")
    return j.select("run_id", "program_id", "owner", "backend", kind.alias("kind"), "shots", "qubits",
                    "measurements", "width", "status", "submitted_at")


def run_catalog_of(spark: SparkSession, base: str) -> DataFrame:
    runs = read_table(spark, base, "runs")
    progs = valid_programs(read_table(spark, base, "programs"))
    status = current_status(read_table(spark, base, "run_log"))
    return catalog(runs, progs, status)


def durations(run_log: DataFrame) -> DataFrame:
    """Wait, run and total seconds of every run whose last status is final."""
    log = normalized_log(run_log)
    st = F.col("status")
    g = log.groupBy("run_id").agg(
        F.max(F.struct("seq", "status", "logged_at")).alias("last"),
        F.min(F.when(st == "queued", F.struct("seq", "logged_at"))).alias("q"),
        F.min(F.when(st == "running", F.struct("seq", "logged_at"))).alias("r"),
    )
    g = g.filter(F.col("last.status").isin(*TERMINAL))
    return g.select("run_id", F.col("last.status").alias("final_status"),
                    seconds_between(F.col("q.logged_at"), F.col("r.logged_at")).alias("wait_s"),
                    seconds_between(F.col("r.logged_at"), F.col("last.logged_at")).alias("run_s"),
                    seconds_between(F.col("q.logged_at"), F.col("last.logged_at")).alias("total_s"))


ALLOWED_HISTORIES = ("queued", "queued>running", "queued>cancelled", "queued>running>done",
                     "queued>running>failed", "queued>running>cancelled")


def transition_problems(run_log: DataFrame) -> DataFrame:
    """Runs whose history breaks queued, running, then one final state."""
    log = normalized_log(run_log)
    g = log.groupBy("run_id").agg(F.array_sort(F.collect_list(F.struct("seq", "status", "logged_at"))).alias("h"))
    n = F.size("h")
    history = F.array_join(F.transform("h", lambda e: e["status"]), ">")
    unknown = F.exists("h", lambda e: ~e["status"].isin(*LIFECYCLE))
    gap = ~F.forall(F.sequence(F.lit(1), n), lambda i: F.get(F.col("h"), i - 1)["seq"] == i)
    back = F.exists(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
                    lambda i: (i < n) & (F.get(F.col("h"), i)["logged_at"] < F.get(F.col("h"), i - 1)["logged_at"]))
    g = g.select("run_id", history.alias("history"), unknown.alias("_u"), gap.alias("_g"), back.alias("_b"))
    bad = F.col("_u") | F.col("_g") | F.col("_b") | ~F.col("history").isin(*ALLOWED_HISTORIES)
    problem = F.when(F.col("_u"), "unknown_status").when(F.col("_g"), "seq_gap").otherwise("bad_order")
    return g.filter(bad).select("run_id", "history", problem.alias("problem"))


def failure_reasons_of(run_log: DataFrame, runs: DataFrame) -> DataFrame:
    log = normalized_log(run_log)
    last = log.groupBy("run_id").agg(F.max(F.struct("seq", "status", "detail")).alias("last"))
    failed = last.filter(F.col("last.status") == "failed")
    first_line = F.get(F.split(F.col("last.detail"), r"\r\n|\r|\n"), 0)
    r = F.regexp_replace(F.lower(strip(first_line)), "[0-9]+", "#")
    reason = F.when(r.isNull() | (r == ""), "unknown").otherwise(r)
    f = failed.select("run_id", reason.alias("reason")).join(runs.select("run_id", "backend"), "run_id", "left")
    c = f.groupBy("backend", "reason").agg(F.count(F.lit(1)).alias("failures"))
    return c.withColumn("share", F.col("failures") / F.sum("failures").over(Window.partitionBy("backend")))


def weekly_failure_rate(runs: DataFrame, status: DataFrame) -> DataFrame:
    j = runs.select("run_id", "backend", "submitted_at").join(status.select("run_id", "status"), "run_id")
    j = j.filter(F.col("status").isin("done", "failed"))
    g = j.groupBy("backend", week_start(utc_date("submitted_at")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("finished"), F.count(F.when(F.col("status") == "failed", 1)).alias("failed"))
    return g.withColumn("failure_rate", F.col("failed") / F.col("finished"))


def orphans(runs: DataFrame, programs_raw: DataFrame, programs_valid: DataFrame) -> DataFrame:
    any_ids = programs_raw.select("program_id").distinct().withColumn("_any", F.lit(True))
    ok_ids = programs_valid.select("program_id").withColumn("_ok", F.lit(True))
    j = runs.select("run_id", "program_id").join(any_ids, "program_id", "left").join(ok_ids, "program_id", "left")
    problem = F.when(F.col("_any").isNull(), "missing_program").otherwise("invalid_program")
    return j.filter(F.col("_ok").isNull()).select("run_id", "program_id", problem.alias("problem"))


def shots_per_run_day(shots: DataFrame) -> DataFrame:
    """Distinct (run_id, shot) pairs per run and UTC day."""
    d = shots.select("run_id", "shot", "measured_at").dropDuplicates(["run_id", "shot"])
    return d.groupBy("run_id", utc_date("measured_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))


def daily_usage(runs: DataFrame, shots: DataFrame) -> DataFrame:
    r = runs.select("run_id", "backend", "shots", "submitted_at")
    sub = r.groupBy("backend", utc_date("submitted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"), F.coalesce(F.sum("shots"), F.lit(0)).cast("long").alias("shots_requested"))
    rec = (shots_per_run_day(shots).join(r.select("run_id", "backend"), "run_id")
           .groupBy("backend", "day").agg(F.sum("n").alias("shots_recorded")))
    j = sub.join(rec, ["backend", "day"], "full")
    return j.select("backend", "day", F.coalesce("runs", F.lit(0)).cast("long").alias("runs"),
                    F.coalesce("shots_requested", F.lit(0)).cast("long").alias("shots_requested"),
                    F.coalesce("shots_recorded", F.lit(0)).cast("long").alias("shots_recorded"))


def usage_by_owner(programs: DataFrame, runs: DataFrame, shots: DataFrame) -> DataFrame:
    per_run = shots.select("run_id", "shot").dropDuplicates().groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))
    pr = programs.select("program_id", "owner")
    rs = runs.select("run_id", "program_id").join(pr, "program_id").join(per_run, "run_id", "left")
    by_runs = rs.groupBy("owner").agg(F.count(F.lit(1)).alias("runs"), F.coalesce(F.sum("n"), F.lit(0)).alias("shots"))
    by_prog = pr.groupBy("owner").agg(F.count(F.lit(1)).alias("programs"))
    j = by_prog.join(by_runs, by_prog["owner"].eqNullSafe(by_runs["owner"]), "left").select(
        by_prog["owner"], "programs", "runs", "shots")
    return j.select("owner", "programs", F.coalesce("runs", F.lit(0)).cast("long").alias("runs"),
                    F.coalesce("shots", F.lit(0)).cast("long").alias("shots"))


def top_programs(runs: DataFrame, programs: DataFrame, n: int = 100) -> DataFrame:
    c = runs.groupBy("program_id").agg(F.count(F.lit(1)).alias("runs")).join(
        programs.select("program_id", "owner"), "program_id")
    top = first_n(c, [("runs", "desc"), "program_id"], n)
    w = Window.orderBy(F.desc("runs"), "program_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "program_id", "owner", "runs")


def sessions(runs: DataFrame, programs: DataFrame, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """Working sessions per owner, split where the gap between runs exceeds ``gap_us``.

    Heavily skewed owners are handled without one window over an owner's
    whole history: runs are cut into hourly buckets, the last run before each
    bucket comes from a small per-bucket summary, and session numbers are a
    running sum over that summary.  Every large window is per owner and hour.
    """
    r = (runs.select("run_id", "program_id", "submitted_at")
         .join(programs.select("program_id", "owner"), "program_id")
         .filter(F.col("owner").isNotNull())
         .select("owner", "run_id", "submitted_at", F.unix_micros("submitted_at").alias("t")))
    r = r.withColumn("bucket", F.floor(F.col("t") / HOUR_US))
    # last run of the previous non-empty bucket, from a summary with one row per owner and hour
    summ = r.groupBy("owner", "bucket").agg(F.max(F.struct("t", "run_id")).alias("last"))
    ow = Window.partitionBy("owner").orderBy("bucket")
    summ = summ.withColumn("prev_t", F.lag("last.t").over(ow))
    inside = Window.partitionBy("owner", "bucket").orderBy("t", "run_id")
    r = r.withColumn("_lag", F.lag("t").over(inside)).join(summ.select("owner", "bucket", "prev_t"),
                                                           ["owner", "bucket"])
    prev = F.coalesce(F.col("_lag"), F.col("prev_t"))
    r = r.withColumn("start", (prev.isNull() | ((F.col("t") - prev) > gap_us)).cast("int"))
    # session number = starts before this bucket + running starts inside it
    starts = r.groupBy("owner", "bucket").agg(F.sum("start").alias("s"))
    starts = starts.withColumn("before", F.coalesce(F.sum("s").over(
        ow.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    r = r.join(starts.select("owner", "bucket", "before"), ["owner", "bucket"])
    r = r.withColumn("session", (F.col("before") + F.sum("start").over(
        inside.rowsBetween(Window.unboundedPreceding, 0))).cast("int"))
    return r.groupBy("owner", "session").agg(
        F.min("submitted_at").alias("started_at"), F.max("submitted_at").alias("ended_at"),
        F.count(F.lit(1)).alias("runs"))


def duration_quantiles(dur: DataFrame, runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of wait and total seconds per backend."""
    j = dur.join(runs.select("run_id", "backend"), "run_id")
    qs = [0.5, 0.9, 0.99]
    g = j.groupBy("backend").agg(
        F.count(F.lit(1)).alias("runs"),
        F.percentile_approx("wait_s", qs, accuracy).alias("_w"),
        F.percentile_approx("total_s", qs, accuracy).alias("_t"))
    return g.select("backend", "runs",
                    *[F.get(F.col("_w"), i).alias(f"wait_p{n}") for i, n in enumerate((50, 90, 99))],
                    *[F.get(F.col("_t"), i).alias(f"total_p{n}") for i, n in enumerate((50, 90, 99))])


def queue_wait_by_hour(dur: DataFrame, runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Mean, approximate p90 and largest queue wait per backend and UTC hour of submission.

    Only finished runs that reached running have a queue wait.  The p90 is a
    mergeable quantile sketch per group, combined per task before the
    shuffle, so a backend that receives most runs is summarized in bounded
    memory like any other; ``accuracy`` bounds its rank error to about
    1/accuracy of the group.
    """
    hour = F.floor(F.pmod(F.unix_micros("submitted_at"), F.lit(86_400_000_000)) / HOUR_US).cast("int")
    j = (dur.filter(F.col("wait_s").isNotNull()).select("run_id", "wait_s")
         .join(runs.filter(F.col("submitted_at").isNotNull()).select("run_id", "backend", hour.alias("hour")), "run_id"))
    return j.groupBy("backend", "hour").agg(
        F.count(F.lit(1)).alias("runs"), F.avg("wait_s").alias("mean_wait_s"),
        F.percentile_approx("wait_s", 0.9, accuracy).cast("double").alias("p90_wait_s"),
        F.max("wait_s").cast("double").alias("max_wait_s"))


def distinct_values(df: DataFrame, keys: list[str], col: str, out: str, rows: str) -> DataFrame:
    """Distinct non-NULL values of ``col`` and rows per key, counted exactly.

    Rows are first reduced to one per key and value, in parallel for a heavy
    key; only those are counted per key.
    """
    each = df.groupBy(*keys, col).agg(F.count(F.lit(1)).alias("_n"))
    return each.groupBy(*keys).agg(F.count(col).alias(out), F.sum("_n").alias(rows))


def active_owners(runs: DataFrame, programs: DataFrame) -> DataFrame:
    j = runs.select("program_id", "backend", "submitted_at").join(programs.select("program_id", "owner"), "program_id")
    j = j.withColumn("day", utc_date("submitted_at"))
    return distinct_values(j, ["backend", "day"], "owner", "owners", "runs").select(
        "backend", "day", "runs", "owners")


def daily_cycle(runs: DataFrame, period: float = 86_400.0, ks=(1, 2, 3)) -> DataFrame:
    """Strength and phase of the daily rhythm of run submissions per backend.

    Each submission is a unit signal at its time; harmonic k of the day gives
    the relative strength of a k-per-day cycle (1 = all runs at the same time
    of day) and the UTC hour of its first peak.
    """
    s = to_signal(runs.select("backend", epoch_seconds("submitted_at").alias("t"), F.lit(1.0).alias("one")), "one")
    h = harmonics(s, ["backend"], "t", "re", period, ks)
    peak = F.pmod(-F.col("phase") / (2 * 3.141592653589793), F.lit(1.0)) * (24.0 / F.col("k"))
    return h.select("backend", F.col("k").cast("int"), "re", "im", (F.col("magnitude") / F.col("rows")).alias("strength"),
                    "phase", peak.alias("peak_hour"), "rows")


def hourly_profile(runs: DataFrame) -> DataFrame:
    """Runs submitted per backend and UTC hour of day, as a 24-entry array with every hour present."""
    hour = F.floor(F.pmod(F.unix_micros("submitted_at"), F.lit(86_400_000_000)) / HOUR_US).cast("long")
    c = runs.groupBy("backend", hour.alias("hour")).agg(F.count(F.lit(1)).alias("runs"))
    dense = densify(c, ["backend"], "hour", ["runs"], 24, fill=0)
    arr = rows_to_vector(dense, ["backend"], "hour", "runs", out="runs_by_hour")
    return arr.select("backend", F.transform("runs_by_hour", lambda x: x.cast("long")).alias("runs_by_hour"),
                      F.aggregate("runs_by_hour", F.lit(0).cast("long"), lambda a, x: a + x).alias("runs"),
                      (F.array_position("runs_by_hour", F.array_max("runs_by_hour")) - 1).cast("int").alias("peak_hour"))


# ---------------------------------------------------------------- jobs over the service tables

def run_status_current(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Merge the status log into the run state table at ``path`` (a new one by default) and return each run's status."""
    table = RunStatusTable(spark, path or new_folder(spark, "run-status"))
    table.merge(read_table(spark, base, "run_log"))
    return table.read()


def run_durations(spark: SparkSession, base: str) -> DataFrame:
    return durations(read_table(spark, base, "run_log"))


def run_transition_check(spark: SparkSession, base: str) -> DataFrame:
    return transition_problems(read_table(spark, base, "run_log"))


def failure_reasons(spark: SparkSession, base: str) -> DataFrame:
    return failure_reasons_of(read_table(spark, base, "run_log"), read_table(spark, base, "runs"))


def failure_rate_by_backend_week(spark: SparkSession, base: str) -> DataFrame:
    return weekly_failure_rate(read_table(spark, base, "runs"), current_status(read_table(spark, base, "run_log")))


def orphan_runs(spark: SparkSession, base: str) -> DataFrame:
    raw = read_table(spark, base, "programs")
    return orphans(read_table(spark, base, "runs"), raw, valid_programs(raw))


def run_catalog(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write the run catalog to the managed table at ``path`` (a new one by default) and return it."""
    table = VersionedTable(spark, path or new_folder(spark, "run-catalog"))
    table.commit(run_catalog_of(spark, base))
    return table.read()


def backend_daily_usage(spark: SparkSession, base: str) -> DataFrame:
    return daily_usage(read_table(spark, base, "runs"), read_table(spark, base, "shots"))


def owner_usage(spark: SparkSession, base: str) -> DataFrame:
    progs = valid_programs(read_table(spark, base, "programs"))
    return usage_by_owner(progs, read_table(spark, base, "runs"), read_table(spark, base, "shots"))


def top_programs_by_runs(spark: SparkSession, base: str) -> DataFrame:
    progs = valid_programs(read_table(spark, base, "programs"))
    return top_programs(read_table(spark, base, "runs"), progs)


def owner_sessions(spark: SparkSession, base: str) -> DataFrame:
    progs = valid_programs(read_table(spark, base, "programs"))
    return sessions(read_table(spark, base, "runs"), progs)


def run_duration_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return duration_quantiles(durations(read_table(spark, base, "run_log")), read_table(spark, base, "runs"))


def queue_wait_by_hour_job(spark: SparkSession, base: str) -> DataFrame:
    """When queues are slow: waits per backend and hour of day, from the status log and the runs table."""
    return queue_wait_by_hour(durations(read_table(spark, base, "run_log")), read_table(spark, base, "runs"))


def submission_daily_cycle(spark: SparkSession, base: str) -> DataFrame:
    return daily_cycle(read_table(spark, base, "runs"))


def backend_hourly_profile(spark: SparkSession, base: str) -> DataFrame:
    return hourly_profile(read_table(spark, base, "runs"))


def daily_active_owners_approx(spark: SparkSession, base: str) -> DataFrame:
    progs = valid_programs(read_table(spark, base, "programs"))
    return active_owners(read_table(spark, base, "runs"), progs)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DAY = V.utc_day("submitted_at")
_LOG_LAST = """
log_last AS (SELECT run_id, status, logged_at, detail FROM log_d
             QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY seq DESC) = 1)"""

RUN_STATUS_CURRENT_SQL = V.sql([V.STATUS], """
SELECT run_id, status, logged_at, n_changes, queued_at, status IN ('done', 'failed', 'cancelled') AS terminal
FROM status_cur""")

RUN_CATALOG_SQL = V.sql([V.PROGRAMS, V.STATUS, V.CATALOG], "SELECT * FROM catalog")

RUN_DURATIONS_SQL = V.sql([V.STATUS], """
SELECT run_id, final_status, (epoch_us(r) - epoch_us(q)) / 1e6 AS wait_s, (epoch_us(fl) - epoch_us(r)) / 1e6 AS run_s,
       (epoch_us(fl) - epoch_us(q)) / 1e6 AS total_s
FROM (SELECT run_id, arg_max(status, seq) AS final_status, arg_max(logged_at, seq) AS fl,
             min_by(logged_at, seq) FILTER (WHERE status = 'queued') AS q,
             min_by(logged_at, seq) FILTER (WHERE status = 'running') AS r
      FROM log_d GROUP BY run_id)
WHERE final_status IN ('done', 'failed', 'cancelled')""")

RUN_TRANSITION_CHECK_SQL = V.sql([V.STATUS, """
h AS (SELECT run_id, string_agg(status, '>' ORDER BY seq) AS history,
             bool_or(status NOT IN ('queued', 'running', 'done', 'failed', 'cancelled')) AS unk,
             list(CAST(seq AS BIGINT) ORDER BY seq) AS seqs, count(*) AS n FROM log_d GROUP BY run_id),
b AS (SELECT run_id, coalesce(bool_or(logged_at < prev), false) AS back FROM (
        SELECT run_id, logged_at, lag(logged_at) OVER (PARTITION BY run_id ORDER BY seq) AS prev FROM log_d) GROUP BY run_id)"""], """
SELECT run_id, history, CASE WHEN unk THEN 'unknown_status' WHEN seqs <> generate_series(1, n) THEN 'seq_gap'
                             ELSE 'bad_order' END AS problem
FROM h JOIN b USING (run_id)
WHERE unk OR seqs <> generate_series(1, n) OR back
   OR history NOT IN ('queued', 'queued>running', 'queued>cancelled', 'queued>running>done', 'queued>running>failed',
                      'queued>running>cancelled')""")

FAILURE_REASONS_SQL = V.sql([V.STATUS, _LOG_LAST, f"""
f AS (SELECT run_id, CASE WHEN coalesce(rs, '') = '' THEN 'unknown' ELSE rs END AS reason FROM (
        SELECT run_id, regexp_replace(lower({V.trimmed("string_split_regex(detail, '\\r\\n|\\r|\\n')[1]")}), '[0-9]+', '#', 'g') AS rs
        FROM log_last WHERE status = 'failed'))"""], """
SELECT r.backend, f.reason, count(*) AS failures, count(*) / sum(count(*)) OVER (PARTITION BY r.backend) AS share
FROM f LEFT JOIN runs r USING (run_id) GROUP BY r.backend, f.reason""")

FAILURE_RATE_BY_BACKEND_WEEK_SQL = V.sql([V.STATUS], f"""
SELECT backend, {V.monday(_DAY)} AS week_start, count(*) AS finished, count(*) FILTER (WHERE s.status = 'failed') AS failed,
       count(*) FILTER (WHERE s.status = 'failed') / count(*) AS failure_rate
FROM runs r JOIN status_cur s USING (run_id) WHERE s.status IN ('done', 'failed') GROUP BY 1, 2""")

ORPHAN_RUNS_SQL = V.sql([V.PROGRAMS], """
SELECT run_id, program_id,
       CASE WHEN program_id IN (SELECT program_id FROM programs) THEN 'invalid_program' ELSE 'missing_program' END AS problem
FROM runs WHERE program_id NOT IN (SELECT program_id FROM prog_valid)""")

BACKEND_DAILY_USAGE_SQL = V.sql([f"""
sub AS (SELECT backend, {_DAY} AS day, count(*) AS runs, coalesce(sum(shots), 0) AS req FROM runs GROUP BY 1, 2),
rec AS (SELECT r.backend, {V.utc_day("s.measured_at")} AS day, count(*) AS n
        FROM (SELECT DISTINCT run_id, shot, measured_at FROM shots) s JOIN runs r USING (run_id) GROUP BY 1, 2)"""], """
SELECT coalesce(sub.backend, rec.backend) AS backend, coalesce(sub.day, rec.day) AS day, coalesce(runs, 0) AS runs,
       CAST(coalesce(req, 0) AS BIGINT) AS shots_requested, coalesce(n, 0) AS shots_recorded
FROM sub FULL JOIN rec ON sub.backend = rec.backend AND sub.day = rec.day""")

OWNER_USAGE_SQL = V.sql([V.PROGRAMS, """
sh AS (SELECT run_id, count(*) AS n FROM (SELECT DISTINCT run_id, shot FROM shots) GROUP BY run_id),
byrun AS (SELECT p.owner, count(*) AS runs, coalesce(sum(sh.n), 0) AS shots
          FROM runs r JOIN prog_valid p USING (program_id) LEFT JOIN sh USING (run_id) GROUP BY p.owner),
byprog AS (SELECT owner, count(*) AS programs FROM prog_valid GROUP BY owner)"""], """
SELECT p.owner, p.programs, coalesce(b.runs, 0) AS runs, CAST(coalesce(b.shots, 0) AS BIGINT) AS shots
FROM byprog p LEFT JOIN byrun b ON p.owner IS NOT DISTINCT FROM b.owner""")

TOP_PROGRAMS_BY_RUNS_SQL = V.sql([V.PROGRAMS], """
SELECT CAST(row_number() OVER (ORDER BY runs DESC, program_id) AS INTEGER) AS rank, program_id, owner, runs
FROM (SELECT program_id, count(*) AS runs FROM runs GROUP BY program_id) JOIN prog_valid USING (program_id)
ORDER BY rank LIMIT 100""")

OWNER_SESSIONS_SQL = V.sql([V.PROGRAMS, """
o AS (SELECT p.owner, r.run_id, r.submitted_at FROM runs r JOIN prog_valid p USING (program_id) WHERE p.owner IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(submitted_at) OVER w IS NULL
                       OR epoch_us(submitted_at) - epoch_us(lag(submitted_at) OVER w) > 1800000000 THEN 1 ELSE 0 END AS st
      FROM o WINDOW w AS (PARTITION BY owner ORDER BY submitted_at, run_id)),
s AS (SELECT *, sum(st) OVER (PARTITION BY owner ORDER BY submitted_at, run_id ROWS UNBOUNDED PRECEDING) AS session FROM g)"""], """
SELECT owner, CAST(session AS INTEGER) AS session, min(submitted_at) AS started_at, max(submitted_at) AS ended_at,
       count(*) AS runs FROM s GROUP BY owner, session""")

DAILY_ACTIVE_OWNERS_SQL = V.sql([V.PROGRAMS], f"""
SELECT backend, {V.utc_day("r.submitted_at")} AS day, count(*) AS runs, count(DISTINCT p.owner) AS owners
FROM runs r JOIN prog_valid p USING (program_id) GROUP BY 1, 2""")

SUBMISSION_DAILY_CYCLE_SQL = """
WITH h AS (SELECT backend, k, sum(cos(2 * pi() * k * t / 86400.0)) AS re, -sum(sin(2 * pi() * k * t / 86400.0)) AS im,
                  count(*) AS n
           FROM (SELECT backend, epoch_us(submitted_at) / 1e6 AS t FROM runs), (SELECT unnest([1, 2, 3]) AS k)
           GROUP BY ALL)
SELECT backend, CAST(k AS INTEGER) AS k, re, im, sqrt(re * re + im * im) / n AS strength, atan2(im, re) AS phase,
       (((-atan2(im, re) / (2 * pi())) % 1.0 + 1.0) % 1.0) * 24.0 / k AS peak_hour, n AS rows FROM h"""

BACKEND_HOURLY_PROFILE_SQL = """
WITH c AS (SELECT backend, CAST(floor((epoch_us(submitted_at) % 86400000000) / 3600000000) AS BIGINT) AS hour,
                  count(*) AS n FROM runs GROUP BY ALL),
grid AS (SELECT b.backend, h.hour FROM (SELECT DISTINCT backend FROM runs) b, (SELECT unnest(range(24)) AS hour) h),
d AS (SELECT g.backend, g.hour, coalesce(c.n, 0) AS n FROM grid g LEFT JOIN c USING (backend, hour))
SELECT backend, list(n ORDER BY hour) AS runs_by_hour, sum(n) AS runs,
       CAST(arg_min(hour, -n * 100 + hour) AS INTEGER) AS peak_hour FROM d GROUP BY backend"""
