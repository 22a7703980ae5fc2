"""How hardware backends are doing: utilization, calibration age, drift inside runs, fidelity, and where to run what."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ketframe.functions.timeutil import utc_date
from ketframe.operators.linalg import cut_lineage
from ketframe.plans import reference_views as V
from ketframe.plans.calibration import calibration_at_submit, clean_calibrations, expected_results
from ketframe.plans.circuits import depth, runnable
from ketframe.plans.outcomes import counts_from_shots
from ketframe.plans.runs import run_catalog_of
from ketframe.plans.states import finals, ideal_per_program
from ketframe.sources.programs import valid_programs
from ketframe.sources.runlog import TERMINAL, normalized_log
from ketframe.sources.shots import valid_shots
from ketframe.sources.tables import read_table, spread_rows

HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US


def staleness(asof: DataFrame, catalog: DataFrame, limit_hours: float = 24.0) -> DataFrame:
    """Hours between a run's submission and the calibration of each measured qubit, and whether the oldest is too old."""
    j = asof.select("run_id", "bit", "qubit", "measured_at").join(catalog.select("run_id", "submitted_at"), "run_id")
    age = (F.unix_micros("submitted_at") - F.unix_micros("measured_at")) / HOUR_US
    oldest = F.max("age_hours").over(Window.partitionBy("run_id"))  # at most one row per qubit of the run
    return j.select("run_id", "bit", "qubit", age.alias("age_hours")).withColumn("oldest_hours", oldest).withColumn(
        "stale", F.col("oldest_hours") > limit_hours)


def execution_times(run_log: DataFrame) -> DataFrame:
    """``(run_id, s, e)`` in microseconds for finished runs: from the first 'running' row up to the final row."""
    g = normalized_log(run_log).groupBy("run_id").agg(
        F.max(F.struct("seq", "status", "logged_at")).alias("last"),
        F.min(F.when(F.col("status") == "running", F.struct("seq", "logged_at"))).alias("first"))
    g = g.filter(F.col("last.status").isin(*TERMINAL)).select(
        "run_id", F.unix_micros("first.logged_at").alias("s"), F.unix_micros("last.logged_at").alias("e"))
    return g.filter(F.col("e") > F.col("s"))


def utilization(run_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Executing runs, their seconds, busy seconds and the peak of parallel runs per backend and UTC day.

    Executions are cut at full hours, so the running count of a busy backend is taken hour by hour, in as many tasks.
    """
    x = execution_times(run_log).join(runs.select("run_id", "backend"), "run_id")
    first = F.floor(F.col("s") / HOUR_US)
    x = x.withColumn("hour", F.explode(F.sequence(first, F.floor((F.col("e") - 1) / HOUR_US))))
    x = x.select("backend", "hour", F.greatest("s", F.col("hour") * HOUR_US).alias("a"),
                 F.least("e", (F.col("hour") + 1) * HOUR_US).alias("b"),
                 ((F.col("hour") == first) | (F.col("hour") % 24 == 0)).cast("long").alias("enters"))
    ends = F.explode(F.array(
        F.struct(F.col("a").alias("t"), F.lit(1).alias("step"), "enters", (F.col("b") - F.col("a")).alias("us")),
        F.struct(F.col("b").alias("t"), F.lit(-1).alias("step"), F.lit(0).cast("long").alias("enters"), F.lit(0).cast("long").alias("us"))))
    t = x.select("backend", "hour", ends.alias("x")).groupBy("backend", "hour", "x.t").agg(
        F.sum("x.step").alias("step"), F.sum("x.enters").alias("enters"), F.sum("x.us").alias("us"))
    w = Window.partitionBy("backend", "hour").orderBy("t")
    t = t.withColumn("level", F.sum("step").over(w)).withColumn("next", F.lead("t").over(w))
    day = F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int"))
    return t.groupBy("backend", day.alias("day")).agg(
        F.sum("enters").alias("runs"), (F.sum("us") / 1e6).alias("run_s"),
        (F.sum(F.when(F.col("level") > 0, F.col("next") - F.col("t")).otherwise(0)) / 1e6).alias("busy_s"),
        F.max("level").alias("peak"))


def drift_within_runs(shots: DataFrame, table: DataFrame | None = None) -> DataFrame:
    """Distance between the outcome shares of each run's first and second half of shots, by time and shot number.

    A shot's place is its place within its second plus the shots of the seconds before, so that a run's shots are
    never sorted in one task. ``table`` is what ``shots`` were taken from, if counting them is dear.
    """
    s = shots.select("run_id", "shot", "outcome", "measured_at",
                     F.floor(F.unix_micros("measured_at") / 1_000_000).alias("second"))
    s = spread_rows(s, "run_id", "second", of=table)  # for both the counts and the order within a second
    per_second = s.groupBy("run_id", "second").agg(F.count("*").alias("_n"))
    run = Window.partitionBy("run_id")
    before = F.sum("_n").over(run.orderBy("second")) - F.col("_n")
    per_second = per_second.select("run_id", "second", before.alias("_before"), F.sum("_n").over(run).alias("n"))
    place = F.row_number().over(Window.partitionBy("run_id", "second").orderBy("measured_at", "shot"))
    placed = s.withColumn("_place", place).join(per_second.filter("n > 1"), ["run_id", "second"])
    early = F.col("_before") + F.col("_place") <= F.floor(F.col("n") / 2)
    c = placed.groupBy("run_id", "n", "outcome").agg(F.count_if(early).alias("a"), F.count_if(~early).alias("b"))
    first, second = F.floor(F.col("n") / 2), F.col("n") - F.floor(F.col("n") / 2)
    gap = F.col("a") * F.sqrt(second / first) - F.col("b") * F.sqrt(first / second)
    return c.groupBy("run_id", F.col("n").alias("shots")).agg(
        F.count("*").alias("outcomes"), (F.sum(F.abs(F.col("a") / first - F.col("b") / second)) / 2).alias("tvd"),
        F.sum(gap * gap / (F.col("a") + F.col("b"))).alias("chi2"))


def run_signals(counts: DataFrame, catalog: DataFrame, ideal: DataFrame) -> DataFrame:
    """``run_id, program_id, backend, x, y`` per hardware run with an ideal that isn't flat: the ideal and the observed signal.

    A signal is how much shares, weighted by the ideal probabilities, exceed a flat distribution.
    """
    flat = F.pow(F.lit(2.0), -F.col("width"))
    x = ideal.groupBy("program_id", "width").agg(F.sum(F.col("p") * F.col("p")).alias("_pp")).select(
        "program_id", flat.alias("flat"), (F.col("_pp") - flat).alias("x")).filter(F.col("x") / F.col("flat") > 1e-6)
    runs = catalog.filter(F.col("kind") == "hardware").select("run_id", "program_id", "backend").join(x, "program_id")
    hits = counts.join(runs, "run_id").join(ideal.select("program_id", "outcome", "p"), ["program_id", "outcome"], "left")
    y = hits.groupBy("run_id", "program_id", "backend", "flat", "x").agg(F.sum(F.col("share") * F.coalesce("p", F.lit(0.0))).alias("_sp"))
    return y.select("run_id", "program_id", "backend", "x", (F.col("_sp") - F.col("flat")).alias("y"))


def signal_by_depth(counts: DataFrame, catalog: DataFrame, ideal: DataFrame, depths: DataFrame) -> DataFrame:
    """Share of the ideal signal left per hardware backend and two-qubit depth, as a least-squares slope over runs."""
    y = run_signals(counts, catalog, ideal)
    d = y.join(depths.select("program_id", "two_qubit_depth"), "program_id", "left")
    return d.groupBy("backend", F.coalesce("two_qubit_depth", F.lit(0)).alias("depth")).agg(
        F.count("*").alias("runs"), (F.sum(F.col("x") * F.col("y")) / F.sum(F.col("x") * F.col("x"))).alias("fidelity"))


def agreement_of_repeats(counts: DataFrame, catalog: DataFrame) -> DataFrame:
    """How far each hardware run is from the other runs of its program on its backend, taken together.

    Outcomes that only the others have enter through totals, so a run isn't joined with all outcomes of its program.
    """
    group = ["program_id", "backend"]
    rows = cut_lineage(counts.select("run_id", "outcome", "shots").join(
        catalog.where("kind = 'hardware'").select("run_id", *group), "run_id"))
    pooled = rows.groupBy(*group, "outcome").agg(F.sum("shots").alias("pool"))
    sizes = rows.groupBy("run_id", *group).agg(F.sum("shots").alias("own"))
    totals = sizes.groupBy(*group).agg(F.sum("own").alias("all"), (F.count("*") - 1).alias("siblings")).where("siblings > 0").join(
        pooled.groupBy(*group).agg(F.count("*").alias("outcomes")), group)
    runs = sizes.join(totals, group).select("run_id", "siblings", "outcomes", "own", (F.col("all") - F.col("own")).alias("others"))
    each = rows.join(pooled, [*group, "outcome"]).select("run_id", F.col("shots").alias("a"), (F.col("pool") - F.col("shots")).alias("b")).join(runs, "run_id")
    gap = F.col("a") * F.sqrt(F.col("others") / F.col("own")) - F.col("b") * F.sqrt(F.col("own") / F.col("others"))
    g = each.groupBy("run_id", "siblings", "outcomes", "own", "others").agg(
        F.sum(F.abs(F.col("a") * F.col("others").cast("double") - F.col("b") * F.col("own").cast("double"))).alias("apart"),
        F.sum(gap * gap / (F.col("a") + F.col("b"))).alias("chi2"), F.sum("b").alias("met"))
    rest = F.col("others") - F.col("met")  # shots of the others with outcomes that the run never gave
    return g.select("run_id", "siblings", F.col("own").alias("shots"), "outcomes", ((F.col("apart") + rest * F.col("own")) / (2.0 * F.col("own") * F.col("others"))).alias("tvd"),
                    (F.col("chi2") + rest * F.col("own") / F.col("others")).alias("chi2"))


def backend_ranking(programs: DataFrame, cal: DataFrame) -> DataFrame:
    """Backends that can hold each program, by the chance that every measured qubit is read without error."""
    c = clean_calibrations(cal).groupBy("backend", "qubit").agg(F.max(F.struct("measured_at", "p01", "p10")).alias("c"))
    width = cal.groupBy("backend").agg((F.max("qubit") + 1).alias("_width"))
    c = c.join(width, "backend").select("backend", "qubit", "_width", (1 - (F.col("c.p01") + F.col("c.p10")) / 2).alias("right"))
    bits = programs.select("program_id", "qubits", "width", F.explode("measurements").alias("qubit"))
    held = bits.join(c, "qubit").filter(F.col("_width") >= F.col("qubits")).groupBy("program_id", "backend", "width").agg(
        F.count("*").alias("_n"), F.product("right").alias("success")).filter(F.col("_n") == F.col("width"))
    rank = F.row_number().over(Window.partitionBy("program_id").orderBy(F.desc("success"), "backend"))
    return held.select("program_id", "backend", "success", rank.alias("rank"))


# ---------------------------------------------------------------- jobs over the service tables

def calibration_staleness(spark: SparkSession, base: str) -> DataFrame:
    cat = cut_lineage(run_catalog_of(spark, base))
    return staleness(calibration_at_submit(cat, read_table(spark, base, "calibrations")), cat)


def backend_utilization(spark: SparkSession, base: str) -> DataFrame:
    return utilization(read_table(spark, base, "run_log"), read_table(spark, base, "runs"))


def shot_drift_within_run(spark: SparkSession, base: str) -> DataFrame:
    hardware = cut_lineage(run_catalog_of(spark, base).filter(F.col("kind") == "hardware").select("run_id", "width"))
    shots = read_table(spark, base, "shots")
    return drift_within_runs(valid_shots(shots, hardware), shots)


def fidelity_by_depth(spark: SparkSession, base: str) -> DataFrame:
    cat = cut_lineage(run_catalog_of(spark, base))
    ideal = cut_lineage(ideal_per_program(cut_lineage(finals(read_table(spark, base, "amplitudes"))), cat))
    depths = depth(runnable(spark, base), valid_programs(read_table(spark, base, "programs")))
    return signal_by_depth(counts_from_shots(read_table(spark, base, "shots"), cat), cat, ideal, depths)


def expected_hardware_results(spark: SparkSession, base: str) -> DataFrame:
    """What every backend that can hold a program would report for it."""
    catalog = cut_lineage(run_catalog_of(spark, base))
    programs = cut_lineage(valid_programs(read_table(spark, base, "programs")).select("program_id", "qubits", "measurements", "width"))
    cal = read_table(spark, base, "calibrations")
    ideal = cut_lineage(ideal_per_program(cut_lineage(finals(read_table(spark, base, "amplitudes"))), catalog).select("program_id", "outcome", "p"))
    return expected_results(ideal, programs, backend_ranking(programs, cal).select("program_id", "backend"), cal)


def repeat_run_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Each hardware run against the other runs of the same program on the same backend."""
    catalog = cut_lineage(run_catalog_of(spark, base))
    return agreement_of_repeats(counts_from_shots(read_table(spark, base, "shots"), catalog), catalog)


def program_backend_ranking(spark: SparkSession, base: str) -> DataFrame:
    return backend_ranking(valid_programs(read_table(spark, base, "programs")), read_table(spark, base, "calibrations"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CALIBRATION_STALENESS_SQL = V.sql([V.PROGRAMS, V.STATUS, V.CATALOG, V.CALIBRATIONS, """
bits AS (SELECT run_id, backend, submitted_at AS t, measurements, unnest(generate_series(0, width - 1)) AS bit
         FROM catalog WHERE kind = 'hardware'),
ages AS (SELECT b.run_id, CAST(b.bit AS INTEGER) AS bit, b.measurements[b.bit + 1] AS qubit,
                (SELECT min(epoch_us(b.t) - epoch_us(c.measured_at)) / 3.6e9 FROM cal c
                 WHERE c.backend = b.backend AND c.qubit = b.measurements[b.bit + 1] AND c.measured_at <= b.t) AS age_hours FROM bits b)"""], """
SELECT *, max(age_hours) OVER (PARTITION BY run_id) AS oldest_hours, max(age_hours) OVER (PARTITION BY run_id) > 24 AS stale FROM ages""")

BACKEND_UTILIZATION_SQL = V.sql([V.STATUS, """
times AS (SELECT run_id, arg_max(status, seq) AS st, epoch_us(arg_max(logged_at, seq)) AS e,
                 epoch_us(min_by(logged_at, seq) FILTER (WHERE status = 'running')) AS s FROM log_d GROUP BY run_id),
parts AS (SELECT backend, run_id, s, e, unnest(range(s // 86400000000, (e - 1) // 86400000000 + 1)) AS d
          FROM times JOIN runs USING (run_id) WHERE st IN ('done', 'failed', 'cancelled') AND e > s),
cut AS (SELECT backend, run_id, d, greatest(s, d * 86400000000) AS a, least(e, (d + 1) * 86400000000) AS b FROM parts),
reach AS (SELECT *, max(b) OVER (PARTITION BY backend, d ORDER BY a, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM cut),
par AS (SELECT x.backend, x.d, x.run_id, count(*) AS n FROM cut x JOIN cut y ON x.backend = y.backend AND x.d = y.d AND y.a <= x.a AND y.b > x.a
        GROUP BY ALL)"""], """
SELECT r.backend, DATE '1970-01-01' + CAST(r.d AS INTEGER) AS day, count(*) AS runs, sum(b - a) / 1e6 AS run_s,
       sum(greatest(0, b - greatest(a, coalesce(seen, a)))) / 1e6 AS busy_s, max(par.n) AS peak
FROM reach r JOIN par USING (backend, d, run_id) GROUP BY r.backend, r.d""")

SHOT_DRIFT_WITHIN_RUN_SQL = V.sql([V.PROGRAMS, V.STATUS, V.CATALOG, V.SHOTS, """
o AS (SELECT s.run_id, s.outcome, row_number() OVER (PARTITION BY s.run_id ORDER BY s.measured_at, s.shot) AS i,
             count(*) OVER (PARTITION BY s.run_id) AS n FROM valid_shots s JOIN catalog c USING (run_id) WHERE c.kind = 'hardware'),
h AS (SELECT run_id, n, n // 2 AS fa, n - n // 2 AS fb, outcome, count(*) FILTER (WHERE i <= n // 2) AS a,
             count(*) FILTER (WHERE i > n // 2) AS b FROM o WHERE n > 1 GROUP BY ALL)"""], """
SELECT run_id, n AS shots, count(*) AS outcomes, sum(abs(a / fa - b / fb)) / 2 AS tvd,
       sum(pow(a * sqrt(fb / fa) - b * sqrt(fa / fb), 2) / (a + b)) AS chi2 FROM h GROUP BY run_id, n""")

PROGRAM_BACKEND_RANKING_SQL = V.sql([V.PROGRAMS, V.CALIBRATIONS, """
latest AS (SELECT backend, qubit, 1 - (arg_max(p01, measured_at) + arg_max(p10, measured_at)) / 2 AS ok FROM cal GROUP BY ALL),
room AS (SELECT backend, max(qubit) + 1 AS size FROM cal GROUP BY backend),
m AS (SELECT program_id, qubits, width, unnest(measurements) AS qubit FROM prog_valid),
fit AS (SELECT m.program_id, l.backend, product(l.ok) AS success FROM m JOIN latest l USING (qubit) JOIN room USING (backend)
        WHERE room.size >= m.qubits GROUP BY m.program_id, l.backend, m.width HAVING count(*) = m.width)"""], """
SELECT *, CAST(row_number() OVER (PARTITION BY program_id ORDER BY success DESC, backend) AS INTEGER) AS rank FROM fit""")

REPEAT_RUN_AGREEMENT_SQL = V.sql([V.PROGRAMS, V.STATUS, V.CATALOG, V.SHOTS, """
h AS (SELECT c.run_id, c.outcome, c.shots, t.program_id, t.backend FROM counts c JOIN catalog t USING (run_id) WHERE t.kind = 'hardware'),
r AS (SELECT run_id, program_id, backend, sum(shots) AS own FROM h GROUP BY ALL),
pairs AS (SELECT a.run_id, a.own, count(*) AS siblings, sum(b.own) AS others FROM r a JOIN r b
          ON a.program_id = b.program_id AND a.backend = b.backend AND a.run_id <> b.run_id GROUP BY ALL),
pool AS (SELECT program_id, backend, outcome, sum(shots) AS pool FROM h GROUP BY ALL),
x AS (SELECT p.*, o.outcome, coalesce(h.shots, 0) AS a, o.pool - coalesce(h.shots, 0) AS b FROM pairs p JOIN r USING (run_id) JOIN pool o USING (program_id, backend)
      LEFT JOIN h ON h.run_id = p.run_id AND h.outcome = o.outcome)"""], """
SELECT run_id, siblings, CAST(own AS BIGINT) AS shots, count(*) AS outcomes, sum(abs(a * others - b * own)) / (2 * own * others) AS tvd,
       sum(pow(a * sqrt(others / own) - b * sqrt(own / others), 2) / (a + b)) AS chi2 FROM x GROUP BY run_id, siblings, own, others""")
