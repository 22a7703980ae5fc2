"""Hardware calibration: as-of lookup, daily summaries, outliers, gaps, drift and mitigation.

The calibration table is a fixed-size dimension (a few sweeps per backend
per day, whatever the volume of runs and shots).  The as-of lookup turns it
into validity intervals cut by UTC day, so runs find their calibration with
an equi-join on ``(backend, qubit, day)`` plus a range check; that interval
table grows with qubits times days only and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ketframe.functions import bits as B
from ketframe.functions.timeutil import epoch_seconds, utc_date, week_start
from ketframe.operators.flags import distribution_report, missing_members
from ketframe.operators.linalg import cut_lineage
from ketframe.operators.reshape import cells_to_matrix, matrix_lookup, vector_to_rows
from ketframe.operators.signals import harmonics
from ketframe.plans import reference_views as V
from ketframe.plans.outcomes import counts_from_shots
from ketframe.plans.runs import run_catalog_of
from ketframe.plans.states import comparison_inputs, ideal_per_program
from ketframe.sources.tables import read_table

CAL_COLUMNS = ["backend", "qubit", "measured_at", "p01", "p10", "t1_us", "t2_us"]


def clean_calibrations(cal: DataFrame) -> DataFrame:
    """Copies of a (backend, measured_at, qubit) row once."""
    return cal.select(*CAL_COLUMNS).dropDuplicates(["backend", "qubit", "measured_at"])


def _intervals(cal: DataFrame, horizon_day) -> DataFrame:
    w = Window.partitionBy("backend", "qubit").orderBy("measured_at")
    c = clean_calibrations(cal).withColumn("_next", F.lead("measured_at").over(w))
    end_day = F.coalesce(utc_date("_next"), F.greatest(utc_date("measured_at"), F.lit(horizon_day)))
    return c.withColumn("day", F.explode(F.sequence(utc_date("measured_at"), end_day)))


def asof(hw_bits: DataFrame, cal: DataFrame) -> DataFrame:
    """For rows ``(backend, qubit, t, ...)`` the latest calibration at or before ``t``."""
    horizon = hw_bits.agg(F.max(utc_date("t"))).first()[0]
    iv = _intervals(cal, horizon)
    left = hw_bits.withColumn("day", utc_date("t"))
    cond = ((left["backend"] == iv["backend"]) & (left["qubit"] == iv["qubit"]) & (left["day"] == iv["day"])
            & (iv["measured_at"] <= left["t"]) & (iv["_next"].isNull() | (left["t"] < iv["_next"])))
    # the intervals grow with qubits times days, so the join side is left to adaptive execution, which
    # broadcasts it only when it is small at runtime and otherwise splits skewed days of the left side
    j = left.join(iv, cond, "left")
    return j.select(left["*"], *[iv[c] for c in ("measured_at", "p01", "p10", "t1_us", "t2_us")]).drop("day")


def run_bits(catalog: DataFrame) -> DataFrame:
    hw = catalog.filter(F.col("kind") == "hardware")
    hw = hw.select("run_id", "backend", F.col("submitted_at").alias("t"), "measurements")
    return vector_to_rows(hw, ["run_id", "backend", "t"], "measurements", idx="bit", value="qubit")


def calibration_at_submit(catalog: DataFrame, cal: DataFrame) -> DataFrame:
    # the bits are read twice (horizon and join); materialize them so the catalog is built once
    a = asof(cut_lineage(run_bits(catalog)), cal)
    return a.select("run_id", F.col("bit").cast("int"), F.col("qubit").cast("int"), "measured_at", "p01", "p10",
                    "t1_us", "t2_us")


def daily(cal: DataFrame) -> DataFrame:
    c = clean_calibrations(cal)
    return c.groupBy("backend", "qubit", utc_date("measured_at").alias("day")).agg(
        F.count(F.lit(1)).alias("sweeps"), F.avg("p01").alias("p01_mean"), F.avg("p10").alias("p10_mean"),
        F.avg("t1_us").alias("t1_mean"), F.avg("t2_us").alias("t2_mean"),
        F.greatest(F.max("p01"), F.max("p10")).alias("p_max"))


def outliers(cal: DataFrame, factor: float = 3.0, ceiling: float = 0.25) -> DataFrame:
    c = clean_calibrations(cal)
    med = c.groupBy("backend", "qubit").agg(F.median("p01").alias("p01_median"), F.median("p10").alias("p10_median"))
    j = c.join(med, ["backend", "qubit"])
    bad = ((F.col("p01") > factor * F.col("p01_median")) | (F.col("p10") > factor * F.col("p10_median"))
           | (F.col("p01") > ceiling) | (F.col("p10") > ceiling))
    return j.filter(bad).select("backend", "qubit", "measured_at", "p01", "p10", "p01_median", "p10_median")


def missing_qubits(cal: DataFrame) -> DataFrame:
    width = cal.groupBy("backend").agg((F.max("qubit") + 1).alias("_w"))
    days = cal.select("backend", "qubit", utc_date("measured_at").alias("day")).join(width, "backend")
    m = missing_members(days, ["backend", "day"], "qubit", "_w")
    return (m.select("backend", "day", F.transform("missing", lambda q: q.cast("int")).alias("missing"))
            .filter(F.size("missing") > 0))


def cycles(cal: DataFrame, period: float = 2_592_000.0, ks=(1, 2, 3)) -> DataFrame:
    c = clean_calibrations(cal)
    # each qubit's mean is a partial aggregate joined back (null-safe), not a window holding a qubit's history
    mean = c.groupBy("backend", "qubit").agg(F.avg("p01").alias("_m"))
    on = c["backend"].eqNullSafe(mean["backend"]) & c["qubit"].eqNullSafe(mean["qubit"])
    c = c.join(mean, on).select(c["*"], (c["p01"] - mean["_m"]).alias("_d"))
    h = harmonics(c, ["backend", "qubit"], epoch_seconds("measured_at"), "_d", period, ks)
    return h.select("backend", "qubit", F.col("k").cast("int"), "re", "im",
                    (F.col("magnitude") / F.col("rows")).alias("magnitude"), "phase", "rows")


def fidelity_trend(cal: DataFrame) -> DataFrame:
    c = clean_calibrations(cal).withColumn("_f", 1 - (F.col("p01") + F.col("p10")) / 2)
    g = c.groupBy("backend", week_start(utc_date("measured_at")).alias("week_start")).agg(
        F.avg("_f").alias("fidelity"), F.min(F.struct("_f", "qubit")).alias("_w"), F.count(F.lit(1)).alias("rows"))
    return g.select("backend", "week_start", "fidelity", F.col("_w._f").alias("worst"),
                    F.col("_w.qubit").alias("worst_qubit"), "rows")


def drift_forecast(cal: DataFrame, half_life_days: float = 5.0) -> DataFrame:
    """Next-day p01 and p10 per hardware qubit from a weighted least-squares line over its history.

    Daily means are fitted against the day; a day weighs half as much as one
    ``half_life_days`` later.  The forecast is the line at the day after the
    last one, kept within [0, 1].  With one day of history the forecast is
    that day's mean.
    """
    d = daily(cal).withColumn("_day", F.datediff("day", F.lit("1970-01-01")))
    last = d.groupBy("backend", "qubit").agg(F.max("_day").alias("_last"))
    d = d.join(last, ["backend", "qubit"]).withColumn("x", (F.col("_day") - F.col("_last")).cast("double"))
    w, x = F.pow(F.lit(0.5), -F.col("x") / half_life_days), F.col("x")
    aggs = [F.count("p01_mean").alias("days")]
    for y in ("p01_mean", "p10_mean"):
        wy = F.when(F.col(y).isNotNull(), w)
        aggs += [F.sum(v).alias(f"{y}_{n}") for n, v in (("w", wy), ("x", wy * x), ("xx", wy * x * x), ("y", wy * F.col(y)), ("xy", wy * x * F.col(y)))]
    g = d.groupBy("backend", "qubit", "_last").agg(*aggs)
    out = []
    for y, name in (("p01_mean", "p01_forecast"), ("p10_mean", "p10_forecast")):
        sw, sx, sxx, sy, sxy = (F.col(f"{y}_{n}") for n in ("w", "x", "xx", "y", "xy"))
        den = sw * sxx - sx * sx
        slope = F.when(den > 1e-12 * sw * sw, (sw * sxy - sx * sy) / den).otherwise(0.0)
        out.append(F.least(F.greatest((sy - slope * sx) / sw + slope, F.lit(0.0)), F.lit(1.0)).alias(name))
    return g.select("backend", "qubit", F.date_from_unix_date("_last").alias("last_day"),
                    F.date_from_unix_date(F.col("_last") + 1).alias("forecast_day"), "days", *out)


def alerts(forecast: DataFrame, cal: DataFrame, ceiling: float = 0.1, factor: float = 2.0) -> DataFrame:
    """Qubits to service: a forecast readout error above ``ceiling``, or above ``factor`` times its median.

    ``forecast`` is :func:`drift_forecast`'s output; the medians are over each
    qubit's whole calibration history, copies once.  ``reason`` is
    'above_ceiling' when either rate passes the ceiling, else 'jump'.
    """
    med = clean_calibrations(cal).groupBy("backend", "qubit").agg(
        F.median("p01").alias("p01_median"), F.median("p10").alias("p10_median"))
    j = forecast.join(med, ["backend", "qubit"])
    f01, f10 = F.col("p01_forecast"), F.col("p10_forecast")
    reason = (F.when((f01 > ceiling) | (f10 > ceiling), "above_ceiling")
              .when((f01 > factor * F.col("p01_median")) | (f10 > factor * F.col("p10_median")), "jump"))
    return (j.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("backend", "qubit", "forecast_day", "p01_forecast", "p10_forecast", "p01_median", "p10_median",
                    "reason"))


def through_bits(v: DataFrame, factors: DataFrame, bits_per_step: int = 2, task_rows: int = 500_000) -> DataFrame:
    """Vectors ``(run_id, outcome, v)`` times the tensor product of their runs' 2x2 matrices, one per bit.

    ``factors`` has ``run_id, width, bit`` and the entries ``i00, i01, i10, i11``, row first; it is read at every step.
    Each step brings the entries that differ only in ``bits_per_step`` bits into one row, multiplies them by the matrices of
    those bits and gives each product a row again.  Runs are dealt into tasks that end with about ``task_rows`` entries, as
    results are dense, and stay there for several steps.
    """
    size = factors.agg(F.max("width").alias("width"), F.sum(F.when(F.col("bit") == 0, F.pow(F.lit(2.0), "width"))).alias("entries")).first()
    max_w = size["width"] or 0
    tasks = max(int(min((size["entries"] or 0) / task_rows, 20_000)) + 1, v.sparkSession.sparkContext.defaultParallelism)
    for step, j0 in enumerate(range(0, max_w, bits_per_step)):
        chunk = list(range(j0, min(j0 + bits_per_step, max_w)))
        if step % 3 == 0:
            v = (cut_lineage(v) if step else v).repartition(tasks, "run_id")
        names = {(j, t, g): f"_m{j}_{t}{g}" for j in chunk for t in (0, 1) for g in (0, 1)}
        per_run = factors.filter(F.col("bit").isin(chunk)).groupBy("run_id").agg(
            *[F.max(F.when(F.col("bit") == j, F.col(f"i{t}{g}"))).alias(n) for (j, t, g), n in names.items()])
        settings = {s: sum((s >> m & 1) << j for m, j in enumerate(chunk)) for s in range(2 ** len(chunk))}
        cleared = B.clear("outcome", chunk)
        rows = v.groupBy("run_id", cleared.alias("_rest")).agg(
            *[F.sum(F.when(F.col("outcome") - cleared == bits, F.col("v")).otherwise(0.0)).alias(f"_v{s}") for s, bits in settings.items()])
        rows = rows.join(per_run.repartition(tasks, "run_id").hint("shuffle_hash"), "run_id", "left")

        def product(t: int) -> Column:
            total = F.lit(0.0)
            for s in settings:
                term = F.col(f"_v{s}")
                for m, j in enumerate(chunk):  # a run without this bit keeps its entries
                    to, of = t >> m & 1, s >> m & 1
                    term = term * F.coalesce(F.col(names[j, to, of]), F.lit(float(to == of)))
                total = total + term
            return total

        products = F.array(*[F.struct((F.col("_rest") + bits).alias("outcome"), product(s).alias("v")) for s, bits in settings.items()])
        v = rows.select("run_id", F.explode(products).alias("_p")).select("run_id", "_p.outcome", "_p.v").where("v != 0")
    return v


def mitigate(counts: DataFrame, catalog: DataFrame, cal_bits: DataFrame, min_abs: float = 1e-6,
             bits_per_step: int = 2) -> DataFrame:
    """Readout-corrected shares: the per-bit inverse confusion applied a few bits per step.

    The inverse of a tensor product is the product of the per-bit inverses.
    """
    hw = catalog.filter(F.col("kind") == "hardware").select("run_id", "width")
    cb = cal_bits.select("run_id", "bit", "p01", "p10")
    unusable = F.col("p01").isNull() | F.col("p10").isNull() | (F.col("p01") + F.col("p10") == 1.0)
    # a run is corrected only when every measured bit has a usable calibration
    per_run = cb.groupBy("run_id").agg(F.count(F.lit(1)).alias("_nb"), F.max(unusable.cast("int")).alias("_bad"))
    runs = hw.join(per_run, "run_id").filter((F.col("_nb") == F.col("width")) & (F.col("_bad") == 0))
    det = 1 - F.col("p01") - F.col("p10")
    # inverse of [[1-p01, p10], [p01, 1-p10]], entry [true bit t][read bit g]; materialized once, since the
    # loop reads it every step and the kept runs and the widest register are derived from it
    inv = cut_lineage(cb.join(runs.select("run_id", "width"), "run_id").select(
        "run_id", "width", "bit", ((1 - F.col("p10")) / det).alias("i00"), (-F.col("p10") / det).alias("i01"),
        (-F.col("p01") / det).alias("i10"), ((1 - F.col("p01")) / det).alias("i11")))
    kept = inv.filter(F.col("bit") == 0).select("run_id")
    obs = cut_lineage(counts.join(kept, "run_id", "left_semi").select("run_id", "outcome", F.col("share").alias("v")))
    v = through_bits(obs, inv, bits_per_step)
    out = v.filter(F.abs(F.col("v")) >= min_abs).join(
        obs.select("run_id", "outcome", F.col("v").alias("observed")), ["run_id", "outcome"], "left")
    return out.select("run_id", "outcome", F.coalesce("observed", F.lit(0.0)).alias("observed"), F.col("v").alias("corrected"))


def confusion_matrices(cal: DataFrame) -> DataFrame:
    """``(backend, qubit, matrix)`` from each qubit's latest calibration: ``matrix[read bit][true bit]`` is a probability."""
    last = clean_calibrations(cal).groupBy("backend", "qubit").agg(F.max(F.struct("measured_at", "p01", "p10")).alias("c"))
    cell = lambda read, true, p: F.struct(F.lit(read).alias("read"), F.lit(true).alias("true"), p.alias("p"))
    p01, p10 = F.col("c.p01"), F.col("c.p10")
    cells = last.select("backend", "qubit", F.explode(F.array(cell(0, 0, 1 - p01), cell(0, 1, p10), cell(1, 0, p01), cell(1, 1, 1 - p10))).alias("x"))
    return cells_to_matrix(cells.select("backend", "qubit", "x.*"), ["backend", "qubit"], "read", "true", "p", (2, 2))


def trusted_outcomes(counts: DataFrame, catalog: DataFrame, cal: DataFrame) -> DataFrame:
    """Each hardware run's most frequent outcome, with the chance that readout shows it when it is the true one.

    ``weakest_qubit`` is the measured qubit most likely to spoil it (the smallest of equals). Runs with a qubit that was never
    calibrated are left out.
    """
    runs = catalog.where("kind = 'hardware'").select("run_id", "backend", "width", "measurements")
    top = counts.groupBy("run_id").agg(F.max_by(F.struct("outcome", "share"), F.struct("shots", -F.col("outcome"))).alias("top"))
    bits = vector_to_rows(top.join(runs, "run_id").select("run_id", "backend", "width", "top.outcome", "top.share", "measurements"),
                          ["run_id", "backend", "width", "outcome", "share"], "measurements", idx="bit", value="qubit")
    value = B.bit_of(F.col("outcome"), F.col("bit"))
    read = matrix_lookup(bits, confusion_matrices(cal), ["backend", "qubit"], value, value, out="right")
    g = read.groupBy("run_id", "backend", "width", "outcome", "share").agg(
        F.product("right").alias("chance"), F.min(F.struct("right", "qubit")).alias("weakest"), F.count("right").alias("known"))
    return g.where("known = width").select("run_id", "backend", B.label(F.col("outcome"), F.col("width")).alias("bits"), "share", "chance",
                                           F.col("weakest.qubit").cast("int").alias("weakest_qubit"))


def expected_results(ideal: DataFrame, programs: DataFrame, pairs: DataFrame, cal: DataFrame) -> DataFrame:
    """What every backend of ``pairs`` would report for a program: its ideal distribution seen through the backend's readout errors.

    ``ideal`` has ``program_id, outcome, p``, ``pairs`` has ``program_id, backend``; pass materialized tables.
    """
    pair = F.struct("program_id", "backend").alias("run_id")
    fit = pairs.join(programs.select("program_id", "width", "measurements"), "program_id").join(ideal, "program_id", "left_semi")
    bits = vector_to_rows(fit, ["program_id", "backend", "width"], "measurements", idx="bit", value="qubit")
    cell = lambda read, true: F.col("matrix")[read][true].alias(f"i{read}{true}")
    factors = cut_lineage(bits.join(confusion_matrices(cal), ["backend", "qubit"]).select(pair, "width", "bit", cell(0, 0), cell(0, 1), cell(1, 0), cell(1, 1)))
    start = fit.select("program_id", "backend").join(ideal, "program_id").select(pair, "outcome", F.col("p").alias("v"))
    seen = through_bits(start, factors).join(factors.where("bit = 0").select("run_id", "width"), "run_id")
    return distribution_report(seen.select("run_id.*", "outcome", "v", "width"), ["program_id", "backend"], "outcome", "v", "width")


def error_budget(counts: DataFrame, catalog: DataFrame, final: DataFrame, cal_bits: DataFrame) -> DataFrame:
    """How far each hardware run is from its ideal, and how much of that readout error alone predicts.

    ``readout_tvd`` is the distance between the ideal and what the run's calibration would make of it, ``residual_tvd`` the distance
    from there to what was observed.  Runs without an ideal, a valid shot or a calibration of every bit are left out.
    """
    ideal = cut_lineage(ideal_per_program(final, catalog).select("program_id", "outcome", "p"))
    known = cal_bits.where("p01 is not null and p10 is not null").select("run_id", "bit", "p01", "p10")
    complete = known.groupBy("run_id").agg(F.count(F.lit(1)).alias("_nb"))
    runs = cut_lineage(catalog.where("kind = 'hardware'").select("run_id", "program_id", "width").join(complete, "run_id")
                       .where("_nb = width").join(counts, "run_id", "left_semi").join(ideal, "program_id", "left_semi"))
    confusion = cut_lineage(known.join(runs.select("run_id", "width"), "run_id").select(
        "run_id", "width", "bit", (1 - F.col("p01")).alias("i00"), F.col("p10").alias("i01"), F.col("p01").alias("i10"),
        (1 - F.col("p10")).alias("i11")))
    expected = runs.select("run_id", "program_id").join(ideal, "program_id").select("run_id", "outcome", F.col("p").alias("v"))
    observed = counts.join(runs, "run_id", "left_semi").select("run_id", "outcome", F.col("share").alias("v"))
    rows = None
    for kind, v in (("observed", observed), ("ideal", expected), ("predicted", through_bits(expected, confusion))):
        part = v.select("run_id", "outcome", F.lit(kind).alias("kind"), "v")
        rows = part if rows is None else rows.unionByName(part)
    share = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("v")).otherwise(0.0)).alias(kind)
    each = rows.groupBy("run_id", "outcome").agg(share("observed"), share("ideal"), share("predicted"))
    distance = lambda a, b: 0.5 * F.sum(F.abs(F.col(a) - F.col(b)))
    return each.groupBy("run_id").agg(distance("observed", "ideal").alias("tvd"), distance("predicted", "ideal").alias("readout_tvd"),
                                      distance("observed", "predicted").alias("residual_tvd"))


# ---------------------------------------------------------------- jobs over the service tables

def _cal(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "calibrations")


def calibration_asof(spark: SparkSession, base: str) -> DataFrame:
    return calibration_at_submit(run_catalog_of(spark, base), _cal(spark, base))


def calibration_daily(spark: SparkSession, base: str) -> DataFrame:
    return daily(_cal(spark, base))


def calibration_outliers(spark: SparkSession, base: str) -> DataFrame:
    return outliers(_cal(spark, base))


def calibration_missing_qubits(spark: SparkSession, base: str) -> DataFrame:
    return missing_qubits(_cal(spark, base))


def calibration_cycles(spark: SparkSession, base: str) -> DataFrame:
    return cycles(_cal(spark, base))


def assignment_fidelity_trend(spark: SparkSession, base: str) -> DataFrame:
    return fidelity_trend(_cal(spark, base))


def calibration_drift_forecast(spark: SparkSession, base: str) -> DataFrame:
    return drift_forecast(_cal(spark, base))


def calibration_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Maintenance list: qubits whose next-day readout error is forecast high or far above their usual level."""
    cal = _cal(spark, base)
    return alerts(drift_forecast(cal), cal)


def readout_error_mitigation(spark: SparkSession, base: str) -> DataFrame:
    # the catalog feeds the counts, the hardware filter and the calibration lookup; build it once
    cat = cut_lineage(run_catalog_of(spark, base))
    counts = counts_from_shots(read_table(spark, base, "shots"), cat)
    return mitigate(counts, cat, calibration_at_submit(cat, _cal(spark, base)))


def trusted_top_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """How far each hardware run's most frequent outcome can be trusted, given its backend's readout errors."""
    catalog = cut_lineage(run_catalog_of(spark, base))
    return trusted_outcomes(counts_from_shots(read_table(spark, base, "shots"), catalog), catalog, _cal(spark, base))


def readout_error_budget(spark: SparkSession, base: str) -> DataFrame:
    """Whether readout or gates need work: each hardware run's error, split into readout error and the rest."""
    counts, cat, final = comparison_inputs(spark, base)
    return error_budget(counts, cat, final, calibration_at_submit(cat, _cal(spark, base)))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CALIBRATION_ASOF_SQL = V.sql([V.PROGRAMS, V.STATUS, V.CATALOG, V.CALIBRATIONS, """
hwbits AS (SELECT run_id, backend, submitted_at AS t, measurements, unnest(generate_series(0, len(measurements) - 1)) AS bit
           FROM catalog WHERE kind = 'hardware'),
hb AS (SELECT run_id, backend, t, CAST(bit AS INTEGER) AS bit, measurements[bit + 1] AS qubit FROM hwbits)"""], """
SELECT hb.run_id, hb.bit, hb.qubit, cal.measured_at, cal.p01, cal.p10, cal.t1_us, cal.t2_us
FROM hb ASOF LEFT JOIN cal ON hb.backend = cal.backend AND hb.qubit = cal.qubit AND hb.t >= cal.measured_at""")

CALIBRATION_DAILY_SQL = V.sql([V.CALIBRATIONS], f"""
SELECT backend, qubit, {V.utc_day("measured_at")} AS day, count(*) AS sweeps, avg(p01) AS p01_mean, avg(p10) AS p10_mean,
       avg(t1_us) AS t1_mean, avg(t2_us) AS t2_mean, greatest(max(p01), max(p10)) AS p_max
FROM cal GROUP BY 1, 2, 3""")

CALIBRATION_OUTLIERS_SQL = V.sql([V.CALIBRATIONS, """
med AS (SELECT backend, qubit, median(p01) AS p01_median, median(p10) AS p10_median FROM cal GROUP BY ALL)"""], """
SELECT c.backend, c.qubit, c.measured_at, c.p01, c.p10, m.p01_median, m.p10_median
FROM cal c JOIN med m USING (backend, qubit)
WHERE c.p01 > 3 * m.p01_median OR c.p10 > 3 * m.p10_median OR c.p01 > 0.25 OR c.p10 > 0.25""")

CALIBRATION_MISSING_QUBITS_SQL = f"""
SELECT backend, day, missing FROM (
  SELECT d.backend, d.day, list_sort(list_filter(range(w.width), lambda q: NOT list_contains(d.seen, q))) AS missing
  FROM (SELECT backend, {V.utc_day("measured_at")} AS day, list(DISTINCT CAST(qubit AS BIGINT)) AS seen
        FROM calibrations GROUP BY 1, 2) d
  JOIN (SELECT backend, max(qubit) + 1 AS width FROM calibrations GROUP BY backend) w USING (backend))
WHERE len(missing) > 0"""

CALIBRATION_CYCLES_SQL = V.sql([V.CALIBRATIONS, """
dev AS (SELECT backend, qubit, epoch_us(measured_at) / 1e6 AS t, p01 - avg(p01) OVER (PARTITION BY backend, qubit) AS d
        FROM cal),
h AS (SELECT backend, qubit, k, sum(d * cos(2 * pi() * k * t / 2592000.0)) AS re,
             -sum(d * sin(2 * pi() * k * t / 2592000.0)) AS im, count(*) AS n
      FROM dev, (SELECT unnest([1, 2, 3]) AS k) GROUP BY ALL)"""], """
SELECT backend, qubit, CAST(k AS INTEGER) AS k, re, im, sqrt(re * re + im * im) / n AS magnitude, atan2(im, re) AS phase,
       n AS rows FROM h""")

ASSIGNMENT_FIDELITY_TREND_SQL = V.sql([V.CALIBRATIONS], f"""
SELECT backend, {V.monday(V.utc_day("measured_at"))} AS week_start, avg(1 - (p01 + p10) / 2) AS fidelity,
       min(1 - (p01 + p10) / 2) AS worst, first(qubit ORDER BY 1 - (p01 + p10) / 2, qubit) AS worst_qubit, count(*) AS rows
FROM cal GROUP BY 1, 2""")
