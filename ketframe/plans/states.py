"""Simulator states: final states, norms, arrays, phases, overlaps and ideal distributions.

States are kept as rows ``(run_id, step, basis, re, im)``.  Per-state
summaries are grouped sums; comparisons between two states (successive
dumps, two runs of one program) are unions of tagged rows grouped by basis,
or joins on ``(key, basis)``, so no state is ever gathered into one row
except where an array is the requested output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ketframe.functions import bits as B
from ketframe.functions import complex as cx
from ketframe.operators.flags import distribution_report
from ketframe.operators.linalg import cut_lineage
from ketframe.operators.ordering import stack_tables
from ketframe.operators.records import final_rows
from ketframe.operators.reshape import rows_to_vector
from ketframe.operators.signals import calibrate, cross_correlate, signal_power
from ketframe.plans import reference_views as V
from ketframe.plans.outcomes import correlations, counts_from_shots, distribution
from ketframe.plans.runs import run_catalog_of
from ketframe.sources.amplitudes import AMP_COLUMNS, clean_amplitudes, write_clean_amplitudes
from ketframe.sources.tables import new_folder, read_table

PIVOT_MIN = 1e-12


def valid_states(amplitudes: DataFrame) -> DataFrame:
    """Every ``(run_id, step)`` without a NULL part, including all-zero states."""
    return (amplitudes.groupBy("run_id", "step")
            .agg(F.max(F.col("re").isNull() | F.col("im").isNull()).alias("_bad"))
            .filter(~F.col("_bad")).select("run_id", "step"))


def finals(amplitudes: DataFrame) -> DataFrame:
    """Last valid state of each run with its number of valid states."""
    last = final_rows(valid_states(amplitudes), ["run_id"], "step", count="dumps")
    cells = clean_amplitudes(amplitudes)
    return cells.join(last, ["run_id", "step"]).select("run_id", "step", "basis", "re", "im", "dumps")


def norm_check(cells: DataFrame, tol: float = 1e-9) -> DataFrame:
    p = signal_power(cells, ["run_id", "step"])
    return p.select("run_id", "step", "cells", F.col("energy").alias("norm"), "peak", "mean_magnitude",
                    (F.abs(F.col("energy") - 1.0) <= tol).alias("ok"))


def to_arrays(cells: DataFrame) -> DataFrame:
    c = cells.withColumn("_amp", F.struct("re", "im")).withColumn("_n", F.col("basis") + 1)
    zero = F.struct(F.lit(0.0).alias("re"), F.lit(0.0).alias("im"))
    v = rows_to_vector(c, ["run_id", "step"], "basis", "_amp", out="amplitudes", size="_n", fill=zero)
    return v.select("run_id", "step", "size", "amplitudes")


def global_phase_removed(cells: DataFrame) -> DataFrame:
    """Each state divided by pivot / |pivot|, the pivot being its first basis of magnitude >= 1e-12."""
    a = (F.col("re"), F.col("im"))
    piv = (cells.filter(cx.magnitude(a) >= PIVOT_MIN)
           .groupBy("run_id", "step").agg(F.min(F.struct("basis", "re", "im")).alias("p")))
    pr, pi = F.col("p.re"), F.col("p.im")
    mag = cx.magnitude((pr, pi))
    units = piv.select("run_id", "step", (pr / mag).alias("re"), (pi / mag).alias("im"))
    cols = ["run_id", "step", "basis", "re", "im"]
    divided = calibrate(cells.select(*cols), units, ["run_id", "step"]).select(*cols)
    # a state with no amplitude above the pivot threshold keeps its values
    return divided.unionByName(cells.select(*cols).join(units.select("run_id", "step"), ["run_id", "step"], "left_anti"))


def overlaps(amplitudes: DataFrame) -> DataFrame:
    """Inner product, fidelity and distance of each pair of successive valid states.

    Each cell is tagged once as the earlier and once as the later member of
    its pairs; grouping by (pair, basis) lines the two up without a join
    between states, and absent bases count as zero.
    """
    vs = valid_states(amplitudes)
    w = Window.partitionBy("run_id").orderBy("step")
    pairs = vs.select("run_id", F.col("step").alias("step_from"), F.lead("step").over(w).alias("step_to")).filter(
        F.col("step_to").isNotNull())
    cells = clean_amplitudes(amplitudes)
    pa = pairs.select(F.col("run_id").alias("_r"), F.col("step_from").alias("_s"), "step_from", "step_to")
    pb = pairs.select(F.col("run_id").alias("_r"), F.col("step_to").alias("_s"), "step_from", "step_to")
    c = cells.select(F.col("run_id").alias("_r"), F.col("step").alias("_s"), "basis", "re", "im")
    nul = F.lit(None).cast("double")
    as_a = c.join(pa, ["_r", "_s"]).select(F.col("_r").alias("run_id"), "step_from", "step_to", "basis",
                                           F.col("re").alias("ar"), F.col("im").alias("ai"), nul.alias("br"), nul.alias("bi"))
    as_b = c.join(pb, ["_r", "_s"]).select(F.col("_r").alias("run_id"), "step_from", "step_to", "basis",
                                           nul.alias("ar"), nul.alias("ai"), F.col("re").alias("br"), F.col("im").alias("bi"))
    g = as_a.unionByName(as_b).groupBy("run_id", "step_from", "step_to", "basis").agg(
        *[F.coalesce(F.max(c), F.lit(0.0)).alias(c) for c in ("ar", "ai", "br", "bi")])
    a, b = (F.col("ar"), F.col("ai")), (F.col("br"), F.col("bi"))
    ip = cx.mul(cx.conj(a), b)
    s = g.groupBy("run_id", "step_from", "step_to").agg(
        F.sum(ip[0]).alias("re"), F.sum(ip[1]).alias("im"), F.sum(cx.norm(cx.sub(b, a))).alias("_d2"))
    out = pairs.join(s, ["run_id", "step_from", "step_to"], "left")
    re, im = F.coalesce("re", F.lit(0.0)), F.coalesce("im", F.lit(0.0))
    return out.select("run_id", "step_from", "step_to", re.alias("re"), im.alias("im"),
                      (re * re + im * im).alias("fidelity"), F.sqrt(F.coalesce("_d2", F.lit(0.0))).alias("distance"))


def agreement(final: DataFrame, runs: DataFrame, tol: float = 1e-9) -> DataFrame:
    """Fidelity of every other run's final state with the program's reference run."""
    f = final.join(runs.select("run_id", "program_id"), "run_id").select("program_id", "run_id", "basis", "re", "im")
    ref = f.groupBy("program_id").agg(F.min("run_id").alias("reference_run"), F.countDistinct("run_id").alias("_n"))
    ref = ref.filter(F.col("_n") >= 2).select("program_id", "reference_run")
    rcells = (f.select("program_id", F.col("run_id").alias("reference_run"), "basis",
                       F.col("re").alias("rr"), F.col("im").alias("ri"))
              .join(ref, ["program_id", "reference_run"]))
    others = (f.select("program_id", "run_id").distinct().join(ref, "program_id")
              .filter(F.col("run_id") != F.col("reference_run")))
    amps = f.join(ref, "program_id").filter(F.col("run_id") != F.col("reference_run"))
    refs = rcells.select("program_id", "reference_run", "basis", F.col("rr").alias("re"), F.col("ri").alias("im"))
    # |sum(amp * conj(ref))| equals |sum(conj(ref) * amp)|, the overlap magnitude
    s = cross_correlate(amps, refs, ["program_id", "reference_run", "basis"], ["program_id", "run_id", "reference_run"])
    s = s.select("program_id", "run_id", "reference_run", F.col("re").alias("_r"), F.col("im").alias("_i"))
    out = others.join(s, ["program_id", "run_id", "reference_run"], "left")
    fid = F.coalesce("_r", F.lit(0.0)) ** 2 + F.coalesce("_i", F.lit(0.0)) ** 2
    return out.select("program_id", "run_id", "reference_run", fid.alias("fidelity"), (fid >= 1 - tol).alias("agree"))


def ideal_probabilities(final: DataFrame, catalog: DataFrame) -> DataFrame:
    """Unrounded ``run_id, outcome, p`` from final states over measured qubits."""
    j = final.join(catalog.select("run_id", "measurements", "width"), "run_id")
    p = cx.norm((F.col("re"), F.col("im")))
    return (j.groupBy("run_id", "width", B.gather_by(F.col("basis"), F.col("measurements")).alias("outcome"))
            .agg(F.sum(p).alias("p")))


def statevector_report(final: DataFrame, catalog: DataFrame) -> DataFrame:
    ip = ideal_probabilities(final, catalog).filter(F.col("p") > 0)
    return distribution_report(ip, ["run_id"], "outcome", "p", "width")


def ideal_per_program(final: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per program, the ideal distribution of its smallest state-vector run with a final state."""
    sv = catalog.filter(F.col("backend") == "sim-statevector").select("run_id", "program_id")
    have = final.select("run_id").distinct().join(sv, "run_id")
    pick = have.groupBy("program_id").agg(F.min("run_id").alias("ideal_run"))
    ip = ideal_probabilities(final.join(pick.select(F.col("ideal_run").alias("run_id")), "run_id", "left_semi"), catalog)
    return ip.join(pick, ip["run_id"] == pick["ideal_run"]).select("program_id", "ideal_run", "width", "outcome", "p")


def _hardware_runs(catalog: DataFrame) -> DataFrame:
    return catalog.filter(F.col("kind") == "hardware").select("run_id", "program_id")


def tvd(counts: DataFrame, catalog: DataFrame, final: DataFrame) -> DataFrame:
    """Total variation distance and overlap of each hardware run with its program's ideal.

    Outcomes seen only in the ideal add ``P_total - sum of matched p``, so the
    ideal is never replicated per hardware run.  A run without valid shots
    has all shares at zero.
    """
    ideal = cut_lineage(ideal_per_program(final, catalog))
    totals = ideal.groupBy("program_id", "ideal_run").agg(F.sum("p").alias("_ptot"))
    hw = _hardware_runs(catalog).join(totals, "program_id")
    j = counts.join(hw.select("run_id", "program_id"), "run_id").join(
        ideal.select("program_id", "outcome", "p"), ["program_id", "outcome"], "left")
    p = F.coalesce("p", F.lit(0.0))
    g = j.groupBy("run_id").agg(F.sum(F.abs(F.col("share") - p)).alias("_abs"), F.sum(p).alias("_pm"),
                                F.sum(F.least(F.col("share"), p)).alias("overlap"))
    g = hw.join(g, "run_id", "left").na.fill(0.0, ["_abs", "_pm", "overlap"])
    return g.select("run_id", "ideal_run", (0.5 * (F.col("_abs") + F.col("_ptot") - F.col("_pm"))).alias("tvd"), "overlap")


def heavy_output(counts: DataFrame, catalog: DataFrame, final: DataFrame) -> DataFrame:
    """Share of a hardware run's shots on outcomes whose ideal probability beats the median.

    The median is over all 2^width outcomes, absent ones at zero: the two
    middle ranks are located among the sorted non-zero probabilities by
    offsetting with the number of zeros.  A run without valid shots has no
    share and no verdict.
    """
    # the ideal distribution feeds the ranks, the zero counts, the heavy set and the program filter
    ideal = cut_lineage(ideal_per_program(final, catalog).filter(F.col("p") > 0))
    w = Window.partitionBy("program_id").orderBy("p")
    r = ideal.withColumn("_rank", F.row_number().over(w).cast("long") - 1)
    k = ideal.groupBy("program_id", "width").agg(F.count(F.lit(1)).alias("_k"))
    n = B.one(F.col("width"))
    k = k.withColumn("_z", n - F.col("_k")).withColumn("_m1", n / 2 - 1).withColumn("_m2", n / 2)
    rk = r.join(k.select("program_id", "_z", "_m1", "_m2"), "program_id")
    pos = F.col("_rank") + F.col("_z")
    mids = rk.groupBy("program_id").agg(F.max(F.when(pos == F.col("_m1"), F.col("p"))).alias("_p1"),
                                        F.max(F.when(pos == F.col("_m2"), F.col("p"))).alias("_p2"))
    med = mids.select("program_id", ((F.coalesce("_p1", F.lit(0.0)) + F.coalesce("_p2", F.lit(0.0))) / 2).alias("median"))
    heavy = ideal.join(med, "program_id").filter(F.col("p") > F.col("median")).select("program_id", "outcome")
    n_heavy = heavy.groupBy("program_id").agg(F.count(F.lit(1)).alias("heavy_outputs"))
    hw = _hardware_runs(catalog).join(ideal.select("program_id").distinct(), "program_id")
    hit = counts.join(hw, "run_id").join(heavy.withColumn("_h", F.lit(True)), ["program_id", "outcome"], "left")
    g = hit.groupBy("run_id").agg(F.sum(F.when(F.col("_h"), F.col("shots")).otherwise(0)).alias("_hs"),
                                  F.sum("shots").alias("_n"))
    out = hw.join(g, "run_id", "left").join(n_heavy, "program_id", "left")
    hop = F.col("_hs") / F.col("_n")
    return out.select("run_id", F.coalesce("heavy_outputs", F.lit(0)).alias("heavy_outputs"), hop.alias("hop"),
                      (hop > 2.0 / 3.0).alias("passed"))


def crosstalk(counts: DataFrame, catalog: DataFrame, final: DataFrame, min_runs: int = 3,
              min_excess: float = 0.05, min_t: float = 3.0) -> DataFrame:
    """Per backend and physical qubit pair, how far hardware correlations exceed the ideal ones.

    For every hardware run whose program has an ideal state, the excess is
    the run's connected ZZ correlation of a pair of measured bits minus the
    same quantity under the program's ideal distribution, so correlations a
    circuit creates on purpose cancel.  Pairs are unordered physical qubits
    (qubit_a < qubit_b).  ``suspect`` marks pairs whose mean excess stays
    away from zero: at least ``min_runs`` runs, ``|mean| >= min_excess`` and
    ``|t| >= min_t`` with t = mean / (sd / sqrt(runs)).
    """
    ideal = ideal_per_program(final, catalog)
    as_counts = ideal.select(F.col("ideal_run").alias("run_id"), "outcome", F.col("p").alias("shots"))
    ideal_corr = (correlations(as_counts, catalog)
                  .join(ideal.select(F.col("ideal_run").alias("run_id"), "program_id").distinct(), "run_id")
                  .select("program_id", "qubit_a", "qubit_b", F.col("connected").alias("_ideal")))
    hw = catalog.filter(F.col("kind") == "hardware").select("run_id", "program_id", "backend")
    hw_counts = counts.join(hw.join(ideal.select("program_id").distinct(), "program_id", "left_semi"),
                            "run_id", "left_semi")
    hw_corr = correlations(hw_counts, catalog).join(hw, "run_id")
    j = hw_corr.join(ideal_corr, ["program_id", "qubit_a", "qubit_b"])
    x = F.col("connected") - F.col("_ideal")
    g = j.groupBy("backend", F.least("qubit_a", "qubit_b").alias("qubit_a"),
                  F.greatest("qubit_a", "qubit_b").alias("qubit_b")).agg(
        F.count(F.lit(1)).alias("runs"), F.avg(x).alias("mean_excess"), F.stddev_samp(x).alias("sd_excess"))
    t = F.col("mean_excess") / (F.col("sd_excess") / F.sqrt(F.col("runs")))
    t = F.when(F.col("sd_excess") > 0, t)
    suspect = ((F.col("runs") >= min_runs) & (F.abs("mean_excess") >= min_excess)
               & (F.coalesce(F.abs(t), F.lit(float("inf"))) >= min_t))
    return g.select("backend", "qubit_a", "qubit_b", "runs", "mean_excess", "sd_excess", t.alias("t_stat"),
                    suspect.alias("suspect"))


def leaderboard(t: DataFrame, h: DataFrame, runs: DataFrame) -> DataFrame:
    j = t.join(h, "run_id").join(runs.select("run_id", "backend"), "run_id")
    g = j.groupBy("backend").agg(F.count(F.lit(1)).alias("runs"), F.avg("tvd").alias("mean_tvd"),
                                 F.avg("hop").alias("mean_hop"), F.avg(F.coalesce(F.col("passed").cast("double"), F.lit(0.0))).alias("pass_rate"))
    w = Window.orderBy("mean_tvd", "backend")
    return g.withColumn("rank", F.row_number().over(w).cast("int"))


# ---------------------------------------------------------------- jobs over the service tables

def _amps(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "amplitudes").select(*AMP_COLUMNS)


def clean_amplitudes_job(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write clean and quarantined states below ``path`` (a new folder by default) and return the clean ones."""
    return write_clean_amplitudes(_amps(spark, base), path or new_folder(spark, "amplitudes"))


def final_states(spark: SparkSession, base: str) -> DataFrame:
    return finals(_amps(spark, base))


def state_norm_check(spark: SparkSession, base: str) -> DataFrame:
    return norm_check(clean_amplitudes(_amps(spark, base)))


def state_to_array(spark: SparkSession, base: str) -> DataFrame:
    return to_arrays(clean_amplitudes(_amps(spark, base)))


def normalize_global_phase(spark: SparkSession, base: str) -> DataFrame:
    return global_phase_removed(clean_amplitudes(_amps(spark, base)))


def step_overlaps(spark: SparkSession, base: str) -> DataFrame:
    return overlaps(_amps(spark, base))


def same_program_state_agreement(spark: SparkSession, base: str) -> DataFrame:
    # the final states feed the reference pick, the reference cells and the compared cells; build them once
    return agreement(cut_lineage(finals(_amps(spark, base))), read_table(spark, base, "runs"))


def statevector_distribution(spark: SparkSession, base: str) -> DataFrame:
    return statevector_report(finals(_amps(spark, base)), run_catalog_of(spark, base))


def comparison_inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Outcome counts, run catalog and final states, for comparing hardware runs with their ideal."""
    # the catalog and the final states each feed several branches (ideal pick, ideal probabilities, hardware
    # counts); materialize both once instead of recomputing them per branch
    cat = cut_lineage(run_catalog_of(spark, base))
    counts = counts_from_shots(read_table(spark, base, "shots"), cat)
    return counts, cat, cut_lineage(finals(_amps(spark, base)))


def hardware_vs_ideal_tvd(spark: SparkSession, base: str) -> DataFrame:
    return tvd(*comparison_inputs(spark, base))


def heavy_output_probability(spark: SparkSession, base: str) -> DataFrame:
    return heavy_output(*comparison_inputs(spark, base))


def backend_fidelity_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    c, cat, fin = comparison_inputs(spark, base)
    # both scores read the counts; compute them once
    c = cut_lineage(c)
    return leaderboard(tvd(c, cat, fin), heavy_output(c, cat, fin), read_table(spark, base, "runs"))


def crosstalk_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Physical qubit pairs per backend whose hardware correlations exceed the ideal ones, for calibration work."""
    return crosstalk(*comparison_inputs(spark, base))


def stack_distributions(spark: SparkSession, base: str) -> DataFrame:
    cat = run_catalog_of(spark, base)
    counts = counts_from_shots(read_table(spark, base, "shots"), cat)
    obs = distribution(counts, cat).withColumn("source", F.lit("observed"))
    ide = statevector_report(finals(_amps(spark, base)), cat).withColumn("source", F.lit("ideal"))
    return stack_tables(obs, ide).select("source", "run_id", "bits", "probability")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_AMPS = [V.AMPLITUDES]
_IDEAL = [V.PROGRAMS, V.STATUS, V.CATALOG, V.AMPLITUDES, """
ideal_p AS (SELECT f.run_id, cat.width, f.re * f.re + f.im * f.im AS p,
                   CAST(list_sum(list_transform(generate_series(1, len(cat.measurements)),
                        lambda j: ((f.basis >> cat.measurements[j]) & 1) << (j - 1))) AS BIGINT) AS outcome
            FROM finals f JOIN catalog cat USING (run_id)),
ideal AS (SELECT run_id, width, outcome, sum(p) AS p FROM ideal_p GROUP BY ALL)"""]
_REPORT = "CAST(round(CAST(p AS DECIMAL(38, 18)), 4) AS DECIMAL(5, 4))"
_OBS_REPORT = "CAST(round(CAST(c.share AS DECIMAL(38, 18)), 4) AS DECIMAL(5, 4))"
_HW = """
pick AS (SELECT program_id, min(run_id) AS ideal_run FROM catalog
         WHERE backend = 'sim-statevector' AND run_id IN (SELECT run_id FROM finals) GROUP BY program_id),
pideal AS (SELECT pick.program_id, pick.ideal_run, i.width, i.outcome, i.p FROM pick JOIN ideal i ON i.run_id = pick.ideal_run),
hw AS (SELECT c.run_id, cat.program_id, c.outcome, c.shots, c.share FROM counts c JOIN catalog cat USING (run_id)
       WHERE cat.kind = 'hardware' AND cat.program_id IN (SELECT program_id FROM pick)),
hw_runs AS (SELECT run_id, program_id FROM catalog WHERE kind = 'hardware' AND program_id IN (SELECT program_id FROM pick)),
allo AS (SELECT run_id, program_id, outcome FROM hw
         UNION SELECT r.run_id, r.program_id, p.outcome FROM hw_runs r JOIN pideal p USING (program_id)),
x AS (SELECT a.run_id, a.program_id, coalesce(h.share, 0) AS s, coalesce(p.p, 0) AS q FROM allo a
      LEFT JOIN hw h ON h.run_id = a.run_id AND h.outcome = a.outcome
      LEFT JOIN pideal p ON p.program_id = a.program_id AND p.outcome = a.outcome),
tvd AS (SELECT x.run_id, pick.ideal_run, 0.5 * sum(abs(s - q)) AS tvd, sum(least(s, q)) AS overlap
        FROM x JOIN pick USING (program_id) GROUP BY x.run_id, pick.ideal_run),
pw AS (SELECT DISTINCT program_id, width FROM pideal),
grid AS (SELECT program_id, unnest(range(CAST(1 AS BIGINT) << width)) AS outcome FROM pw),
dense AS (SELECT g.program_id, g.outcome, coalesce(p.p, 0) AS p FROM grid g LEFT JOIN pideal p USING (program_id, outcome)),
med AS (SELECT program_id, median(p) AS m FROM dense GROUP BY program_id),
heavy AS (SELECT d.program_id, d.outcome FROM dense d JOIN med USING (program_id) WHERE d.p > med.m),
nh AS (SELECT program_id, count(*) AS n FROM heavy GROUP BY program_id),
hop AS (SELECT r.run_id, coalesce(max(nh.n), 0) AS heavy_outputs,
               sum(CASE WHEN hv.outcome IS NOT NULL THEN h.shots ELSE 0 END) / sum(h.shots) AS hop
        FROM hw_runs r LEFT JOIN hw h ON h.run_id = r.run_id
        LEFT JOIN heavy hv ON hv.program_id = h.program_id AND hv.outcome = h.outcome
        LEFT JOIN nh ON nh.program_id = r.program_id GROUP BY r.run_id)"""
_HW_ALL = _IDEAL + [V.SHOTS, _HW]

CLEAN_AMPLITUDES_SQL = V.sql(_AMPS, "SELECT run_id, step, basis, re, im FROM clean")

FINAL_STATES_SQL = V.sql(_AMPS, "SELECT run_id, step, basis, re, im, dumps FROM finals")

STATE_NORM_CHECK_SQL = V.sql(_AMPS, """
SELECT run_id, step, count(*) AS cells, sum(re * re + im * im) AS norm, max(sqrt(re * re + im * im)) AS peak,
       avg(sqrt(re * re + im * im)) AS mean_magnitude, abs(sum(re * re + im * im) - 1) <= 1e-9 AS ok
FROM clean GROUP BY run_id, step""")

STATE_TO_ARRAY_SQL = V.sql(_AMPS + ["""
sizes AS (SELECT run_id, step, max(basis) + 1 AS size FROM clean GROUP BY ALL),
grid AS (SELECT run_id, step, size, unnest(range(size)) AS b FROM sizes)"""], """
SELECT g.run_id, g.step, g.size, list({'re': coalesce(c.re, 0.0), 'im': coalesce(c.im, 0.0)} ORDER BY g.b) AS amplitudes
FROM grid g LEFT JOIN clean c ON c.run_id = g.run_id AND c.step = g.step AND c.basis = g.b
GROUP BY g.run_id, g.step, g.size""")

NORMALIZE_GLOBAL_PHASE_SQL = V.sql(_AMPS + ["""
piv AS (SELECT run_id, step, re AS pr, im AS pi_, sqrt(re * re + im * im) AS pm FROM clean
        WHERE sqrt(re * re + im * im) >= 1e-12
        QUALIFY row_number() OVER (PARTITION BY run_id, step ORDER BY basis) = 1)"""], """
SELECT c.run_id, c.step, c.basis,
       CASE WHEN p.pm IS NULL THEN c.re ELSE (c.re * p.pr + c.im * p.pi_) / p.pm END AS re,
       CASE WHEN p.pm IS NULL THEN c.im ELSE (c.im * p.pr - c.re * p.pi_) / p.pm END AS im
FROM clean c LEFT JOIN piv p USING (run_id, step)""")

STEP_OVERLAPS_SQL = V.sql(_AMPS + ["""
pp AS (SELECT * FROM (SELECT run_id, step AS step_from, lead(step) OVER (PARTITION BY run_id ORDER BY step) AS step_to
                      FROM valid_states) WHERE step_to IS NOT NULL),
sa AS (SELECT p.run_id, p.step_from, p.step_to, c.basis, c.re, c.im FROM pp p JOIN clean c
       ON c.run_id = p.run_id AND c.step = p.step_from),
sb AS (SELECT p.run_id, p.step_from, p.step_to, c.basis, c.re, c.im FROM pp p JOIN clean c
       ON c.run_id = p.run_id AND c.step = p.step_to),
j AS (SELECT coalesce(sa.run_id, sb.run_id) AS run_id, coalesce(sa.step_from, sb.step_from) AS step_from,
             coalesce(sa.step_to, sb.step_to) AS step_to, coalesce(sa.re, 0) AS ar, coalesce(sa.im, 0) AS ai,
             coalesce(sb.re, 0) AS br, coalesce(sb.im, 0) AS bi
      FROM sa FULL JOIN sb ON sa.run_id = sb.run_id AND sa.step_from = sb.step_from AND sa.basis = sb.basis),
s AS (SELECT run_id, step_from, step_to, sum(ar * br + ai * bi) AS re, sum(ar * bi - ai * br) AS im,
             sum((br - ar) * (br - ar) + (bi - ai) * (bi - ai)) AS d2 FROM j GROUP BY ALL)"""], """
SELECT p.run_id, p.step_from, p.step_to, coalesce(re, 0) AS re, coalesce(im, 0) AS im,
       coalesce(re, 0) * coalesce(re, 0) + coalesce(im, 0) * coalesce(im, 0) AS fidelity, sqrt(coalesce(d2, 0)) AS distance
FROM pp p LEFT JOIN s USING (run_id, step_from, step_to)""")

SAME_PROGRAM_STATE_AGREEMENT_SQL = V.sql(_AMPS + ["""
f AS (SELECT r.program_id, fi.run_id, fi.basis, fi.re, fi.im FROM finals fi JOIN runs r USING (run_id)),
ref AS (SELECT program_id, min(run_id) AS reference_run FROM f GROUP BY program_id HAVING count(DISTINCT run_id) >= 2),
others AS (SELECT DISTINCT f.program_id, f.run_id, ref.reference_run FROM f JOIN ref USING (program_id)
           WHERE f.run_id <> ref.reference_run),
ip AS (SELECT o.run_id, sum(a.re * b.re + a.im * b.im) AS r, sum(a.re * b.im - a.im * b.re) AS i
       FROM others o JOIN f a ON a.run_id = o.reference_run JOIN f b ON b.run_id = o.run_id AND b.basis = a.basis
       GROUP BY o.run_id)"""], """
SELECT o.program_id, o.run_id, o.reference_run, coalesce(r, 0) * coalesce(r, 0) + coalesce(i, 0) * coalesce(i, 0) AS fidelity,
       coalesce(r, 0) * coalesce(r, 0) + coalesce(i, 0) * coalesce(i, 0) >= 1 - 1e-9 AS agree
FROM others o LEFT JOIN ip USING (run_id)""")

STATEVECTOR_DISTRIBUTION_SQL = V.sql(_IDEAL, f"""
SELECT run_id, right(lpad(bin(outcome), 64, '0'), width) AS bits, {_REPORT} AS probability
FROM ideal WHERE p > 0 AND {_REPORT} >= 0.0001""")

HARDWARE_VS_IDEAL_TVD_SQL = V.sql(_HW_ALL, "SELECT run_id, ideal_run, tvd, overlap FROM tvd")

HEAVY_OUTPUT_PROBABILITY_SQL = V.sql(_HW_ALL, "SELECT run_id, heavy_outputs, hop, hop > 2.0 / 3.0 AS passed FROM hop")

BACKEND_FIDELITY_LEADERBOARD_SQL = V.sql(_HW_ALL, """
SELECT backend, runs, mean_tvd, mean_hop, pass_rate, CAST(row_number() OVER (ORDER BY mean_tvd, backend) AS INTEGER) AS rank
FROM (SELECT r.backend, count(*) AS runs, avg(t.tvd) AS mean_tvd, avg(h.hop) AS mean_hop,
             avg(CASE WHEN h.hop > 2.0 / 3.0 THEN 1.0 ELSE 0.0 END) AS pass_rate
      FROM tvd t JOIN hop h USING (run_id) JOIN runs r USING (run_id) GROUP BY r.backend)""")

STACK_DISTRIBUTIONS_SQL = V.sql(_IDEAL + [V.SHOTS], f"""
SELECT 'observed' AS source, c.run_id, right(lpad(bin(c.outcome), 64, '0'), cat.width) AS bits, {_OBS_REPORT} AS probability
FROM counts c JOIN catalog cat USING (run_id) WHERE {_OBS_REPORT} >= 0.0001
UNION ALL
SELECT 'ideal', run_id, right(lpad(bin(outcome), 64, '0'), width), {_REPORT} FROM ideal WHERE p > 0 AND {_REPORT} >= 0.0001""")
