"""Features of runs, and a model that predicts which waiting runs will fail.

The model is Spark ML's logistic regression over one feature row per run.  It
learns from finished runs; a hash of the run id holds some of them out, so the
split is stable across reruns.  Unfinished runs are scored too.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ketframe.operators.linalg import cut_lineage
from ketframe.operators.reshape import one_hot
from ketframe.plans import circuits
from ketframe.plans import reference_views as V
from ketframe.plans.calibration import CALIBRATION_ASOF_SQL, calibration_at_submit
from ketframe.plans.runs import HOUR_US, run_catalog_of
from ketframe.sources.programs import valid_programs
from ketframe.sources.tables import read_table


def features(catalog: DataFrame, backends: list[str], instr: DataFrame, programs: DataFrame, asof: DataFrame) -> DataFrame:
    """One row per run in the catalog; an unknown readout error or result stays NULL."""
    cost = circuits.gate_counts(instr).select("program_id", "instructions", (F.col("two_qubit") + F.col("multi_qubit")).alias("entangling"))
    depth = circuits.depth(instr, programs).select("program_id", "depth")
    readout = asof.groupBy("run_id").agg(F.avg((F.col("p01") + F.col("p10")) / 2).alias("readout_error"))
    place = F.array_position(F.array(*map(F.lit, backends)), F.col("backend")) - 1
    r = one_hot(catalog.withColumn("_place", place), "_place", max(1, len(backends)), "backend_flags")
    j = r.join(cost, "program_id", "left").join(depth, "program_id", "left").join(readout, "run_id", "left")
    hour = F.floor(F.pmod(F.unix_micros("submitted_at"), F.lit(24 * HOUR_US)) / HOUR_US).cast("int")
    return j.na.fill(0, ["instructions", "entangling", "depth"]).select(
        "run_id", "backend_flags", "shots", "qubits", "width", "instructions", "entangling", "depth", hour.alias("hour"), "readout_error",
        F.when(F.col("status") == "failed", 1).when(F.col("status") == "done", 0).alias("failed"))


def predict_failures(rows: DataFrame, reg: float = 0.01, holdout_percent: int = 20) -> DataFrame:
    """Every run's probability of failing, from :func:`features`; pass a materialized table.

    ``split`` is 'train', 'test' or, for runs without a result, 'open'.  An unknown readout error counts as the mean of
    the known ones, with a flag of its own.  With no finished run to learn from, the result is empty.
    """
    held = F.pmod(F.xxhash64("run_id", F.lit("split")), F.lit(100)) < holdout_percent
    usual = rows.agg(F.avg("readout_error")).first()[0] or 0.0
    angle = F.col("hour") * (2 * 3.141592653589793 / 24)
    numbers = F.array(*(F.coalesce(F.col(c), F.lit(0)).cast("double") for c in ("shots", "qubits", "width", "instructions", "entangling", "depth")),
                      F.coalesce("readout_error", F.lit(usual)), F.col("readout_error").isNull().cast("double"), F.sin(angle), F.cos(angle))
    x = rows.select("run_id", F.when(F.col("failed").isNull(), "open").when(held, "test").otherwise("train").alias("split"),
                    F.col("failed").alias("label"),
                    F.concat(numbers, F.transform("backend_flags", lambda f: f.cast("double"))).alias("x"))
    train = x.filter(F.col("split") == "train")
    if train.isEmpty():
        return x.limit(0).select("run_id", "split", "label", F.lit(0.0).alias("p_failed"), F.lit(0).alias("predicted"))
    model = LogisticRegression(regParam=reg, maxIter=50).fit(train.select("label", array_to_vector("x").alias("features")))
    # the fitted line as plain columns: the model's own transform passes every row through several functions that Spark can't always ship
    terms = F.zip_with("x", F.array(*map(F.lit, model.coefficients.toArray().tolist())), lambda v, c: v * c)
    margin = F.aggregate(terms, F.lit(0.0), lambda total, t: total + t) + F.lit(model.intercept)
    p = 1 / (1 + F.exp(-margin))
    return x.select("run_id", "split", "label", p.alias("p_failed"), (p > 0.5).cast("int").alias("predicted"))


# ---------------------------------------------------------------- jobs over the service tables

def run_features(spark: SparkSession, base: str) -> DataFrame:
    backends = sorted(r[0] for r in read_table(spark, base, "runs").select("backend").distinct().collect())  # one row per device
    catalog = cut_lineage(run_catalog_of(spark, base))
    instr = cut_lineage(circuits.runnable(spark, base).select("program_id", "step", "opcode", "args", "arity"))
    return features(catalog, backends, instr, valid_programs(read_table(spark, base, "programs")),
                    calibration_at_submit(catalog, read_table(spark, base, "calibrations")))


def run_failure_model(spark: SparkSession, base: str) -> DataFrame:
    """Per run: split, result if known, predicted probability of failing and class."""
    return predict_failures(cut_lineage(run_features(spark, base)))


# ---------------------------------------------------------------- reference SQL (DuckDB)

RUN_FEATURES_SQL = f"""
SELECT c.run_id, list_transform((SELECT list(DISTINCT backend ORDER BY backend) FROM runs), lambda b: CAST(b = c.backend AS INTEGER)) AS backend_flags,
       c.shots, c.qubits, c.width, coalesce(g.instructions, 0) AS instructions, coalesce(g.two_qubit + g.multi_qubit, 0) AS entangling,
       coalesce(d.depth, 0) AS depth, CAST((epoch_us(c.submitted_at) // 3600000000) % 24 AS INTEGER) AS hour, a.readout_error,
       CASE c.status WHEN 'failed' THEN 1 WHEN 'done' THEN 0 END AS failed
FROM ({V.sql([V.PROGRAMS, V.STATUS, V.CATALOG], "SELECT * FROM catalog")}) c
LEFT JOIN ({circuits.PROGRAM_GATE_COUNTS_SQL}) g USING (program_id) LEFT JOIN ({circuits.CIRCUIT_DEPTH_SQL}) d USING (program_id)
LEFT JOIN (SELECT run_id, avg((p01 + p10) / 2) AS readout_error FROM ({CALIBRATION_ASOF_SQL}) GROUP BY run_id) a USING (run_id)"""
