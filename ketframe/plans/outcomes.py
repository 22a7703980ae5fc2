"""Measured outcomes: counts, distributions, marginals, expectations and sketches.

Everything starts from :func:`outcome_counts_of`, which reads the shots table
once, removes copies with an exchange hashed on ``(run_id, shot)`` (even for
a run holding a large share of all shots) and aggregates to one row per run
and outcome before any join.  Validity (``0 <= outcome < 2^width``) is then
checked on that small aggregate against the run catalog.  Later jobs work on
counts, whose size is bounded by distinct outcomes, never by shots.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ketframe.functions import bits as B
from ketframe.operators.flags import distribution_report, marginalize
from ketframe.operators.linalg import cut_lineage
from ketframe.operators.ordering import top_k_per_group
from ketframe.operators.reshape import rows_to_vector
from ketframe.plans import reference_views as V
from ketframe.plans.runs import distinct_values, run_catalog_of
from ketframe.sources.shots import fits_width, valid_shots, write_shots
from ketframe.sources.tables import new_folder, read_table, spread_rows


def counts_from_shots(shots: DataFrame, catalog: DataFrame) -> DataFrame:
    """``run_id, outcome, shots, share`` over valid shots, copies once."""
    d = spread_rows(shots.select("run_id", "shot", "outcome"), "run_id", "shot").dropDuplicates(["run_id", "shot"])
    c = d.groupBy("run_id", "outcome").agg(F.count(F.lit(1)).alias("shots"))
    w = catalog.select("run_id", "width")
    c = c.join(w, "run_id").filter(F.col("outcome").isNotNull() & fits_width(F.col("outcome"), F.col("width")))
    # a wide register can give a run about one row per shot, so its total is a partial aggregate joined back
    # (one row per run) rather than a window that would hold a heavy run's rows in one task
    tot = c.groupBy("run_id").agg(F.sum("shots").alias("_total"))
    return c.join(tot, "run_id").select("run_id", "outcome", "shots", (F.col("shots") / F.col("_total")).alias("share"))


def outcome_counts_of(spark: SparkSession, base: str, catalog: DataFrame | None = None) -> DataFrame:
    cat = catalog if catalog is not None else run_catalog_of(spark, base)
    return counts_from_shots(read_table(spark, base, "shots"), cat)


def distribution(counts: DataFrame, catalog: DataFrame) -> DataFrame:
    j = counts.join(catalog.select("run_id", "width"), "run_id")
    return distribution_report(j, ["run_id"], "outcome", "share", "width")


def marginal(counts: DataFrame, catalog: DataFrame, bits: Sequence[int] = (0, 1)) -> DataFrame:
    bits = B.check_positions(bits)
    if not bits:
        raise ValueError("bits must not be empty")
    j = counts.join(catalog.select("run_id", "width"), "run_id").filter(F.col("width") > max(bits))
    g = marginalize(j, ["run_id"], "outcome", "shots", bits, out="value")
    return g.withColumn("share", F.col("shots") / F.sum("shots").over(Window.partitionBy("run_id")))


def to_physical(counts: DataFrame, catalog: DataFrame) -> DataFrame:
    j = counts.join(catalog.select("run_id", "measurements"), "run_id")
    return (j.groupBy("run_id", B.scatter_by(F.col("outcome"), F.col("measurements")).alias("physical"))
            .agg(F.sum("shots").alias("shots")))


def _bit_rows(counts: DataFrame, catalog: DataFrame) -> DataFrame:
    j = counts.join(catalog.select("run_id", "width", "measurements"), "run_id")
    return j.select("run_id", "outcome", "shots", "measurements",
                    F.explode(F.sequence(F.lit(0), F.col("width") - 1)).alias("j"))


def expectations(counts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Z expectation per run and measured qubit: (n0 - n1) / n."""
    r = _bit_rows(counts, catalog)
    sign = F.lit(1) - 2 * B.bit_of(F.col("outcome"), F.col("j"))
    g = r.groupBy("run_id", "j").agg(F.sum(sign * F.col("shots")).alias("_s"), F.sum("shots").alias("shots"),
                                     F.first("measurements").alias("m"))
    return g.select("run_id", F.get(F.col("m"), F.col("j")).alias("qubit"), (F.col("_s") / F.col("shots")).alias("z"),
                    "shots")


def correlations(counts: DataFrame, catalog: DataFrame) -> DataFrame:
    """ZZ correlation and its connected part for every pair of measured bits."""
    j = counts.join(catalog.select("run_id", "width", "measurements"), "run_id")
    idx = F.sequence(F.lit(0), F.col("width") - 1)
    pairs = F.flatten(F.transform(idx, lambda a: F.transform(F.filter(idx, lambda b: b > a),
                                                             lambda b: F.struct(a.alias("a"), b.alias("b")))))
    r = j.select("run_id", "outcome", "shots", "measurements", F.explode(pairs).alias("p"))
    ba, bb = B.bit_of(F.col("outcome"), F.col("p.a")), B.bit_of(F.col("outcome"), F.col("p.b"))
    za, zb = F.lit(1) - 2 * ba, F.lit(1) - 2 * bb
    g = r.groupBy("run_id", F.col("p.a").alias("a"), F.col("p.b").alias("b")).agg(
        F.sum(za * zb * F.col("shots")).alias("_zz"), F.sum(za * F.col("shots")).alias("_za"),
        F.sum(zb * F.col("shots")).alias("_zb"), F.sum("shots").alias("_n"), F.first("measurements").alias("m"))
    zz = F.col("_zz") / F.col("_n")
    return g.select("run_id", F.get(F.col("m"), F.col("a")).alias("qubit_a"), F.get(F.col("m"), F.col("b")).alias("qubit_b"),
                    zz.alias("zz"), (zz - (F.col("_za") / F.col("_n")) * (F.col("_zb") / F.col("_n"))).alias("connected"))


def entropy(counts: DataFrame, catalog: DataFrame) -> DataFrame:
    g = counts.groupBy("run_id").agg(F.count(F.lit(1)).alias("distinct_outcomes"),
                                     (-F.sum(F.col("share") * F.log2("share"))).alias("entropy_bits"))
    g = g.join(catalog.select("run_id", "width"), "run_id")
    return g.select("run_id", "distinct_outcomes", (F.col("entropy_bits") + 0.0).alias("entropy_bits"),
                    F.when(F.col("width") == 0, F.lit(0.0)).otherwise(F.col("entropy_bits") / F.col("width"))
                    .alias("normalized"))


def top_outcomes(counts: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    # a run with about one outcome per shot is ranked over hash slices first, never whole in one task
    r = top_k_per_group(counts, ["run_id"], [("shots", "desc"), "outcome"], k, spread=["outcome"])
    r = r.join(catalog.select("run_id", "width"), "run_id")
    return r.select("run_id", F.col("rank").cast("int"), B.label(F.col("outcome"), F.col("width")).alias("bits"), "shots")


def completeness(runs: DataFrame, shots: DataFrame) -> DataFrame:
    rec = spread_rows(shots.select("run_id", "shot"), "run_id", "shot").dropDuplicates().groupBy("run_id").agg(F.count(F.lit(1)).alias("recorded"))
    r = runs.filter(F.col("shots").isNotNull()).select("run_id", F.col("shots").alias("requested"))
    j = r.join(rec, "run_id", "left").withColumn("recorded", F.coalesce("recorded", F.lit(0)).cast("long"))
    status = (F.when(F.col("recorded") == F.col("requested"), "complete")
              .when(F.col("recorded") < F.col("requested"), "short").otherwise("over"))
    return j.select("run_id", "requested", "recorded", status.alias("status"))


def histogram_arrays(counts: DataFrame, catalog: DataFrame) -> DataFrame:
    j = counts.join(catalog.select("run_id", "width"), "run_id")
    j = j.withColumn("_n", B.one(F.col("width")))
    v = rows_to_vector(j, ["run_id", "width"], "outcome", "shots", out="counts", size="_n",
                       fill=F.lit(0).cast("long"))
    return v.select("run_id", "width", "counts")


def program_totals(counts: DataFrame, runs: DataFrame) -> DataFrame:
    j = counts.join(runs.select("run_id", "program_id", "backend"), "run_id")
    g = j.groupBy("program_id", "backend", "outcome").agg(F.sum("shots").alias("shots"))
    per = j.groupBy("program_id", "backend").agg(F.countDistinct("run_id").alias("runs"), F.sum("shots").alias("_tot"))
    out = g.join(per, ["program_id", "backend"])
    return out.select("program_id", "backend", "outcome", "shots", "runs", (F.col("shots") / F.col("_tot")).alias("share"))


def distinct_outcomes(valid: DataFrame) -> DataFrame:
    """Valid shots and distinct outcomes per run."""
    return distinct_values(valid, ["run_id"], "outcome", "distinct_outcomes", "shots").select("run_id", "shots", "distinct_outcomes")


def frequent(counts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Outcomes holding at least ``min_share`` of a run's valid shots.

    Counts come from the pre-aggregated per-run table, which Spark builds with
    partial aggregation per task (memory bounded by distinct outcomes per
    task, spilling when needed), so the reported counts are exact.
    """
    return counts.filter(F.col("share") >= min_share).select("run_id", "outcome", "shots")


def sample(valid: DataFrame, k: int = 100, seed: int = 17, block: int = 65536) -> DataFrame:
    """``min(k, n)`` distinct shots per run, each equally likely; ``valid`` may hold copies.

    Shots are ranked by a seeded hash of ``(run_id, shot)``, in two levels: first
    within blocks of shot numbers, so that a run with very many shots is never
    ranked in one task, then among the k smallest keys of each block.  Copies
    share a rank and are dropped among those few.  Most runs fit one block, so
    that only about k of their shots are exchanged again.
    """
    key = F.xxhash64(F.col("run_id"), F.col("shot"), F.lit(seed))
    v = valid.select("run_id", "shot", "outcome", "measured_at", key.alias("_key"), F.floor(F.col("shot") / block).alias("_block"))
    # an explicit exchange on (run, block): partitioning by run alone would keep a heavy run in one task
    v = v.repartition("run_id", "_block")
    in_block = Window.partitionBy("run_id", "_block").orderBy("_key", "shot")
    cand = v.withColumn("_r", F.dense_rank().over(in_block)).filter(F.col("_r") <= k).dropDuplicates(["run_id", "_block", "shot"])
    in_run = Window.partitionBy("run_id").orderBy("_key", "shot")
    out = cand.withColumn("_r", F.row_number().over(in_run)).filter(F.col("_r") <= k)
    return out.select("run_id", "shot", "outcome", "measured_at")


def bootstrap(counts: DataFrame, replicates: int = 200, level: float = 0.95, seed: int = 7, whole: int = 10_000) -> DataFrame:
    """Percentile intervals for each run's outcome shares by the Poisson bootstrap.

    Resampling shots with Poisson(1) weights makes an outcome seen c times
    appear Poisson(c) times in a replicate, so each (run, outcome) row draws
    its replicates at once, from a generator seeded by the row's keys.  A run
    of up to ``whole`` outcomes is drawn, added up and summarised within one
    task, so its replicates never leave it.  Runs with more are spread over
    tasks and drawn twice: first for the totals of their replicates, then for
    the shares.
    """
    if replicates < 2:
        raise ValueError("replicates must be at least 2")
    columns = "run_id long, outcome long, shots long, share double"

    def draw(rows: pd.DataFrame) -> np.ndarray:
        keys = zip(rows["run_id"], rows["outcome"], rows["shots"])
        return np.stack([np.random.default_rng([seed, int(r) % 2**64, int(o) % 2**64]).poisson(float(n), replicates) for r, o, n in keys])

    def intervals(rows: pd.DataFrame, draws: np.ndarray, totals: np.ndarray) -> pd.DataFrame:
        shares = np.divide(draws, totals, out=np.zeros(draws.shape), where=totals > 0)
        lower, upper = np.quantile(shares, [(1 - level) / 2, 1 - (1 - level) / 2], axis=1)
        return rows[["run_id", "outcome", "shots", "share"]].assign(lower=lower, upper=upper, std_error=shares.std(axis=1, ddof=1), replicates=replicates)

    def sums(rows: pd.DataFrame, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row of each stretch of one run, and the stretch's totals by replicate."""
        runs = rows["run_id"].to_numpy()
        first = np.flatnonzero(np.append(True, runs[1:] != runs[:-1]))
        return first, np.add.reduceat(draws, first, axis=0)

    def whole_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # the last run may go on in the next batch
        for batch in chain(batches, [None]):
            rows = held if batch is None else batch if held is None else pd.concat([held, batch], ignore_index=True)
            if rows is None or rows.empty:
                continue
            going_on = (rows["run_id"] == rows["run_id"].iloc[-1]) & (batch is not None)
            held, rows = rows[going_on], rows[~going_on]
            if len(rows):
                first, totals = sums(rows, draws := draw(rows))
                yield intervals(rows, draws, np.repeat(totals, np.diff(first, append=len(rows)), axis=0))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                first, totals = sums(rows, draw(rows))
                yield pd.DataFrame({"run_id": rows["run_id"].to_numpy()[first], "t": list(totals)})

    def with_totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                yield intervals(rows, draw(rows), np.stack(rows["totals"]))

    rows = cut_lineage(counts.select("run_id", "outcome", "shots", "share"))
    result = f"{columns}, lower double, upper double, std_error double, replicates int"
    large = cut_lineage(rows.groupBy("run_id").count().where(F.col("count") > whole).select("run_id"))
    small = spread_rows(rows.join(large, "run_id", "left_anti"), "run_id", of=rows, rows=100_000).sortWithinPartitions("run_id")
    out = small.mapInPandas(whole_runs, result)
    if large.isEmpty():
        return out
    share = F.pmod(F.xxhash64("outcome"), F.lit(64))
    spread = spread_rows(rows.join(large, "run_id").withColumn("part", share), "run_id", "part", of=rows, rows=100_000).sortWithinPartitions("run_id")
    parts = spread.mapInPandas(add_up, "run_id long, t array<long>").groupBy("run_id").agg(F.collect_list("t").alias("t"))
    totals = parts.select("run_id", F.aggregate(F.slice("t", 2, F.size("t")), F.col("t")[0], lambda a, b: F.zip_with(a, b, lambda x, y: x + y)).alias("totals"))
    dealt = spread_rows(totals.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(63)).cast("array<long>"))), "run_id", "part", of=rows, rows=100_000)
    return out.unionByName(spread.join(dealt, ["run_id", "part"]).mapInPandas(with_totals, result))


# ---------------------------------------------------------------- jobs over the service tables

def _counts_and_catalog(spark: SparkSession, base: str):
    # the catalog feeds the counts and the job's own join; materialize it once
    cat = cut_lineage(run_catalog_of(spark, base))
    return outcome_counts_of(spark, base, cat), cat


def valid_shots_of(spark: SparkSession, base: str) -> DataFrame:
    return valid_shots(read_table(spark, base, "shots"), run_catalog_of(spark, base))


def ingest_shots(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Add new shots, clean and quarantined, by day to the table at ``path`` (a new folder by default) and return all clean ones."""
    return write_shots(read_table(spark, base, "shots"), run_catalog_of(spark, base), path or new_folder(spark, "shots"))


def outcome_counts(spark: SparkSession, base: str) -> DataFrame:
    return outcome_counts_of(spark, base)


def outcome_distribution(spark: SparkSession, base: str) -> DataFrame:
    c, cat = _counts_and_catalog(spark, base)
    return distribution(c, cat)


def marginal_distribution(spark: SparkSession, base: str, bits: Sequence[int] = (0, 1)) -> DataFrame:
    c, cat = _counts_and_catalog(spark, base)
    return marginal(c, cat, bits)


def outcomes_to_physical(spark: SparkSession, base: str) -> DataFrame:
    c, cat = _counts_and_catalog(spark, base)
    return to_physical(c, cat)


def qubit_expectations(spark: SparkSession, base: str) -> DataFrame:
    c, cat = _counts_and_catalog(spark, base)
    return expectations(c, cat)


def pair_correlations(spark: SparkSession, base: str) -> DataFrame:
    c, cat = _counts_and_catalog(spark, base)
    return correlations(c, cat)


def outcome_entropy(spark: SparkSession, base: str) -> DataFrame:
    c, cat = _counts_and_catalog(spark, base)
    return entropy(c, cat)


def top_outcomes_per_run(spark: SparkSession, base: str) -> DataFrame:
    c, cat = _counts_and_catalog(spark, base)
    return top_outcomes(c, cat)


def run_completeness(spark: SparkSession, base: str) -> DataFrame:
    return completeness(read_table(spark, base, "runs"), read_table(spark, base, "shots"))


def outcome_histogram_arrays(spark: SparkSession, base: str) -> DataFrame:
    c, cat = _counts_and_catalog(spark, base)
    return histogram_arrays(c, cat)


def program_outcome_totals(spark: SparkSession, base: str) -> DataFrame:
    return program_totals(outcome_counts_of(spark, base), read_table(spark, base, "runs"))


def distinct_outcomes_approx(spark: SparkSession, base: str) -> DataFrame:
    return distinct_outcomes(valid_shots_of(spark, base))


def frequent_outcomes_approx(spark: SparkSession, base: str) -> DataFrame:
    return frequent(outcome_counts_of(spark, base))


def shot_sample_per_run(spark: SparkSession, base: str) -> DataFrame:
    return sample(valid_shots(read_table(spark, base, "shots"), run_catalog_of(spark, base), dedup=False))


def bootstrap_outcome_intervals(spark: SparkSession, base: str) -> DataFrame:
    return bootstrap(outcome_counts_of(spark, base))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_COUNTS = [V.PROGRAMS, V.STATUS, V.CATALOG, V.SHOTS]
_LABEL = "right(lpad(bin(c.outcome), 64, '0'), cat.width)"
_ROUNDED = "CAST(round(CAST(c.share AS DECIMAL(38, 18)), 4) AS DECIMAL(5, 4))"

INGEST_SHOTS_SQL = V.sql(_COUNTS, f"""
SELECT run_id, shot, outcome, measured_at, {V.utc_day("measured_at")} AS day FROM valid_shots""")

OUTCOME_COUNTS_SQL = V.sql(_COUNTS, "SELECT run_id, outcome, shots, share FROM counts")

OUTCOME_DISTRIBUTION_SQL = V.sql(_COUNTS, f"""
SELECT c.run_id, {_LABEL} AS bits, {_ROUNDED} AS probability
FROM counts c JOIN catalog cat USING (run_id) WHERE {_ROUNDED} >= 0.0001""")

MARGINAL_DISTRIBUTION_SQL = V.sql(_COUNTS, """
SELECT run_id, value, sum(shots) AS shots, sum(shots) / sum(sum(shots)) OVER (PARTITION BY run_id) AS share
FROM (SELECT c.run_id, ((c.outcome >> 0) & 1) | (((c.outcome >> 1) & 1) << 1) AS value, c.shots
      FROM counts c JOIN catalog cat USING (run_id) WHERE cat.width > 1)
GROUP BY run_id, value""")

OUTCOMES_TO_PHYSICAL_SQL = V.sql(_COUNTS, """
SELECT run_id, physical, sum(shots) AS shots FROM (
  SELECT c.run_id, c.shots, CAST(list_sum(list_transform(generate_series(1, len(cat.measurements)),
         lambda j: ((c.outcome >> (j - 1)) & 1) << cat.measurements[j])) AS BIGINT) AS physical
  FROM counts c JOIN catalog cat USING (run_id)) GROUP BY run_id, physical""")

_BITS = """
bitrows AS (SELECT c.run_id, c.outcome, c.shots, cat.measurements, unnest(generate_series(0, cat.width - 1)) AS j
            FROM counts c JOIN catalog cat USING (run_id))"""

QUBIT_EXPECTATIONS_SQL = V.sql(_COUNTS + [_BITS], """
SELECT run_id, measurements[j + 1] AS qubit, sum(shots * (1 - 2 * ((outcome >> j) & 1))) / sum(shots) AS z,
       sum(shots) AS shots
FROM bitrows GROUP BY run_id, j, measurements""")

PAIR_CORRELATIONS_SQL = V.sql(_COUNTS + [_BITS, """
pairrows AS (SELECT run_id, outcome, shots, measurements, j AS a, unnest(generate_series(0, len(measurements) - 1)) AS b
             FROM bitrows),
agg AS (SELECT run_id, measurements, a, b, sum(shots) AS n,
               sum(shots * (1 - 2 * ((outcome >> a) & 1)) * (1 - 2 * ((outcome >> b) & 1))) AS zz,
               sum(shots * (1 - 2 * ((outcome >> a) & 1))) AS za, sum(shots * (1 - 2 * ((outcome >> b) & 1))) AS zb
        FROM pairrows WHERE a < b GROUP BY run_id, measurements, a, b)"""], """
SELECT run_id, measurements[a + 1] AS qubit_a, measurements[b + 1] AS qubit_b, zz / n AS zz,
       zz / n - (za / n) * (zb / n) AS connected FROM agg""")

OUTCOME_ENTROPY_SQL = V.sql(_COUNTS, """
SELECT c.run_id, count(*) AS distinct_outcomes, -sum(c.share * log2(c.share)) AS entropy_bits,
       CASE WHEN cat.width = 0 THEN 0.0 ELSE -sum(c.share * log2(c.share)) / cat.width END AS normalized
FROM counts c JOIN catalog cat USING (run_id) GROUP BY c.run_id, cat.width""")

TOP_OUTCOMES_PER_RUN_SQL = V.sql(_COUNTS, f"""
SELECT run_id, rank, bits, shots FROM (
  SELECT c.run_id, CAST(row_number() OVER (PARTITION BY c.run_id ORDER BY c.shots DESC, c.outcome) AS INTEGER) AS rank,
         {_LABEL} AS bits, c.shots FROM counts c JOIN catalog cat USING (run_id)) WHERE rank <= 10""")

RUN_COMPLETENESS_SQL = """
SELECT r.run_id, r.shots AS requested, coalesce(n, 0) AS recorded,
       CASE WHEN coalesce(n, 0) = r.shots THEN 'complete' WHEN coalesce(n, 0) < r.shots THEN 'short' ELSE 'over' END AS status
FROM runs r LEFT JOIN (SELECT run_id, count(DISTINCT shot) AS n FROM shots GROUP BY run_id) s USING (run_id)
WHERE r.shots IS NOT NULL"""

OUTCOME_HISTOGRAM_ARRAYS_SQL = V.sql(_COUNTS, """
SELECT g.run_id, cat.width, list_transform(range(CAST(1 AS BIGINT) << cat.width),
       lambda v: coalesce(list_sum(list_transform(list_filter(g.entries, lambda e: e.o = v), lambda e: e.n)), 0)) AS counts
FROM (SELECT run_id, list({'o': outcome, 'n': shots}) AS entries FROM counts GROUP BY run_id) g
JOIN catalog cat USING (run_id)""")

PROGRAM_OUTCOME_TOTALS_SQL = V.sql(_COUNTS, """
SELECT r.program_id, r.backend, c.outcome, sum(c.shots) AS shots,
       max(t.runs) AS runs, sum(c.shots) / max(t.total) AS share
FROM counts c JOIN runs r USING (run_id)
JOIN (SELECT r2.program_id, r2.backend, count(DISTINCT c2.run_id) AS runs, sum(c2.shots) AS total
      FROM counts c2 JOIN runs r2 USING (run_id) GROUP BY 1, 2) t ON t.program_id = r.program_id AND t.backend = r.backend
GROUP BY r.program_id, r.backend, c.outcome""")

DISTINCT_OUTCOMES_SQL = V.sql(_COUNTS, """
SELECT run_id, count(*) AS shots, count(DISTINCT outcome) AS distinct_outcomes FROM valid_shots GROUP BY run_id""")

FREQUENT_OUTCOMES_SQL = V.sql(_COUNTS, "SELECT run_id, outcome, shots FROM counts WHERE share >= 0.01")
