"""Shot records: repeats, validity, quarantine and incremental loading.

The shots table is by far the largest.  Copies of a ``(run_id, shot)`` row
are removed with one exchange hashed on both columns, which spreads even a
run holding a large share of all shots over every task.  Validity needs only
each run's measured width, a per-run table that adaptive execution
broadcasts when it is small and otherwise joins with skew splitting.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ketframe.functions.timeutil import utc_date
from ketframe.sources.tables import spread_rows

SHOT_COLUMNS = ["run_id", "shot", "outcome", "measured_at"]


def fits_width(outcome, width):
    """0 <= outcome < 2^width, without overflowing for wide registers."""
    return (outcome >= 0) & (F.call_function("shiftright", outcome, width) == 0)


def shot_reason(width="width", outcome="outcome"):
    w, o = F.col(width), F.col(outcome)
    return (F.when(w.isNull(), "unknown_run")
            .when(o.isNull(), "null_outcome")
            .when(~fits_width(o, w), "outside_width"))


def classify_shots(shots: DataFrame, widths: DataFrame, dedup: bool = True) -> DataFrame:
    """Shots (copies once) with their run's width and a ``reason`` (NULL when valid)."""
    d = shots.select(*SHOT_COLUMNS)
    if dedup:
        d = spread_rows(d, "run_id", "shot").dropDuplicates(["run_id", "shot"])
    j = d.join(widths.select("run_id", "width"), "run_id", "left")
    return j.withColumn("reason", shot_reason())


def valid_shots(shots: DataFrame, widths: DataFrame, dedup: bool = True) -> DataFrame:
    """One row per valid (run_id, shot) with its UTC day; with ``dedup`` off, copies too."""
    c = classify_shots(shots, widths, dedup)
    return c.filter(F.col("reason").isNull()).select(*SHOT_COLUMNS, utc_date("measured_at").alias("day"))


def shot_quarantine(shots: DataFrame, widths: DataFrame) -> DataFrame:
    """Invalid shots with the first reason that applies."""
    c = classify_shots(shots, widths)
    return c.filter(F.col("reason").isNotNull()).select(*SHOT_COLUMNS, "reason")


def write_shots(shots: DataFrame, widths: DataFrame, path: str) -> DataFrame:
    """Add the shots that aren't there yet to the table at ``path``, and return all valid ones of it.

    One pass writes both clean and quarantined shots: rows are partitioned by ``reason`` (NULL for clean shots, else why a shot is
    quarantined) and then by UTC day, in files whose number follows from the size of a day. Repeating a load that
    stopped completes it. A shot whose run was unknown is added again once the run is known.
    """
    rows = classify_shots(shots, widths).select(*SHOT_COLUMNS, "reason", utc_date("measured_at").alias("day"))
    spark, schema = shots.sparkSession, rows.schema
    try:
        there = spark.read.schema(schema).parquet(path)
    except AnalysisException as e:  # the first load
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        unknown = F.coalesce(F.col("reason") == "unknown_run", F.lit(False))
        held = there.groupBy("run_id", "shot").agg(F.bool_and(unknown).alias("_waits"))
        new = F.col("_waits").isNull() | (F.col("_waits") & ~unknown)
        rows = rows.join(held, ["run_id", "shot"], "left").where(new).select(*schema.names)
    rows.hint("rebalance", F.col("reason"), F.col("day")).write.mode("append").partitionBy("reason", "day").parquet(path)
    return spark.read.schema(schema).parquet(path).filter(F.col("reason").isNull()).select(*SHOT_COLUMNS, "day")


def ingest_shots_stream(spark: SparkSession, source: str, widths: DataFrame, clean_out: str, quarantine_out: str,
                        checkpoint: str, schema=None, glob: str | None = None,
                        available_now: bool = True) -> list[StreamingQuery]:
    """Incrementally load shot files from ``source`` into clean and quarantine tables.

    Each new file is read once; copies are removed across all batches by the
    stream's deduplication state; valid shots are appended to ``clean_out``
    partitioned by day and invalid ones to ``quarantine_out``.  Both sinks
    are Spark's exactly-once file sinks and both queries keep their progress
    under ``checkpoint``, so a stop and restart resumes without loss or
    repeats.  Shots of a run that isn't registered yet are quarantined as
    'unknown_run'; read the result with :func:`ingested_shots`, which admits
    them once the run is known.  With ``available_now`` the queries process what is there and
    stop; otherwise they keep running.
    """
    reader = spark.readStream
    if schema is None:
        schema = spark.read.parquet(source).schema
    reader = reader.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.parquet(source).select(*SHOT_COLUMNS)
    # Copies are identical rows, so deduplicating each output separately is exact.
    classified = raw.join(widths.select("run_id", "width"), "run_id", "left").withColumn("reason", shot_reason())
    clean = (classified.filter(F.col("reason").isNull())
             .select(*SHOT_COLUMNS, utc_date("measured_at").alias("day"))
             .dropDuplicates(["run_id", "shot"]))
    bad = (classified.filter(F.col("reason").isNotNull())
           .select(*SHOT_COLUMNS, "reason")
           .dropDuplicates(["run_id", "shot"]))
    trig = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    q1 = (clean.writeStream.format("parquet").partitionBy("day").outputMode("append")
          .option("checkpointLocation", f"{checkpoint.rstrip('/')}/clean").trigger(**trig).start(clean_out))
    q2 = (bad.writeStream.format("parquet").outputMode("append")
          .option("checkpointLocation", f"{checkpoint.rstrip('/')}/quarantine").trigger(**trig).start(quarantine_out))
    return [q1, q2]


def ingested_shots(spark: SparkSession, clean_out: str, quarantine_out: str, widths: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean shots and quarantine of an ingest, by the runs known now.

    Only quarantined shots of unknown runs are checked again.
    """
    clean, bad = spark.read.parquet(clean_out), spark.read.parquet(quarantine_out)
    waiting = classify_shots(bad.filter(F.col("reason") == "unknown_run"), widths, dedup=False)
    late = waiting.filter(F.col("reason").isNull()).select(*SHOT_COLUMNS, utc_date("measured_at").alias("day"))
    late = late.join(clean.select("run_id", "shot"), ["run_id", "shot"], "left_anti")
    still = waiting.filter(F.col("reason").isNotNull()).select(*SHOT_COLUMNS, "reason")
    return (clean.select(*SHOT_COLUMNS, "day").union(late.select(*SHOT_COLUMNS, "day")),
            bad.filter(F.col("reason") != "unknown_run").select(*SHOT_COLUMNS, "reason").union(still))
