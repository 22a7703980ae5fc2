"""Mixing sources to target weights: each document is repeated a Poisson-distributed number of times."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ketframe.llm.common import keep, read_table

UNIT = 1.0 / (1 << 53)


def poisson_steps(mean: float) -> tuple[int, list[float]]:
    """A Poisson distribution's cumulative probabilities: the first count of note, and P(count <= k) from there on.

    Counts outside have a total probability below what a 53-bit uniform number can hit.
    """
    if not mean > 0:
        return 0, [1.0]
    reach = 10 * math.sqrt(mean) + 40
    low, high = max(0, int(mean - reach)), int(mean + reach)
    logs = np.array([k * math.log(mean) - mean - math.lgamma(k + 1) for k in range(low, high + 1)])
    total = np.cumsum(np.exp(logs))
    return low, [*total[total < 1 - UNIT].tolist(), 1.0]


def repetition_rates(docs: DataFrame, source: Column, size: Column, weights: dict[str, float] | None = None,
                     flatten: float = 0.5, epochs: float = 1.0) -> DataFrame:
    """``(source, rate)``: how often to repeat each source's documents on average.

    ``weights`` gives target shares of the mixture; sources that it doesn't name get none. Without it, a source's share is its
    size to the power ``flatten``, which lifts small sources. The mixture is ``epochs`` times as large as ``docs``.
    """
    sizes = docs.groupBy(source.alias("source")).agg(F.sum(size).cast("double").alias("size"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", F.lit(flatten)))
    else:
        named = F.create_map(*(F.lit(x) for kv in weights.items() for x in (kv[0], float(kv[1])))) if weights else F.lit(None)
        sizes = sizes.withColumn("weight", F.coalesce(named[F.col("source")] if weights else named.cast("double"), F.lit(0.0)))
    total = sizes.agg(F.sum("size").alias("all"), F.sum("weight").alias("weights"))
    rate = F.col("weight") / F.col("weights") * F.col("all") * epochs / F.col("size")
    return sizes.crossJoin(F.broadcast(total)).select(  # total is one row
        "source", F.when((F.col("size") > 0) & (F.col("weights") > 0), rate).otherwise(0.0).alias("rate"))


def repeated_rows(docs: DataFrame, weights: dict[str, float] | None = None, flatten: float = 0.5, epochs: float = 1.0, seed: int = 42,
                  doc_id: str = "doc_id", source: str = "source", text: str = "text", most_broadcast: int = 100_000) -> DataFrame:
    """``(row, copy)``: the documents repeated to their source's target weight, in random order, with copies numbered from 1.

    A document's number of copies is read off the Poisson distribution of its source's rate at a uniform number hashed from
    its id and the seed. So a run gives the same copies each time, on any cluster, and rows that share an id share
    their number. A document's size is its text's length, plus one so that empty texts count. Documents without a source
    form a source of their own, and those without an id share one number. All columns are kept, inside ``row``.
    """
    name = F.col(source).cast("string")
    sizes = F.coalesce(F.length(text), F.lit(0)).cast("long") + 1
    rates = repetition_rates(docs, name, sizes, weights, flatten, epochs)

    def steps(batches):
        for b in batches:
            found = [poisson_steps(r) for r in b.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array([f[0] for f in found], pa.int32()),
                                              pa.array([f[1] for f in found], pa.list_(pa.float64()))], ["of", "low", "steps"])

    steps_of = keep(rates.mapInArrow(steps, "of string, low int, steps array<double>"), "rates")
    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), name.alias("source"))
    joined = rows.join(F.broadcast(steps_of) if steps_of.count() <= most_broadcast else steps_of, F.col("source").eqNullSafe(F.col("of")))
    uniform = F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 11) * F.lit(UNIT)
    copies = F.col("low") + F.size(F.filter("steps", lambda p: p <= uniform))
    repeated = joined.select("row", "id", copies.alias("n")).where("n > 0").select("row", "id", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy"))
    place = F.xxhash64("id", "copy", F.lit(seed + 1))
    return repeated.select("row", "copy", place.alias("place")).repartition("place").sortWithinPartitions("place").drop("place")


def mix(docs: DataFrame, **options) -> DataFrame:
    """The rows of :func:`repeated_rows` with the columns of ``docs``. ``copy`` takes the place of a column of that name."""
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c != "copy"]
    return repeated_rows(docs, **options).select(*kept, "copy")


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents, mixed so that each source's share is the square root of its size."""
    return mix(read_table(spark, base, "documents"))


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The mixture with the columns of ``docs``, whatever their names. Odd rows are treated as in :func:`repeated_rows`."""
    return repeated_rows(docs).select("row.*")
