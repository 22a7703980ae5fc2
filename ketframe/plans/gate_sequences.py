"""Gate sequences on a single qubit's wire that many programs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ketframe.operators.linalg import cut_lineage
from ketframe.plans.circuits import runnable


def wires(instructions: DataFrame) -> DataFrame:
    """``(program_id, qubit, place, entry)``: what happens to each qubit in step order, as ``OPCODE.i`` with its place i among the arguments."""
    rows = instructions.select("program_id", "step", "opcode", F.posexplode("args").alias("i", "qubit"))
    order = Window.partitionBy("program_id", "qubit").orderBy("step")  # one program's lines at most
    return rows.select("program_id", "qubit", F.row_number().over(order).alias("place"), F.concat_ws(".", "opcode", "i").alias("entry"))


def common_sequences(instructions: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Sequences of two successive entries or more that at least two programs and a share of ``min_share`` of all have.

    Sequences grow by one entry per round. A longer one is only counted where both shorter ones in it are common, and the
    places of all others are dropped, so each round is smaller than the one before. A sequence is left out if a longer one with
    it is found in as many programs. There are at most ``1 / min_share`` times as many common sequences as an average program has
    entries, however many programs there are.
    """
    entries = wires(instructions)
    total = instructions.select("program_id").distinct().count()
    after = Window.partitionBy("program_id", "qubit").orderBy("place")
    follows = F.lead("place").over(after) == F.col("place") + 1
    places = entries.select("program_id", "qubit", "place", F.col("entry").alias("sequence"), F.col("entry").alias("last"))
    found, length = None, 1
    while True:
        length += 1
        places = places.select("program_id", "qubit", "place", F.when(follows, F.concat_ws(" ", "sequence", F.lead("last").over(after))).alias("sequence"),
                               F.lead("last").over(after).alias("last")).where("sequence is not null")
        places = cut_lineage(places)
        counts = places.groupBy("sequence", "program_id").agg(F.count("*").alias("uses")).groupBy("sequence").agg(
            F.count("*").alias("programs"), F.sum("uses").alias("uses"))
        common = cut_lineage(counts.where((F.col("programs") >= 2) & (F.col("programs") / F.lit(max(total, 1)) >= min_share)).withColumn("length", F.lit(length)))
        found = common if found is None else found.unionByName(common)
        if common.isEmpty():
            break
        places = places.join(common.select("sequence"), "sequence", "left_semi")
    shorter = F.explode(F.array(F.regexp_replace("sequence", " [^ ]*$", ""), F.regexp_replace("sequence", "^[^ ]* ", "")))
    inside = found.where("length > 2").select(shorter.alias("sequence"), "programs").distinct()
    return found.join(inside, ["sequence", "programs"], "left_anti").select(
        "sequence", "length", "programs", (F.col("programs") / F.lit(max(total, 1))).alias("share"), "uses")


def common_gate_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Gate sequences that at least 5 % of all programs share, as candidates for ready-made blocks."""
    return common_sequences(cut_lineage(runnable(spark, base).select("program_id", "step", "opcode", "args")))
