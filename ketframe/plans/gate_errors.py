"""How much signal each gate type loses per use, estimated from ordinary run results.

A run of a program with ``n_g`` uses of gate g should keep the share ``exp(-sum(n_g * r_g))`` of its ideal signal. The rates ``r_g >= 0`` of
a backend are those that fit all its runs best. The fit is Newton's method: Spark adds up the slope and curvature of all
programs in each round, and the driver solves the small system that is left, one unknown per gate type.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ketframe.operators.linalg import cut_lineage
from ketframe.operators.reshape import rows_to_vector
from ketframe.plans.circuits import resolve
from ketframe.plans.devices import run_signals
from ketframe.plans.outcomes import counts_from_shots
from ketframe.plans.runs import run_catalog_of
from ketframe.plans.states import finals, ideal_per_program
from ketframe.sources.programs import valid_programs
from ketframe.sources.tables import read_table


def least_in_box(slope: np.ndarray, curve: np.ndarray, rates: np.ndarray, rounds: int = 500) -> np.ndarray:
    """The step d that makes ``slope @ d + d @ curve @ d / 2`` least with ``rates + d >= 0``, one coordinate after another."""
    d = np.zeros(len(rates))
    for _ in range(rounds):
        largest = 0.0
        for i in range(len(d)):
            new = max(-rates[i], d[i] - (slope[i] + curve[i] @ d) / curve[i, i])
            largest, d[i] = max(largest, abs(new - d[i])), new
        if largest < 1e-14:
            break
    return d


def fit_rates(rows: DataFrame, gates: int, keep: float = 0.001, rounds: int = 60) -> dict[str, np.ndarray]:
    """Rates per backend that minimise ``sum(w * exp(-h) + c * h) + keep * sum(r^2)`` with ``h = uses @ r``.

    ``rows`` has ``backend, uses array<double>, w, c``; pass a materialized table, as each round reads it once.
    """
    backends = [r[0] for r in rows.select("backend").distinct().collect()]
    rates = {b: np.zeros(gates) for b in backends}
    done, last, step = set(), {}, {}
    for _ in range(rounds):
        if len(done) == len(backends):
            break
        tried = {b: rates[b] + step[b] if b in step else rates[b] for b in backends}

        def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for b, part in frame.groupby("backend"):
                    uses = np.stack(part["uses"].to_list()).astype(float)
                    left, pull = part["w"].to_numpy() * np.exp(-uses @ tried[b]), part["c"].to_numpy() @ uses
                    sums = np.concatenate(([left.sum() + pull @ tried[b]], pull - left @ uses, (uses.T * left @ uses).ravel()))
                    yield pd.DataFrame({"backend": b, "at": np.arange(len(sums)), "v": sums})

        sums = {b: np.zeros(1 + gates + gates * gates) for b in backends}
        for r in rows.where(~F.col("backend").isin(*done)).mapInPandas(add_up, "backend string, at int, v double").groupBy("backend", "at").agg(F.sum("v").alias("v")).collect():
            sums[r["backend"]][r["at"]] = r["v"]
        for b in set(backends) - done:
            r, s = tried[b], sums[b]
            value = s[0] + keep * r @ r
            if b in last and value > last[b] + 1e-12 * abs(last[b]):
                step[b] = step[b] / 2  # too far: try half of it
                continue
            rates[b], last[b] = r, value
            step[b] = least_in_box(s[1:1 + gates] + 2 * keep * r, s[1 + gates:].reshape(gates, gates) + 2 * keep * np.eye(gates), r)
            if np.abs(step[b]).max() < 1e-10:
                done.add(b)
    return rates


def gate_losses(signals: DataFrame, instructions: DataFrame) -> DataFrame:
    """``backend, opcode, runs, uses, error``: the share of signal lost per use of a gate.

    ``signals`` has ``program_id, backend, x, y``: the ideal and the observed signal of each run. Runs of one program on one backend are
    added up first, as they differ only in ``y``.
    """
    counts = cut_lineage(instructions.groupBy("program_id", "opcode").agg(F.count("*").alias("n")))
    runs = cut_lineage(signals.groupBy("program_id", "backend").agg(
        F.count("*").alias("runs"), F.sum(F.col("x") * F.col("x")).alias("w"), F.sum(F.col("x") * F.col("y")).alias("c")))
    used = cut_lineage(runs.select("program_id", "backend", "runs").join(counts, "program_id"))
    opcodes = sorted(r[0] for r in used.select("opcode").distinct().collect())  # types of gates, as many as the library has
    report = used.groupBy("backend", "opcode").agg(F.sum("runs").alias("runs"), F.sum(F.col("runs") * F.col("n")).alias("uses"))
    if not opcodes:
        return report.withColumn("error", F.lit(0.0))
    place = F.array_position(F.array(*map(F.lit, opcodes)), F.col("opcode")) - 1
    vectors = rows_to_vector(counts.where(F.col("opcode").isin(*opcodes)).select("program_id", place.alias("i"), F.col("n").cast("double").alias("n")), ["program_id"], "i", "n",
                             out="uses", size=len(opcodes), fill=0.0).drop("size")
    rates = fit_rates(cut_lineage(runs.join(vectors, "program_id").select("backend", "uses", "w", "c")), len(opcodes))
    errors = [(b, o, float(-np.expm1(-r))) for b, all_rates in rates.items() for o, r in zip(opcodes, all_rates)]
    found = report.sparkSession.createDataFrame(errors, "backend string, opcode string, error double")
    return report.join(found, ["backend", "opcode"]).withColumn("error", F.when(F.col("error") >= 1e-6, F.col("error")).otherwise(0.0))


def gate_error_rates(spark: SparkSession, base: str) -> DataFrame:
    """Signal lost per use of each gate type on each hardware backend."""
    catalog = cut_lineage(run_catalog_of(spark, base))
    ideal = cut_lineage(ideal_per_program(cut_lineage(finals(read_table(spark, base, "amplitudes"))), catalog))
    signals = cut_lineage(run_signals(counts_from_shots(read_table(spark, base, "shots"), catalog), catalog, ideal))
    # most programs have no run that counts; leave them out before their source is split into instructions
    programs = valid_programs(read_table(spark, base, "programs")).join(signals.select("program_id").distinct(), "program_id", "left_semi")
    return gate_losses(signals, resolve(programs, read_table(spark, base, "gate_library")))
