"""When the readout error of a qubit moved to a new level."""

from __future__ import annotations

from heapq import heappush, heappushpop

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ketframe.plans.calibration import clean_calibrations
from ketframe.sources.tables import read_table

LEAST = 3


def spreads(values: list[float]) -> list[float]:
    """For every prefix of ``values``, the sum of distances from its median. The lower and the upper half are kept as heaps."""
    low, high, low_sum, high_sum, out = [], [], 0.0, 0.0, []
    for i, v in enumerate(values):
        if i % 2:  # the lower half holds the middle value and passes its largest on
            moved = -heappushpop(low, -v)
            low_sum += v - moved
            high_sum += moved
            heappush(high, moved)
        else:
            moved = heappushpop(high, v)
            high_sum += v - moved
            low_sum += moved
            heappush(low, -moved)
        out.append(high_sum - low_sum + (0.0 if i % 2 else -low[0]))
    return out


def stretches(values: list[float], per_step: float = 8.0) -> list[int]:
    """Where the stretches of a series begin, so that the distances from their medians and a price per stretch add up to least.

    The price is ``per_step`` times the median step between successive values. A stretch has three values or more. Every cut is
    weighed, from the shortest series to the whole. Equal totals (to 12 places) go to fewer stretches, then to earlier changes.
    """
    n = len(values)
    if n < 2 * LEAST:
        return [0]
    price = per_step * float(np.median(np.abs(np.diff(values))))
    cost = [spreads(values[i:]) for i in range(n - LEAST + 1)]
    best: list[tuple | None] = [(0.0, 0, ())] + [None] * n
    for end in range(LEAST, n + 1):
        options = [(round(best[i][0] + cost[i][end - i - 1] + price, 12), best[i][1] + 1, (*best[i][2], i))
                   for i in range(end - LEAST + 1) if best[i] is not None]
        best[end] = min(options)
    return list(best[n][2])


def level_changes(cal: DataFrame) -> DataFrame:
    """Stretches of level readout error per backend and qubit, with their median and its change. Copied rows count once.

    A group is one qubit's calibrations, one or two a day, and the search takes time with the square of their number.
    """
    series = clean_calibrations(cal).select("backend", "qubit", F.unix_micros("measured_at").alias("at"), ((F.col("p01") + F.col("p10")) / 2).alias("e"))

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        e, at = rows["e"].to_numpy(), rows["at"].to_numpy()
        starts = stretches(e.tolist())
        ends = [*starts[1:], len(e)]
        level = [float(np.median(e[a:b])) for a, b in zip(starts, ends)]
        return pd.DataFrame({
            "backend": rows["backend"].iloc[0], "qubit": rows["qubit"].iloc[0], "stretch": range(1, len(starts) + 1), "started": at[starts],
            "ended": at[[b - 1 for b in ends]], "sweeps": [b - a for a, b in zip(starts, ends)], "level": level})

    found = series.groupBy("backend", "qubit").applyInPandas(cut, "backend string, qubit int, stretch int, started long, ended long, sweeps long, level double")
    previous = found.select("backend", "qubit", (F.col("stretch") + 1).alias("stretch"), F.col("level").alias("before"))
    return found.join(previous, ["backend", "qubit", "stretch"], "left").select(
        "backend", "qubit", "stretch", F.timestamp_micros("started").alias("started_at"), F.timestamp_micros("ended").alias("ended_at"), "sweeps", "level",
        (F.col("level") - F.col("before")).alias("change"))


def calibration_change_points(spark: SparkSession, base: str) -> DataFrame:
    """Stretches of level readout error of every hardware qubit."""
    return level_changes(read_table(spark, base, "calibrations"))
