"""Simulator state dumps: repeats, zero cells and states with missing parts.

A state is one ``(run_id, step)``.  A state with any NULL part is unusable
as a whole and goes to quarantine.  Those states are few, so the anti-join
against them is a runtime broadcast under adaptive execution, and the large
side is shuffled only once, for copy removal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ketframe.sources.tables import VersionedTable

AMP_COLUMNS = ["run_id", "step", "basis", "re", "im"]


def _bad_states(d: DataFrame) -> DataFrame:
    return d.filter(F.col("re").isNull() | F.col("im").isNull()).select("run_id", "step").distinct()


def clean_amplitudes(amplitudes: DataFrame) -> DataFrame:
    """Distinct cells of valid states, without exact zero cells."""
    d = amplitudes.select(*AMP_COLUMNS).dropDuplicates(["run_id", "step", "basis"])
    ok = d.join(_bad_states(d), ["run_id", "step"], "left_anti")
    return ok.filter(~((F.col("re") == 0.0) & (F.col("im") == 0.0)))


def amplitude_quarantine(amplitudes: DataFrame) -> DataFrame:
    """All cells of states that have a NULL part, with reason 'missing_part'."""
    d = amplitudes.select(*AMP_COLUMNS).dropDuplicates(["run_id", "step", "basis"])
    return d.join(_bad_states(d), ["run_id", "step"], "left_semi").withColumn("reason", F.lit("missing_part"))


def write_clean_amplitudes(amplitudes: DataFrame, path: str) -> DataFrame:
    """Write the managed tables ``clean`` and ``quarantine`` below ``path`` and return the clean one."""
    VersionedTable(amplitudes.sparkSession, f"{path}/quarantine").commit(amplitude_quarantine(amplitudes))
    clean = VersionedTable(amplitudes.sparkSession, f"{path}/clean")
    clean.commit(clean_amplitudes(amplitudes))
    return clean.read()
