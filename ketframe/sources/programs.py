"""Loading submitted programs: repeats, versions, validation and quarantine.

A program may be submitted several times.  Exact repeated rows count once;
per ``program_id`` the row with the latest ``submitted_at`` wins, and two
different rows at that latest time make the program ambiguous.  The winner
must have a non-blank source, a register width in 1..63 and a non-empty list
of distinct measured qubits inside the register.

The work is one exact-duplicate removal, two small aggregates (rows per
program and time, then the latest time per program, both combined per task
before shuffling) and one join that brings back the rows at the latest
time.  No program's versions are ever gathered in one task, so a program
submitted very many times is handled like any other; adaptive execution
splits a heavy key in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ketframe.functions.text import norm_key
from ketframe.plans import reference_views as V
from ketframe.sources.tables import VersionedTable, new_folder, read_table

RAW_COLUMNS = ["program_id", "owner", "submitted_at", "qubits", "measurements", "source"]
CLEAN_COLUMNS = ["program_id", "owner", "submitted_at", "qubits", "measurements", "width", "source"]
MAX_QUBITS = 63


def latest_versions(programs: DataFrame) -> DataFrame:
    """Distinct rows at each program's latest time, with ``_ties`` = their count."""
    d = programs.select(*RAW_COLUMNS).dropDuplicates()
    per_time = d.groupBy("program_id", "submitted_at").agg(F.count(F.lit(1)).alias("_ties"))
    latest = (per_time.filter(F.col("submitted_at").isNotNull()).groupBy("program_id")
              .agg(F.max(F.struct("submitted_at", "_ties")).alias("_l"))
              .select("program_id", F.col("_l.submitted_at").alias("submitted_at"), F.col("_l._ties").alias("_ties")))
    return d.join(latest, ["program_id", "submitted_at"]).select(*RAW_COLUMNS, "_ties")


def rejection_reason(ties: str = "_ties"):
    """First reason that rejects a latest row, NULL for a valid one."""
    m = F.col("measurements")
    q = F.col("qubits")
    in_range = F.forall(m, lambda x: x.isNotNull() & (x >= 0) & (x < q))
    return (F.when(F.col(ties) > 1, "ambiguous")
            .when(F.col("source").isNull() | F.col("source").rlike(r"^\s*$"), "missing_source")
            .when(q.isNull() | (q < 1) | (q > MAX_QUBITS), "bad_qubits")
            .when(m.isNull() | (F.size(m) == 0), "no_measurements")
            .when(~in_range, "measurement_out_of_range")
            .when(F.size(F.array_distinct(m)) != F.size(m), "repeated_measurement"))


def classify_programs(programs: DataFrame) -> DataFrame:
    """Latest raw rows with a ``reason`` column (NULL when valid)."""
    return latest_versions(programs).withColumn("reason", rejection_reason()).drop("_ties")


def clean_view(classified: DataFrame) -> DataFrame:
    """Valid rows in the clean layout: owner normalized, width added."""
    return (classified.filter(F.col("reason").isNull())
            .select("program_id", norm_key("owner").alias("owner"), "submitted_at", "qubits", "measurements",
                    F.size("measurements").alias("width"), "source"))


def quarantine_view(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")


def valid_programs(programs: DataFrame) -> DataFrame:
    """One clean row per valid program."""
    return clean_view(classify_programs(programs))


def rejected_programs(programs: DataFrame) -> DataFrame:
    """Latest rows that were rejected, with the reason."""
    return quarantine_view(classify_programs(programs))


def load_programs(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Load the raw ``programs`` table under ``base`` into the managed table at ``path`` and return its clean rows.

    Without ``path`` the table gets a new folder.
    """
    table = ProgramTable(spark, path or new_folder(spark, "programs"))
    table.load(read_table(spark, base, "programs"))
    return table.clean()


class ProgramTable:
    """The managed programs table: latest raw rows with their verdict.

    Keeping the raw latest rows (not only the clean ones) is what makes a
    merge exact: a later batch is compared with the rows as submitted, so a
    replayed batch is recognized as repeats, and a rejected program stays
    rejected when an older valid version arrives late.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path)

    def state(self) -> DataFrame | None:
        return self.table.read()

    def clean(self) -> DataFrame:
        return clean_view(self.state())

    def quarantine(self) -> DataFrame:
        return quarantine_view(self.state())

    def load(self, programs: DataFrame) -> int:
        """Replace the table with the verdict over ``programs``; returns the version."""
        return self.table.commit(classify_programs(programs))

    def merge(self, batch: DataFrame) -> int:
        """Merge a batch of raw rows; replaying a batch changes nothing."""
        cur = self.state()
        rows = batch.select(*RAW_COLUMNS)
        if cur is not None:
            rows = cur.select(*RAW_COLUMNS).unionByName(rows)
        return self.table.commit(classify_programs(rows))


def merge_programs(spark: SparkSession, path: str, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` into the programs table at ``path`` and return the clean rows."""
    t = ProgramTable(spark, path)
    t.merge(batch)
    return t.clean()


# ---------------------------------------------------------------- reference SQL (DuckDB)

VALID_PROGRAMS_SQL = V.sql(
    [V.PROGRAMS], "SELECT program_id, owner, submitted_at, qubits, measurements, width, source FROM prog_valid")
