"""The run status log: normalization and the current status of every run.

Status rows arrive late and repeated, so the current status is defined by
``seq`` alone, never by arrival or ``logged_at``.  The per-run summary is
built from an associative, idempotent state (last row by seq, the set of
seqs, the first 'queued' row by seq), so merging log rows in any batches,
in any order and with replays gives the same table as one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ketframe.functions.text import norm_key
from ketframe.sources.tables import VersionedTable

TERMINAL = ("done", "failed", "cancelled")
LIFECYCLE = ("queued", "running", "done", "failed", "cancelled")

STATE_COLUMNS = ["run_id", "last", "seqs", "queued"]


def normalized_log(run_log: DataFrame) -> DataFrame:
    """Status trimmed and lower-cased; copies of a (run_id, seq) row once."""
    return (run_log.select("run_id", "seq", norm_key("status").alias("status"), "logged_at", "detail")
            .dropDuplicates(["run_id", "seq"]))


def _state_from_log(log: DataFrame) -> DataFrame:
    q = F.col("status") == "queued"
    return log.groupBy("run_id").agg(
        F.max(F.struct("seq", "status", "logged_at")).alias("last"),
        F.array_sort(F.collect_set("seq")).alias("seqs"),
        F.min(F.when(q, F.struct("seq", "logged_at"))).alias("queued"),
    )


def _merge_states(states: DataFrame) -> DataFrame:
    return states.groupBy("run_id").agg(
        F.max("last").alias("last"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("seqs")))).alias("seqs"),
        F.min("queued").alias("queued"),
    )


def _status_view(state: DataFrame) -> DataFrame:
    return state.select(
        "run_id",
        F.col("last.status").alias("status"),
        F.col("last.logged_at").alias("logged_at"),
        F.size("seqs").cast("long").alias("n_changes"),
        F.col("queued.logged_at").alias("queued_at"),
        F.col("last.status").isin(*TERMINAL).alias("terminal"),
    )


def current_status(run_log: DataFrame) -> DataFrame:
    """One row per run: status and time of its highest seq, change count, queue time, terminal flag."""
    log = run_log.select("run_id", "seq", norm_key("status").alias("status"), "logged_at")
    return _status_view(_state_from_log(log))


class RunStatusTable:
    """The run state table, upserted from batches of status log rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path)

    def merge(self, log_rows: DataFrame) -> int:
        log = log_rows.select("run_id", "seq", norm_key("status").alias("status"), "logged_at")
        new = _state_from_log(log)
        cur = self.table.read()
        if cur is not None:
            new = cur.select(*STATE_COLUMNS).unionByName(new)
        return self.table.commit(_merge_states(new))

    def read(self) -> DataFrame:
        return _status_view(self.table.read())
