"""Alerts on runs that stay queued or running for too long, while they are still stuck.

The status log is read as a stream. The histories of runs are in the state store, with a timer that goes off once the log's
clock (the latest ``logged_at`` seen) is past the limit of an open status, so a stuck run needs no further row of its own to
raise its alert. Rows may arrive in any order and more than once; they are put in order of ``seq``. Runs share a fixed number of
states, as most runs have a few rows only and a call for each would cost far more than its work.

Every change of a run's picture becomes one row of a change log (:func:`ketframe.streaming.jobs.read_latest`): the status
change, when it began and ended, and whether it is an ``alert``. A late row that shows that the run had moved on in time
writes the row again with ``alert`` off, and an alert that ends is written again with its end. What was written is part of the state, so a restart repeats nothing.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from ketframe.functions.text import norm_key
from ketframe.functions.timeutil import seconds_between
from ketframe.streaming.jobs import read_latest, read_stream, start_change_log

WATCHED = ("queued", "running")
OPEN = -1  # the end of a change that lasts
CHANGES = "run_id long, seq int, status string, since long, until long, alert boolean"


def watched_changes(history: dict[int, tuple[str, int]], clock: int, limit: int) -> dict[int, tuple]:
    """Each queued or running change by ``seq``: its status, start, end (None while open) and whether it lasts over ``limit``."""
    order = sorted(history)
    out = {}
    for seq, after in zip(order, [*order[1:], None]):
        status, since = history[seq]
        if status in WATCHED:
            until = None if after is None else history[after][1]
            out[seq] = (status, since, until, (clock if until is None else until) - since > limit)
    return out


def follow_runs(limit: int):
    """The update of a group of runs: new log rows or a timer in, changed rows of the change log out. Times in microseconds."""
    def update(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = json.loads(state.get[0]) if state.exists else []
        runs = {run: ({s: (status, at) for s, status, at in history}, {s: tuple(x) for s, x in written}) for run, history, written in known}
        clock, moved = 1000 * state.getCurrentWatermarkMs(), set()
        if not state.hasTimedOut:
            for frame in frames:
                frame = frame[frame["seq"].notna()]
                for run, seq, status, at in zip(*(frame[c].tolist() for c in ("run_id", "seq", "status", "at"))):
                    runs.setdefault(run, ({}, {}))[0][int(seq)] = (status, at)
                    clock = max(clock, at)
                    moved.add(run)
        changed, ends = [], []
        for run, (history, written) in runs.items():
            if run in moved or any(until is None and not alert for _, _, until, alert in written.values()):
                now = watched_changes(history, clock, limit)
                changed += [(run, seq, status, since, OPEN if until is None else until, alert)
                            for seq, (status, since, until, alert) in now.items() if written.get(seq) != (status, since, until, alert)]
                ends += [since + limit for _, since, until, alert in now.values() if until is None and not alert]
                runs[run] = (history, now)
        state.update((json.dumps([(run, [(s, *x) for s, x in history.items()], list(written.items())) for run, (history, written) in runs.items()]),))
        if ends:  # in whole milliseconds, later than the limit and than the clock
            state.setTimeoutTimestamp(max(min(ends) // 1000 + 1, state.getCurrentWatermarkMs() + 1))
        if changed:
            yield pd.DataFrame(changed, columns=["run_id", "seq", "status", "since", "until", "alert"])

    return update


def stuck_changes(log_stream: DataFrame, limit_s: float = 3600.0, groups: int = 1024) -> DataFrame:
    """The change log of queued and running changes of a stream of status rows. Keep ``groups`` for all restarts of a query."""
    # Only rows with a time can count as late and be dropped. So the log's rows come without one, and copies that carry nothing
    # else move the clock.
    row = F.struct("seq", norm_key("status").alias("status"), F.unix_micros("logged_at").alias("at"), F.lit(None).cast("timestamp").alias("clock"))
    tick = F.struct(F.lit(None).cast("int").alias("seq"), F.lit("").alias("status"), F.lit(0).cast("long").alias("at"), F.col("logged_at").alias("clock"))
    group = F.pmod(F.xxhash64("run_id"), F.lit(groups)).alias("group")
    rows = log_stream.select(group, "run_id", F.explode(F.array(row, tick)).alias("x")).select("group", "run_id", "x.*").withWatermark("clock", "0 seconds")
    return rows.groupBy("group").applyInPandasWithState(
        follow_runs(round(limit_s * 1_000_000)), CHANGES, "known string", "update", "EventTimeTimeout")


def start_stuck_run_alerts(spark: SparkSession, source: str, out: str, checkpoint: str, schema, limit_s: float = 3600.0,
                           available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Follow the status log files landing in ``source`` and write changes to ``out``; rows with ``alert`` are the alerts."""
    log = read_stream(spark, source, schema, None, max_files_per_trigger)
    return start_change_log(stuck_changes(log, limit_s), out, checkpoint, available_now, "stuck_runs")


def read_stuck_runs(spark: SparkSession, out: str, clock: DataFrame, limit_s: float = 3600.0) -> DataFrame:
    """All status changes that last longer than the limit, by the one-row table ``clock`` with the latest ``logged_at``.

    A change that is still ``open`` has lasted until then. One that ends exactly at the limit isn't listed.
    """
    t = read_latest(spark, out, ["run_id", "seq"]).join(F.broadcast(clock.select(F.col("logged_at").alias("clock"))))
    since, until = F.timestamp_micros("since"), F.when(F.col("until") == OPEN, F.col("clock")).otherwise(F.timestamp_micros("until"))
    stuck = F.unix_micros(until) - F.col("since") > round(limit_s * 1_000_000)
    return t.where(stuck).select("run_id", "seq", "status", since.alias("since"), seconds_between(since, until).alias("stuck_s"), (F.col("until") == OPEN).alias("open"))


STUCK_RUN_ALERTS_SQL = """
WITH log AS (SELECT run_id, seq, lower(trim(any_value(status))) AS status, any_value(logged_at) AS since FROM run_log GROUP BY run_id, seq),
spans AS (SELECT *, lead(since) OVER (PARTITION BY run_id ORDER BY seq) AS until, (SELECT max(logged_at) FROM run_log) AS clock FROM log)
SELECT run_id, seq, status, since, (epoch_us(coalesce(until, clock)) - epoch_us(since)) / 1e6 AS stuck_s, until IS NULL AS open
FROM spans WHERE status IN ('queued', 'running') AND epoch_us(coalesce(until, clock)) - epoch_us(since) > 3600000000"""
