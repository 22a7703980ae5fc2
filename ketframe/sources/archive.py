"""Replacing old single shots by daily outcome counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ketframe.functions.timeutil import utc_date
from ketframe.sources.shots import SHOT_COLUMNS
from ketframe.sources.tables import VersionedTable, new_folder, read_table

COUNTS = ["run_id", "day", "outcome", "shots"]


class ShotArchive:
    """Recent single shots and daily counts of older ones, kept as one managed table at ``path``.

    Both parts of a version are committed together, so a run that stops leaves every shot either single or counted. Counts are the
    rows without a ``shot``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path)

    def recent(self) -> DataFrame:
        """Single shots, as they were delivered."""
        return self.table.read().where("day is null").select(*SHOT_COLUMNS)

    def counts(self) -> DataFrame:
        """``run_id, day, outcome, shots`` of archived shots."""
        return self.table.read().where("day is not null").select(*COUNTS)

    def archive(self, new: DataFrame | None = None, keep_days: int = 90) -> None:
        """Take in ``new`` shots, then count all that were measured over ``keep_days`` days before the latest day.

        Copies of a shot (equal ``run_id`` and ``shot``) count once, if they are taken in together or before it is archived. Shots of
        any outcome are counted, NULL too. Without new shots nothing changes and no version is written.
        """
        if self.table.read() is None:
            shots, counted = new, None
        else:
            shots, counted = self.recent(), self.counts()
            shots = shots if new is None else shots.unionByName(new.select(*SHOT_COLUMNS))
        latest = shots.agg(F.max(utc_date("measured_at"))).first()[0]
        old = F.coalesce(utc_date("measured_at") < F.date_sub(F.lit(latest).cast("date"), keep_days), F.lit(False))
        if counted is not None and new is None and shots.where(old).isEmpty():
            return
        days = shots.where(old).dropDuplicates(["run_id", "shot"]).groupBy("run_id", utc_date("measured_at").alias("day"), "outcome").agg(
            F.count("*").alias("shots"))
        if counted is not None:
            days = counted.unionByName(days).groupBy("run_id", "day", "outcome").agg(F.sum("shots").alias("shots"))
        self.table.commit(shots.where(~old).select(*SHOT_COLUMNS).unionByName(days, allowMissingColumns=True))


def archive_old_shots(spark: SparkSession, base: str, path: str | None = None, keep_days: int = 90) -> DataFrame:
    """Daily outcome counts of shots older than ``keep_days`` days; the table at ``path`` (a new folder by default) keeps the others."""
    shots = ShotArchive(spark, path or new_folder(spark, "shot-archive"))
    shots.archive(read_table(spark, base, "shots") if shots.table.read() is None else None, keep_days)
    return shots.counts()


ARCHIVE_OLD_SHOTS_SQL = """
WITH d AS (SELECT run_id, shot, any_value(outcome) AS outcome, DATE '1970-01-01' + CAST(floor(epoch_us(any_value(measured_at)) / 86400000000) AS INTEGER) AS day
           FROM shots GROUP BY run_id, shot)
SELECT run_id, day, outcome, count(*) AS shots FROM d WHERE day < (SELECT max(day) FROM d) - 90 GROUP BY ALL"""
