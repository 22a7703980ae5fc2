"""Removing everything stored about one owner, from programs to single shots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ketframe.functions.text import norm_key
from ketframe.operators.linalg import cut_lineage
from ketframe.plans import reference_views as V
from ketframe.sources.tables import VersionedTable, new_folder, read_table

#: Tables in the order in which they are rewritten. What names the owner's rows goes last, so that a run that stopped can be repeated.
ERASED_TABLES = {"amplitudes": "run_id", "shots": "run_id", "run_log": "run_id", "runs": "program_id", "programs": "program_id"}


def erase_owner(spark: SparkSession, base: str, owner: str = "grp-optics/svc", path: str | None = None) -> DataFrame:
    """Write the service's tables without an owner's rows, and report ``(table_name, removed, kept)`` for each.

    An owner's programs are all whose id occurs in a row that names the owner, trimmed and without case; their runs, status
    logs, shots and states go with them. All other rows stay as they are.

    The tables are managed ones below ``path`` (a new folder by default). Those that ``path`` already has are read from there,
    so erasures add up, and repeating one completes it or removes nothing. The tables in ``base`` and older versions
    below ``path`` still hold the rows until they are deleted.
    """
    path = path or new_folder(spark, "without-owner")
    managed = {name: VersionedTable(spark, f"{path}/{name}") for name in ERASED_TABLES}
    tables = {}
    for name, table in managed.items():
        current = table.read()
        tables[name] = read_table(spark, base, name) if current is None else current
    programs = cut_lineage(tables["programs"].where(norm_key("owner") == norm_key(F.lit(owner))).select("program_id").distinct())
    runs = cut_lineage(tables["runs"].join(programs, "program_id", "left_semi").select("run_id").distinct())
    report = []
    for name, key in ERASED_TABLES.items():
        rows = tables[name]
        managed[name].commit(rows.join(programs if key == "program_id" else runs, key, "left_anti").select(*rows.columns))
        kept = managed[name].read().count()
        report.append((name, rows.count() - kept, kept))
    return spark.createDataFrame(report, "table_name string, removed long, kept long")


# ---------------------------------------------------------------- reference SQL (DuckDB)

ERASE_OWNER_SQL = f"""
WITH mine AS (SELECT DISTINCT program_id FROM programs WHERE lower({V.trimmed('owner')}) = 'grp-optics/svc'),
gone AS (SELECT DISTINCT run_id FROM runs WHERE program_id IN (SELECT program_id FROM mine)),
marked AS (
  SELECT 'programs' AS table_name, program_id IN (SELECT program_id FROM mine) AS x FROM programs
  UNION ALL SELECT 'runs', program_id IN (SELECT program_id FROM mine) FROM runs
  UNION ALL SELECT 'run_log', run_id IN (SELECT run_id FROM gone) FROM run_log
  UNION ALL SELECT 'shots', run_id IN (SELECT run_id FROM gone) FROM shots
  UNION ALL SELECT 'amplitudes', run_id IN (SELECT run_id FROM gone) FROM amplitudes)
SELECT table_name, count(*) FILTER (WHERE x) AS removed, count(*) FILTER (WHERE NOT coalesce(x, false)) AS kept
FROM marked GROUP BY table_name"""
