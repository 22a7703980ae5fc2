"""Reading the service's tables and keeping small managed tables.

Tables are Parquet, one dataset per name under a base folder.  Reads are
plain ``spark.read.parquet`` so Catalyst prunes columns and pushes filters
into the scan.

:class:`VersionedTable` is a managed table replaced as a whole by merge
jobs.  Each version is written to a folder of its own and then named in a
small commit table, which is all that readers go by.  A job that stops
halfway leaves a folder that no commit names, so a rerun starts from the last
complete version and gives the same result.  A version may be empty.
"""

from __future__ import annotations

import json
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SERVICE_TABLES = ("programs", "runs", "run_log", "shots", "amplitudes", "gate_library", "calibrations",
                  "operator_cells")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def spread_rows(df: DataFrame, *keys: str, of: DataFrame | None = None, rows: int = 500_000) -> DataFrame:
    """``df`` hashed by ``keys`` into tasks of about ``rows`` rows each, however large it is and however well it compresses.

    Grouping by these keys (or more) then takes the same memory per task at any size. Without it, Spark groups each piece of a file
    first, and a piece of a narrow table can hold tens of millions of rows. ``df`` is counted, so pass a table or a cheap view of one,
    or in ``of`` the table that its rows come from.
    """
    tasks = max((of or df).count() // rows + 1, df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(tasks, *keys)


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder name below ``spark.checkpoint.dir``; in a local session without it, a temporary folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="ketframe-")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


class VersionedTable:
    """A table at ``path`` whose contents are replaced by whole versions."""

    COMMITS = "version long, folder string, schema string"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _last(self) -> Row | None:
        """The newest commit."""
        try:
            commits = self.spark.read.schema(self.COMMITS).parquet(f"{self.path}/commits")
        except AnalysisException as e:  # no version written yet
            if e.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        return commits.orderBy(F.desc("version"), "folder").first()

    def current_version(self) -> int | None:
        last = self._last()
        return None if last is None else last["version"]

    def read(self) -> DataFrame | None:
        """Rows of the latest committed version; None before the first one."""
        last = self._last()
        if last is None:
            return None
        return self.spark.read.schema(StructType.fromJson(json.loads(last["schema"]))).parquet(f"{self.path}/{last['folder']}")

    def commit(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and return its number."""
        v = (self.current_version() or 0) + 1
        folder = f"version-{v}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(f"{self.path}/{folder}")
        self.spark.createDataFrame([(v, folder, df.schema.json())], self.COMMITS).coalesce(1).write.mode("append").parquet(f"{self.path}/commits")
        return v
