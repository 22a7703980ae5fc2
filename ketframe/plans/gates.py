"""The gate library: validation, sparse cells and a printable catalog.

The library is a small, fixed-size dimension table; jobs that attach it to
instructions broadcast it.  Unitarity is checked relationally: the matrix
is exploded to cells and ``M* M`` is one self-join on the row index plus a
grouped sum, the same check used for large sparse operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ketframe.functions import complex as cx
from ketframe.functions.text import norm_code
from ketframe.operators.reshape import matrix_to_cells
from ketframe.plans import reference_views as V
from ketframe.sources.tables import read_table

TOL = 1e-9


def _dim(arity):
    return F.call_function("shiftleft", F.lit(1).cast("long"), arity)


def shape_ok(matrix: str = "matrix", arity: str = "arity"):
    """Matrix has 2^arity rows each of 2^arity cells."""
    n = _dim(F.col(arity))
    return (F.col(arity) >= 0) & (F.col(arity) < 63) & (F.size(F.col(matrix)) == n) & F.forall(
        F.col(matrix), lambda r: F.coalesce(F.size(r), F.lit(-1)) == n)


def has_null(matrix: str = "matrix"):
    return F.exists(F.col(matrix), lambda r: r.isNull() | F.exists(
        r, lambda c: c.isNull() | c["re"].isNull() | c["im"].isNull()))


def gram_check(cells: DataFrame, keys: list[str], dim: DataFrame, tol: float = TOL) -> DataFrame:
    """Per key, whether ``M* M`` is within ``tol`` of the identity.

    ``cells`` has ``keys, row, col, re, im`` (absent cells zero); ``dim`` has
    ``keys, n`` (the side).  ``(M* M)[i, j] = sum_k conj(M[k, i]) M[k, j]``:
    one self-join on ``(keys, row)``.  An entry no product reaches is zero,
    so the check also needs every diagonal entry to be present.
    """
    a = cells.select(*keys, F.col("row").alias("_k"), F.col("col").alias("_i"),
                     F.col("re").alias("_ar"), F.col("im").alias("_ai"))
    b = cells.select(*keys, F.col("row").alias("_k"), F.col("col").alias("_j"),
                     F.col("re").alias("_br"), F.col("im").alias("_bi"))
    p = cx.mul(cx.conj((F.col("_ar"), F.col("_ai"))), (F.col("_br"), F.col("_bi")))
    g = a.join(b, [*keys, "_k"]).groupBy(*keys, "_i", "_j").agg(F.sum(p[0]).alias("gr"), F.sum(p[1]).alias("gi"))
    diag = F.col("_i") == F.col("_j")
    target = F.when(diag, F.lit(1.0)).otherwise(F.lit(0.0))
    close = (F.abs(F.col("gr") - target) <= tol) & (F.abs(F.col("gi")) <= tol)
    s = g.groupBy(*keys).agg(
        F.count(F.when(diag & close, F.lit(1))).alias("_diag_ok"),
        F.count(F.when(~close, F.lit(1))).alias("_bad"))
    out = dim.join(s, keys, "left")
    ok = (F.coalesce(F.col("_bad"), F.lit(0)) == 0) & (F.coalesce(F.col("_diag_ok"), F.lit(0)) == F.col("n"))
    return out.select(*keys, ok.alias("unitary"))


def library_cells(library: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """All cells of the stored matrices, row and col from 0 (zeros included)."""
    keys = keys or ["opcode"]
    cells = matrix_to_cells(library, keys, "matrix", value="_c")
    return cells.select(*keys, F.col("row").cast("int").alias("row"), F.col("col").cast("int").alias("col"),
                        F.col("_c.re").alias("re"), F.col("_c.im").alias("im"))


def validate_library(library: DataFrame) -> DataFrame:
    """One row per library row: opcode as stored, arity, status.

    Status is the first of 'bad_shape', 'null_value', 'not_unitary', 'ok';
    opcodes that collide after trimming and upper-casing are all
    'duplicate'.
    """
    lib = library.select("opcode", "arity", "matrix")
    base = lib.withColumn("_pre", F.when(~shape_ok(), "bad_shape").when(has_null(), "null_value"))
    usable = base.filter(F.col("_pre").isNull())
    uni = gram_check(library_cells(usable, ["opcode"]), ["opcode"],
                     usable.select("opcode", _dim(F.col("arity")).alias("n")))
    w = Window.partitionBy(norm_code("opcode"))
    out = base.join(uni, "opcode", "left").withColumn("_dup", F.count(F.lit(1)).over(w))
    status = (F.when(F.col("_dup") > 1, "duplicate")
              .when(F.col("_pre").isNotNull(), F.col("_pre"))
              .when(F.col("unitary"), "ok")
              .otherwise("not_unitary"))
    return out.select("opcode", "arity", status.alias("status"))


def usable_library(library: DataFrame) -> DataFrame:
    """Rows whose matrix is square of side 2^arity with no NULL part, keyed by normalized opcode."""
    return (library.filter(shape_ok() & ~has_null())
            .select(norm_code("opcode").alias("opcode_key"), "opcode", "arity", "matrix"))


def matrix_cells_ok(library: DataFrame) -> DataFrame:
    """Non-zero cells of library rows whose status is 'ok'."""
    ok = validate_library(library).filter(F.col("status") == "ok").select("opcode")
    cells = library_cells(library.join(ok, "opcode", "left_semi"), ["opcode"])
    return cells.filter((F.col("re") != 0.0) | (F.col("im") != 0.0))


def _fmt(x):
    # six decimals, trailing zeros and a bare point removed: 0.707107, 1, 0
    return F.regexp_replace(F.regexp_replace(F.format_string("%.6f", x), "0+$", ""), "[.]$", "")


def catalog_text(library: DataFrame) -> DataFrame:
    """A printable catalog: per opcode its arity, status and matrix as text.

    Each cell prints as ``a+bi``; rows are bracketed and joined by newlines.
    """
    v = validate_library(library)
    cells = library_cells(library.filter(shape_ok()), ["opcode"])
    cell_txt = F.when(F.col("re").isNull() | F.col("im").isNull(), F.lit("null")).otherwise(
        F.concat(_fmt(F.col("re")), F.when(F.col("im") < 0, F.lit("-")).otherwise(F.lit("+")),
                 _fmt(F.abs(F.col("im"))), F.lit("i")))
    rows = (cells.groupBy("opcode", "row")
            .agg(F.array_sort(F.collect_list(F.struct("col", cell_txt.alias("t")))).alias("_c"))
            .select("opcode", "row", F.concat(F.lit("["), F.array_join(F.transform("_c", lambda e: e["t"]), ", "),
                                               F.lit("]")).alias("line")))
    mats = rows.groupBy("opcode").agg(F.array_sort(F.collect_list(F.struct("row", "line"))).alias("_l")).select(
        "opcode", F.array_join(F.transform("_l", lambda e: e["line"]), "\n").alias("matrix_text"))
    out = v.join(mats, "opcode", "left")
    return out.select("opcode", "arity", "status",
                      F.coalesce("matrix_text", F.lit("(unprintable: ragged matrix)")).alias("matrix_text")
                      ).orderBy("opcode")


def gate_catalog_validation(spark: SparkSession, base: str) -> DataFrame:
    return validate_library(read_table(spark, base, "gate_library"))


def gate_matrix_cells(spark: SparkSession, base: str) -> DataFrame:
    return matrix_cells_ok(read_table(spark, base, "gate_library"))


def gate_catalog_text(spark: SparkSession, base: str) -> DataFrame:
    return catalog_text(read_table(spark, base, "gate_library"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _reference():
    status = V.sql([V.GATE_STATUS], "SELECT opcode, arity, status FROM lib_status")
    cells = V.sql([V.GATE_STATUS], """
SELECT c.opcode, CAST(c.i AS INTEGER) AS row, CAST(c.j AS INTEGER) AS col, c.re, c.im
FROM lib_cells c JOIN lib_status s USING (opcode) WHERE s.status = 'ok' AND (c.re <> 0 OR c.im <> 0)""")
    return status, cells


GATE_CATALOG_VALIDATION_SQL, GATE_MATRIX_CELLS_SQL = _reference()
