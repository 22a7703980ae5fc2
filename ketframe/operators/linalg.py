"""Sparse linear algebra on tables: matrix-vector, matrix-matrix, propagation.

A sparse matrix is a table of cells ``(row, col, re, im)`` where ``col`` is
the input index and ``row`` the output index; absent cells are zero.  A
vector is a table ``(keys..., idx, re, im)`` with absent indices zero.  One
product is one equi-join on the shared index plus one grouped sum, which
Spark plans as a shuffle (or a runtime broadcast of a small side under
adaptive execution) with partial aggregation before the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ketframe.functions import complex as cx


def _keys(keys) -> list[str]:
    if keys is None:
        return []
    if isinstance(keys, str):
        return [keys]
    return list(keys)


def matvec(cells: DataFrame, vec: DataFrame, keys: Sequence[str] = (), match: Sequence[str] = (),
           idx: str = "idx", row: str = "row", col: str = "col", re: str = "re", im: str = "im") -> DataFrame:
    """``out[keys, row] = sum over col of w[row, col] * v[keys, col]`` (complex).

    ``match`` names columns present in both tables that must agree (for
    example an operator id chosen per vector).  One output row per key and
    row index that receives at least one product, even if the sum is zero.
    """
    keys, match = _keys(keys), _keys(match)
    v = vec.select(*keys, *[m for m in match if m not in keys], F.col(idx).alias("_j"),
                   F.col(re).alias("_vr"), F.col(im).alias("_vi"))
    w = cells.select(*match, F.col(col).alias("_j"), F.col(row).alias("_i"),
                     F.col(re).alias("_wr"), F.col(im).alias("_wi"))
    p = cx.mul((F.col("_wr"), F.col("_wi")), (F.col("_vr"), F.col("_vi")))
    out = (v.join(w, [*match, "_j"])
           .groupBy(*keys, "_i")
           .agg(F.sum(p[0]).alias(re), F.sum(p[1]).alias(im)))
    return out.withColumnRenamed("_i", idx)


def matmul(a: DataFrame, b: DataFrame, keys: Sequence[str] = (), row: str = "row", col: str = "col",
           re: str = "re", im: str = "im") -> DataFrame:
    """``C = A B`` (B acts first): ``C[row, col] = sum_k A[row, k] B[k, col]``.

    ``keys`` are shared columns (an operator id) multiplied pairwise.  One
    row per (keys, row, col) that receives at least one product.
    """
    keys = _keys(keys)
    left = a.select(*keys, F.col(row).alias("_i"), F.col(col).alias("_k"), F.col(re).alias("_ar"), F.col(im).alias("_ai"))
    right = b.select(*keys, F.col(row).alias("_k"), F.col(col).alias("_j"), F.col(re).alias("_br"), F.col(im).alias("_bi"))
    p = cx.mul((F.col("_ar"), F.col("_ai")), (F.col("_br"), F.col("_bi")))
    return (left.join(right, [*keys, "_k"])
            .groupBy(*keys, "_i", "_j")
            .agg(F.sum(p[0]).alias(re), F.sum(p[1]).alias(im))
            .withColumnRenamed("_i", row).withColumnRenamed("_j", col))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize an iterative result so the next step starts from it.

    With ``spark.checkpoint.dir`` set this is a reliable checkpoint in that
    shared folder, which truncates the plan and survives executor loss.
    Without it the result is persisted; a lost block is then recomputed from
    lineage, which is slower but still correct.
    """
    spark = df.sparkSession
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        sc = spark.sparkContext
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return df.checkpoint(eager=True)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def propagate(vec: DataFrame, cells: DataFrame, schedule: Sequence, name: str = "name",
              keys: Sequence[str] = (), idx: str = "idx", history: bool = False,
              checkpoint_every: int = 4, re: str = "re", im: str = "im") -> DataFrame:
    """Push vectors through an ordered list of named sparse matrices.

    Each schedule entry selects the cells whose ``name`` column equals it and
    applies :func:`matvec`.  Returns the last vector, or with ``history`` all
    of them from step 0 with a ``step`` column.  An empty schedule returns the
    input.  Only the schedule (a short list) lives on the driver; vectors and
    matrices stay distributed, and the plan is cut every few steps.  An entry
    without cells raises an error.
    """
    keys = _keys(keys)
    known = {r[0] for r in cells.filter(F.col(name).isin(*schedule)).select(name).distinct().collect()} if schedule else set()
    if missing := [s for s in schedule if s not in known]:
        raise ValueError(f"no matrix is named {missing[0]!r}")
    cur = vec.select(*keys, F.col(idx).alias(idx), F.col(re).alias(re), F.col(im).alias(im))
    steps = [cur.withColumn("step", F.lit(0))] if history else []
    for i, op in enumerate(schedule, start=1):
        m = cells.filter(F.col(name) == F.lit(op))
        cur = matvec(m, cur, keys=keys, idx=idx, re=re, im=im)
        if checkpoint_every and i % checkpoint_every == 0 and i < len(schedule):
            cur = cut_lineage(cur)
        if history:
            steps.append(cur.withColumn("step", F.lit(i)))
    if history:
        out = steps[0]
        for s in steps[1:]:
            out = out.unionByName(s)
        return out
    return cur
