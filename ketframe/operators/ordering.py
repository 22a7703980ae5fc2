"""Sorting with limits, and stacking tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _order_columns(order: Sequence) -> list:
    """Sort columns from names (ascending), ``('name', 'desc')`` pairs or Columns; NULLs last."""
    cols = []
    for o in order:
        if isinstance(o, tuple):
            name, how = o
            c = F.col(name)
            cols.append(c.desc_nulls_last() if how == "desc" else c.asc_nulls_last())
        elif isinstance(o, str):
            cols.append(F.col(o).asc_nulls_last())
        else:
            cols.append(o)
    return cols


def first_n(df: DataFrame, order: Sequence, n: int | None = None) -> DataFrame:
    """Multi-key sort, NULLs last, with an optional limit.

    Entries of ``order`` are column names (ascending), ``('name', 'desc')``
    pairs or Columns.  With ``n`` Spark plans a top-k that keeps only n rows
    per partition before the final merge.
    """
    out = df.orderBy(*_order_columns(order))
    return out.limit(n) if n is not None else out


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence, k: int, spread: Sequence[str],
                    slices: int = 64, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group by ``order``, numbered 1..k in ``rank``.

    The ranking runs in two levels so that no group, however many rows it
    has, is ranked in one task: first the k best rows within each of
    ``slices`` hash slices of a group (slices by the ``spread`` columns, with
    an explicit exchange on group and slice), then the k best among at most
    ``k * slices`` candidates per group.  A group's k best rows are always
    among its candidates.  ``order`` should be total within a group (end it
    with a unique column) for the result to be deterministic.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    keys = list(keys)
    cols = _order_columns(order)
    sl = F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.lit(slices))
    # partitioning by the group alone would satisfy the first window and keep a heavy group in one task
    v = df.withColumn("_slice", sl).repartition(*keys, "_slice")
    cand = (v.withColumn("_r", F.row_number().over(Window.partitionBy(*keys, "_slice").orderBy(*cols)))
            .filter(F.col("_r") <= k))
    out = (cand.withColumn(rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*cols)))
           .filter(F.col(rank) <= k))
    return out.drop("_slice", "_r")


def _is_complex(t: T.DataType) -> bool:
    return isinstance(t, T.StructType) and [f.name for f in t.fields] == ["re", "im"]


def _common_decimal(name: str, *types: T.DataType) -> T.DecimalType:
    """The smallest decimal that holds every value of the given decimals and whole numbers."""
    sizes = [(t.precision - t.scale, t.scale) if isinstance(t, T.DecimalType) else (19, 0) for t in types]
    whole, scale = max(s[0] for s in sizes), max(s[1] for s in sizes)
    if whole + scale > 38:
        raise ValueError(f"column {name!r} needs {whole + scale} digits; a decimal has 38 at most")
    return T.DecimalType(whole + scale, scale)


def stack_tables(*dfs: DataFrame) -> DataFrame:
    """Append tables by column name, keeping duplicates.

    A column missing from one input is filled with NULL.  Whole numbers of
    different sizes become long.  Decimals keep every digit; a column that would need over 38 raises an error.
    A numeric column is widened to double when another input has it as double, and lifted to
    a complex ``struct<re, im>`` (imaginary part 0) when another input has it
    complex.
    """
    if not dfs:
        raise ValueError("nothing to stack")
    types: dict[str, T.DataType] = {}
    for d in dfs:
        for f in d.schema.fields:
            prev = types.get(f.name)
            if prev is None:
                types[f.name] = f.dataType
            elif prev != f.dataType and _is_complex(f.dataType) and isinstance(prev, T.NumericType):
                types[f.name] = f.dataType
            elif prev != f.dataType and isinstance(prev, T.IntegralType) and isinstance(f.dataType, T.IntegralType):
                types[f.name] = T.LongType()
            elif prev != f.dataType and all(isinstance(t, T.IntegralType | T.DecimalType) for t in (prev, f.dataType)):
                types[f.name] = _common_decimal(f.name, prev, f.dataType)
            elif prev != f.dataType and isinstance(prev, T.NumericType) and isinstance(f.dataType, T.NumericType):
                types[f.name] = T.DoubleType()
    out = None
    for d in dfs:
        present = {f.name: f.dataType for f in d.schema.fields}

        def fit(c, t):
            if c not in present:
                return F.lit(None).cast(t)
            if _is_complex(t) and isinstance(present[c], T.NumericType):
                v = F.col(c).cast("double")
                return F.when(v.isNull(), F.lit(None)).otherwise(
                    F.struct(v.alias("re"), F.lit(0.0).alias("im"))).cast(t)
            return F.col(c).cast(t)
        cols = [fit(c, t).alias(c) for c, t in types.items()]
        s = d.select(*cols)
        out = s if out is None else out.unionByName(s)
    return out
