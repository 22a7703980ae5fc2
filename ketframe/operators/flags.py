"""Contingency tables keyed by bit-packed flags.

A flag table has key columns, a ``bigint`` mask (bit k = flag k) and a
weight.  Remapping, marginalizing and transforming flags are flat
projections plus one grouped sum; small matrices are exploded into their
non-zero cells and broadcast, so at most 4^k cells meet each row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ketframe.functions import bits as B
from ketframe.functions import complex as cx
from ketframe.operators.reshape import index_range


def _keys(keys) -> list[str]:
    if keys is None:
        return []
    if isinstance(keys, str):
        return [keys]
    return list(keys)


def pack_flags(df: DataFrame, keys: Sequence[str], bit: str, out: str = "mask") -> DataFrame:
    """Collapse each key's rows into one mask; a key with only NULL bits gets 0."""
    keys = _keys(keys)
    return df.groupBy(*keys).agg(F.coalesce(F.bit_or(B.one(F.col(bit))), F.lit(0).cast("long")).alias(out))


def unpack_flags(df: DataFrame, keys: Sequence[str], mask: str, width: int, out: str = "bit") -> DataFrame:
    """One row per set bit of the mask among bits 0..width-1."""
    keys = _keys(keys)
    if width < 1 or width > B.MAX_BIT + 1:
        raise ValueError("width must be in 1..63")
    seq = F.sequence(F.lit(0), F.lit(width - 1))
    return df.select(*keys, F.explode(F.filter(seq, lambda b: B.bit_of(F.col(mask), b) == 1)).alias(out))


def remap_flags(df: DataFrame, mask: str, bits: Sequence[int], mode: str, out: str | None = None) -> DataFrame:
    """Move a mask to another layout.

    ``'gather'``: input bit ``bits[j]`` becomes bit j.  ``'scatter'``: bit j
    becomes bit ``bits[j]``.  Other bits are cleared.
    """
    out = out or mask
    if mode == "gather":
        return df.withColumn(out, B.gather(F.col(mask), bits))
    if mode == "scatter":
        return df.withColumn(out, B.scatter(F.col(mask), bits))
    raise ValueError("mode must be 'gather' or 'scatter'")


def missing_members(df: DataFrame, keys: Sequence[str], member: str, size, out: str = "missing") -> DataFrame:
    """Per key, the ascending array of 0..size-1 that never occurs as ``member``.

    ``size`` is an int or a per-key column (max is taken).  The result is
    ``[]``, never NULL, when nothing is missing.
    """
    keys = _keys(keys)
    size_agg = F.lit(size).cast("long") if isinstance(size, int) else F.max(size).cast("long")
    g = df.groupBy(*keys).agg(F.collect_set(F.col(member).cast("long")).alias("_seen"), size_agg.alias("_n"))
    miss = F.array_sort(F.array_except(index_range("_n"), F.col("_seen")))
    return g.select(*keys, miss.alias(out))


def marginalize(df: DataFrame, keys: Sequence[str], mask: str, weight: str, bits: Sequence[int],
                out: str = "value", complex_im: str | None = None) -> DataFrame:
    """Sum weight over all flags outside ``bits``; output bit j is input bit ``bits[j]``.

    With ``complex_im`` the weight is the squared magnitude of
    ``(weight, complex_im)``.
    """
    keys = _keys(keys)
    w = cx.norm((F.col(weight), F.col(complex_im))) if complex_im else F.col(weight)
    return (remap_flags(df.select(*keys, F.col(mask).alias(out), w.alias("_w")), out, bits, "gather")
            .groupBy(*keys, out).agg(F.sum("_w").alias(weight)))


def distribution_report(df: DataFrame, keys: Sequence[str], mask: str, share: str, width,
                        min_share: float = 0.0001, label: str = "bits", out: str = "probability") -> DataFrame:
    """Label masks as bit strings, round shares to 4 places, then threshold.

    The label has exactly ``width`` characters (an int or a column), bit 0
    rightmost.  Shares are rounded half away from zero to ``decimal(5,4)``
    and the threshold sees the rounded value.  Rows come in no
    particular order.
    """
    keys = _keys(keys)
    w = F.lit(width) if isinstance(width, int) else F.col(width)
    rounded = F.round(F.col(share).cast("decimal(38,18)"), 4).cast("decimal(5,4)")
    rep = df.select(*keys, B.label(F.col(mask), w).alias(label), rounded.alias(out))
    return rep.filter(F.col(out) >= F.lit(min_share).cast("decimal(5,4)"))


def matrix_cells(matrix: Sequence[Sequence], tol: float = 0.0) -> list[tuple[int, int, float, float]]:
    """Non-zero cells of a small dense matrix given as nested lists of numbers."""
    cells = []
    for r, row in enumerate(matrix):
        for c, v in enumerate(row):
            v = complex(v)
            if abs(v.real) > tol or abs(v.imag) > tol:
                cells.append((r, c, float(v.real), float(v.imag)))
    return cells


def transform_flags(df: DataFrame, keys: Sequence[str], mask: str, bits: Sequence[int],
                    cells: DataFrame, re: str = "re", im: str | None = None) -> DataFrame:
    """Apply a 2^k x 2^k matrix to k chosen flags, leaving the others alone.

    ``cells`` holds the matrix's non-zero cells ``(row, col, re, im)``.  For a
    row with mask b, let g gather ``bits`` from b and rest clear them; each
    cell with ``col = g`` sends the weight to rest with ``row`` scattered into
    ``bits``, times the cell.  Weights are summed per key and target mask.
    With ``im`` the weight is complex, else real (the cell's real part is
    used and an imaginary part must be zero).
    """
    keys = _keys(keys)
    bits = B.check_positions(bits)
    part = F.col("im") if im else F.when(F.coalesce(F.col("im"), F.lit(0.0)) == 0, 0.0).otherwise(
        F.raise_error(F.lit("a real weight can't take a matrix with imaginary cells")).cast("double"))
    c = cells.select(F.col("row").cast("long").alias("_r"), F.col("col").cast("long").alias("_g"),
                     F.col("re").alias("_cr"), part.alias("_ci"))
    src = df.select(*keys, B.gather(F.col(mask), bits).alias("_g"), B.clear(F.col(mask), bits).alias("_rest"),
                    F.col(re).alias("_vr"), (F.col(im) if im else F.lit(0.0)).alias("_vi"))
    j = src.join(c, "_g")
    tgt = F.col("_rest").bitwiseOR(B.scatter(F.col("_r"), bits)).alias(mask)
    p = cx.mul((F.col("_cr"), F.col("_ci")), (F.col("_vr"), F.col("_vi")))
    out = j.select(*keys, tgt, p[0].alias(re), p[1].alias("_pi"))
    if im:
        return out.groupBy(*keys, mask).agg(F.sum(re).alias(re), F.sum("_pi").alias(im))
    return out.groupBy(*keys, mask).agg((F.sum(re) + 0 * F.sum("_pi")).alias(re))
