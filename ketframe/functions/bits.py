"""Bit-packed keys as Column expressions.

A mask is a ``bigint`` whose bit k is the value of flag k.  Positions may be
a fixed Python list (one projection of shifts and ORs, fully code-generated)
or an ``array<int>`` column that differs per row (an ``aggregate`` over the
array, still evaluated in the JVM).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_BIT = 62


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def check_positions(bits: Sequence[int], what: str = "bits") -> list[int]:
    """Positions must be distinct integers in 0..62."""
    out = [int(b) for b in bits]
    if len(set(out)) != len(out):
        raise ValueError(f"{what} has repeated positions: {out}")
    for b in out:
        if b < 0 or b > MAX_BIT:
            raise ValueError(f"{what} position {b} outside 0..{MAX_BIT}")
    return out


def one(bit) -> Column:
    """1L << bit, with a column or integer distance."""
    b = F.lit(bit) if isinstance(bit, int) else _c(bit)
    return F.call_function("shiftleft", F.lit(1).cast("long"), b)


def bit_of(mask, bit) -> Column:
    """Bit value (0 or 1, as long) of ``mask`` at ``bit``."""
    m = _c(mask).cast("long")
    b = _c(bit) if not isinstance(bit, int) else F.lit(bit)
    return F.call_function("shiftright", m, b).bitwiseAND(F.lit(1))


def gather(mask, bits: Sequence[int]) -> Column:
    """Output bit j is input bit ``bits[j]``; other input bits are dropped."""
    bits = check_positions(bits)
    m = _c(mask).cast("long")
    out = F.lit(0).cast("long")
    for j, b in enumerate(bits):
        out = out.bitwiseOR(F.shiftleft(F.shiftright(m, b).bitwiseAND(F.lit(1)), j))
    return out


def scatter(mask, bits: Sequence[int]) -> Column:
    """Input bit j goes to output bit ``bits[j]``; the rest are cleared."""
    bits = check_positions(bits)
    m = _c(mask).cast("long")
    out = F.lit(0).cast("long")
    for j, b in enumerate(bits):
        out = out.bitwiseOR(F.shiftleft(F.shiftright(m, j).bitwiseAND(F.lit(1)), b))
    return out


def clear(mask, bits: Sequence[int]) -> Column:
    """``mask`` with the listed bits set to 0."""
    keep = ~sum(1 << b for b in check_positions(bits)) & ((1 << 63) - 1)
    return _c(mask).cast("long").bitwiseAND(F.lit(keep).cast("long"))


def _indices(arr: Column) -> Column:
    # sequence(0, -1) counts down, so an empty array needs its own case.
    return F.when(F.size(arr) > 0, F.sequence(F.lit(0), F.size(arr) - 1)).otherwise(
        F.array().cast("array<int>")
    )


def gather_by(mask, bits_array) -> Column:
    """Like :func:`gather` with per-row positions from an ``array<int>`` column."""
    m = _c(mask).cast("long")
    arr = _c(bits_array)
    return F.aggregate(
        _indices(arr),
        F.lit(0).cast("long"),
        lambda acc, j: acc.bitwiseOR(
            F.call_function(
                "shiftleft",
                F.call_function("shiftright", m, F.element_at(arr, j + 1)).bitwiseAND(F.lit(1)),
                j,
            )
        ),
    )


def scatter_by(mask, bits_array) -> Column:
    """Like :func:`scatter` with per-row positions from an ``array<int>`` column."""
    m = _c(mask).cast("long")
    arr = _c(bits_array)
    return F.aggregate(
        _indices(arr),
        F.lit(0).cast("long"),
        lambda acc, j: acc.bitwiseOR(
            F.call_function(
                "shiftleft",
                F.call_function("shiftright", m, j).bitwiseAND(F.lit(1)),
                F.element_at(arr, j + 1),
            )
        ),
    )


def label(mask, width) -> Column:
    """Binary label of exactly ``width`` characters, bit 0 rightmost.

    ``width`` may be an int or a column; width 0 gives the empty string.
    """
    w = F.lit(width) if isinstance(width, int) else _c(width)
    padded = F.lpad(F.bin(_c(mask).cast("long")), 64, "0")
    return F.when(w <= 0, F.lit("")).otherwise(F.right(padded, w))


def popcount(mask) -> Column:
    return F.bit_count(_c(mask).cast("long")).cast("int")
