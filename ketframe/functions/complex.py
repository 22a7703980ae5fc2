"""Complex arithmetic as Spark Column expressions.

A complex value is carried either as a pair of double Columns ``(re, im)``
(the working form inside jobs, so every part stays a flat, code-generated
expression) or as a ``struct<re: double, im: double>`` column at table
boundaries.  All helpers are pure Column builders: nothing runs in Python
per row.

A complex value with either part NULL counts as NULL, so NULL never leaks
into one half of a sum.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

Z = tuple[Column, Column]

COMPLEX_DDL = "struct<re: double, im: double>"


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def z(re, im=0.0) -> Z:
    """A complex pair from two columns, names or numbers."""
    return _c(re).cast("double"), _c(im).cast("double")


def parts(struct_col) -> Z:
    """Split a ``struct<re, im>`` column into its pair."""
    s = _c(struct_col)
    return s.getField("re"), s.getField("im")


def pack(a: Z) -> Column:
    """Pair to a ``struct<re, im>``; NULL when either part is NULL."""
    re, im = a
    return F.when(re.isNull() | im.isNull(), F.lit(None)).otherwise(
        F.struct(re.alias("re"), im.alias("im"))
    )


def is_null(a: Z) -> Column:
    return a[0].isNull() | a[1].isNull()


def add(a: Z, b: Z) -> Z:
    return a[0] + b[0], a[1] + b[1]


def neg(a: Z) -> Z:
    return -a[0], -a[1]


def sub(a: Z, b: Z) -> Z:
    return add(a, neg(b))


def mul(a: Z, b: Z) -> Z:
    """(ar + i ai)(br + i bi)."""
    return a[0] * b[0] - a[1] * b[1], a[0] * b[1] + a[1] * b[0]


def scale(a: Z, d) -> Z:
    """Complex times real."""
    d = _c(d)
    return a[0] * d, a[1] * d


def conj(a: Z) -> Z:
    return a[0], -a[1]


def norm(a: Z) -> Column:
    """Squared magnitude r^2 + i^2."""
    return a[0] * a[0] + a[1] * a[1]


def magnitude(a: Z) -> Column:
    return F.sqrt(norm(a))


def phase(a: Z) -> Column:
    """Argument in radians, atan2(im, re)."""
    return F.atan2(a[1], a[0])


def div_real(a: Z, d) -> Z:
    d = _c(d)
    return a[0] / d, a[1] / d


def rec(a: Z) -> Z:
    """Reciprocal conj(a) / |a|^2; a zero value raises under ANSI mode."""
    n = norm(a)
    return a[0] / n, -a[1] / n


def div(a: Z, b: Z) -> Z:
    return mul(a, rec(b))


def exp(a: Z) -> Z:
    """e^re (cos im, sin im)."""
    m = F.exp(a[0])
    return m * F.cos(a[1]), m * F.sin(a[1])


def cis(theta) -> Z:
    """exp(i theta) for a real angle."""
    t = _c(theta)
    return F.cos(t), F.sin(t)


TWO_PI = 2.0 * math.pi
