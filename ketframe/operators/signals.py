"""Jobs over complex-valued tables: build, combine, correlate, calibrate, sum.

A signal table has key columns and a complex value stored as two double
columns (by default ``re`` and ``im``).  Every function is a chain of
projections, joins and grouped sums, so Spark plans partial aggregation
before each exchange and keeps the arithmetic inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ketframe.functions import complex as cx


def _keys(keys) -> list[str]:
    if keys is None:
        return []
    if isinstance(keys, str):
        return [keys]
    return list(keys)


def to_signal(df: DataFrame, value: str, imag: str | None = None, phase: str | None = None,
              re: str = "re", im: str = "im") -> DataFrame:
    """Add a complex value from a real column, Cartesian parts or polar form.

    ``phase`` (radians) gives ``value * exp(i * phase)``; ``imag`` gives
    ``value + i * imag``; neither gives ``value + 0i``.  A NULL part makes
    both parts NULL.
    """
    if phase is not None and imag is not None:
        raise ValueError("give imag or phase, not both")
    v = F.col(value).cast("double")
    if phase is not None:
        a = cx.scale(cx.cis(F.col(phase).cast("double")), v)
    elif imag is not None:
        a = cx.z(v, F.col(imag))
    else:
        a = cx.z(v, F.lit(0.0))
    null = cx.is_null(a)
    return df.withColumns({
        re: F.when(null, F.lit(None)).otherwise(a[0]).cast("double"),
        im: F.when(null, F.lit(None)).otherwise(a[1]).cast("double"),
    })


def combine_signals(a: DataFrame, b: DataFrame, on: Sequence[str], sign: int = 1,
                    re: str = "re", im: str = "im") -> DataFrame:
    """``a + sign * b`` per key; a key missing on one side counts as zero, a value with a NULL part makes the sum NULL."""
    if sign not in (1, -1):
        raise ValueError("sign must be 1 or -1")
    on = _keys(on)
    left = a.select(*on, F.col(re).alias("_ar"), F.col(im).alias("_ai"), F.lit(True).alias("_a"))
    right = b.select(*on, F.col(re).alias("_br"), F.col(im).alias("_bi"), F.lit(True).alias("_b"))
    j = left.join(right, on, "full")
    ar, ai = F.coalesce("_ar", F.lit(0.0)), F.coalesce("_ai", F.lit(0.0))
    br, bi = F.coalesce("_br", F.lit(0.0)), F.coalesce("_bi", F.lit(0.0))
    known = ~(F.col("_a").isNotNull() & (F.col("_ar").isNull() | F.col("_ai").isNull())
              | F.col("_b").isNotNull() & (F.col("_br").isNull() | F.col("_bi").isNull()))
    return j.select(*on, F.when(known, ar + sign * br).alias(re), F.when(known, ai + sign * bi).alias(im))


def cross_correlate(a: DataFrame, b: DataFrame, on: Sequence[str], keys: Sequence[str],
                    re: str = "re", im: str = "im") -> DataFrame:
    """Per key, ``sum(a * conj(b))`` over rows aligned on ``on``.

    Returns the sum's parts plus its magnitude and phase: strength and phase
    offset of the two signals.  Only rows present on both sides contribute.
    Grouping keys outside ``on`` are taken from whichever side has them.
    """
    on, keys = _keys(on), _keys(keys)
    extra_a = [k for k in keys if k not in on and k in a.columns]
    extra_b = [k for k in keys if k not in on and k not in extra_a]
    left = a.select(*on, *extra_a, F.col(re).alias("_ar"), F.col(im).alias("_ai"))
    right = b.select(*on, *extra_b, F.col(re).alias("_br"), F.col(im).alias("_bi"))
    p = cx.mul((F.col("_ar"), F.col("_ai")), cx.conj((F.col("_br"), F.col("_bi"))))
    s = (left.join(right, on)
         .groupBy(*keys)
         .agg(F.sum(p[0]).alias(re), F.sum(p[1]).alias(im), F.count(F.lit(1)).alias("pairs")))
    zs = (F.col(re), F.col(im))
    return s.withColumns({"magnitude": cx.magnitude(zs), "phase": cx.phase(zs)})


def calibrate(df: DataFrame, baseline: DataFrame, on: Sequence[str],
              re: str = "re", im: str = "im", base_re: str = "re", base_im: str = "im") -> DataFrame:
    """Divide each reading by its group's complex baseline.

    The reciprocal is taken once per baseline row, then joined; a zero
    baseline raises (ANSI division by zero).
    """
    on = _keys(on)
    r = cx.rec((F.col(base_re), F.col(base_im)))
    inv = baseline.select(*on, r[0].alias("_rr"), r[1].alias("_ri"))
    q = cx.mul((F.col(re), F.col(im)), (F.col("_rr"), F.col("_ri")))
    return df.join(inv, on).withColumns({re: q[0], im: q[1]}).drop("_rr", "_ri")


def complex_sum(df: DataFrame, keys: Sequence[str] | None, re: str = "re", im: str = "im") -> DataFrame:
    """Grouped (or global) complex sum with count and mean.

    Rows whose value is NULL are skipped; a group with no value gets NULL.
    """
    keys = _keys(keys)
    ok = F.col(re).isNotNull() & F.col(im).isNotNull()
    s = df.groupBy(*keys).agg(
        F.sum(F.when(ok, F.col(re))).alias(re),
        F.sum(F.when(ok, F.col(im))).alias(im),
        F.count(F.when(ok, F.lit(1))).alias("n"),
    )
    return s.withColumns({
        "mean_re": F.when(F.col("n") > 0, F.col(re) / F.col("n")),
        "mean_im": F.when(F.col("n") > 0, F.col(im) / F.col("n")),
    })


def harmonics(df: DataFrame, keys: Sequence[str], t: str | Column, v: str | Column, period: float,
              ks: Sequence[int], decay: float = 0.0) -> DataFrame:
    """Per key and harmonic k: ``sum v * exp((-decay - 2*pi*i*k) * t / period)``.

    Finds daily, weekly or any other cycle in unevenly spaced samples.  The
    harmonic list is a literal array exploded per row, so the whole job is one
    projection and one grouped sum.
    """
    keys = _keys(keys)
    if period <= 0:
        raise ValueError("period must be positive")
    ks = [int(k) for k in ks]
    if not ks:
        raise ValueError("ks must not be empty")
    tc = F.col(t) if isinstance(t, str) else t
    vc = F.col(v) if isinstance(v, str) else v
    x = df.select(*keys, tc.cast("double").alias("_t"), vc.cast("double").alias("_v"),
                  F.explode(F.array(*[F.lit(k) for k in ks])).alias("k"))
    arg = (F.lit(-decay) * F.col("_t") / period, -cx.TWO_PI * F.col("k") * F.col("_t") / period)
    term = cx.scale(cx.exp(arg), F.col("_v"))
    s = complex_sum(x.select(*keys, "k", term[0].alias("re"), term[1].alias("im")), [*keys, "k"])
    s = s.select(*keys, "k", "re", "im", F.col("n").alias("rows"))
    zs = (F.col("re"), F.col("im"))
    return s.withColumns({"magnitude": cx.magnitude(zs), "phase": cx.phase(zs)})


def signal_power(df: DataFrame, keys: Sequence[str], re: str = "re", im: str = "im") -> DataFrame:
    """Per key: energy (sum of squared magnitudes), mean and peak magnitude."""
    keys = _keys(keys)
    a = (F.col(re), F.col(im))
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("cells"),
        F.sum(cx.norm(a)).alias("energy"),
        F.max(cx.magnitude(a)).alias("peak"),
        F.avg(cx.magnitude(a)).alias("mean_magnitude"),
    )
