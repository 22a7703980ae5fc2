"""Reshaping between arrays and rows, densifying and sparsifying.

Vectors are kept as rows ``(keys..., idx, value)`` while they are worked on;
arrays are only built for short per-key vectors at the edges of a job.
Building an array holds one key's values in one row, so those functions
suit many small groups, not one huge one.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _keys(keys) -> list[str]:
    if keys is None:
        return []
    if isinstance(keys, str):
        return [keys]
    return list(keys)


def _size_col(size) -> Column:
    if isinstance(size, int):
        if size < 1:
            raise ValueError("size must be at least 1")
        return F.lit(size).cast("long")
    return (F.col(size) if isinstance(size, str) else size).cast("long")


def index_range(size) -> Column:
    """``array<bigint>`` 0..size-1, empty when size < 1."""
    s = _size_col(size)
    return F.when(s >= 1, F.sequence(F.lit(0).cast("long"), s - 1)).otherwise(F.array().cast("array<bigint>"))


def densify(df: DataFrame, keys: Sequence[str], idx: str, values: Sequence[str], size,
            fill: float = 0.0) -> DataFrame:
    """Give each key a row for every index ``0..size-1``; gaps get ``fill``.

    ``size`` is an int or a per-key column.  The full index grid is generated
    on the executors with ``explode(sequence(...))`` from the distinct keys,
    then left-joined to the sparse rows on (keys, idx).
    """
    keys = _keys(keys)
    values = _keys(values)
    if isinstance(size, int):
        grid = df.select(*keys).distinct().select(*keys, F.explode(index_range(size)).alias(idx))
    else:
        grid = (df.groupBy(*keys).agg(F.max(size).alias("_size"))
                .select(*keys, F.explode(index_range("_size")).alias(idx)))
    sparse = df.select(*keys, F.col(idx).cast("long").alias(idx), *values)
    sparse = sparse.select(*[F.col(c).alias(f"_s_{c}") for c in [*keys, idx]], *values)
    same = F.col(idx) == F.col(f"_s_{idx}")
    for k in keys:  # a NULL key is a key like any other
        same = same & F.col(k).eqNullSafe(F.col(f"_s_{k}"))
    out = grid.join(sparse, same, "left")
    return out.select(*keys, idx, *[F.coalesce(F.col(v), F.lit(fill)).alias(v) for v in values])


def one_hot(df: DataFrame, idx: str, size: int, out: str | None = None) -> DataFrame:
    """Indicator vector of length ``size`` with a 1 at ``idx``; NULL or out of range gives all zeros."""
    out = out or f"{idx}_onehot"
    if size < 1:
        raise ValueError("size must be at least 1")
    return df.withColumn(
        out, F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                         lambda k: F.coalesce((k == F.col(idx)).cast("int"), F.lit(0))))


def drop_zeros(df: DataFrame, values: Sequence[str] | str, tol: float = 0.0) -> DataFrame:
    """Keep rows where some value part has ``|v| > tol``; NULL and zero cells go.

    With several parts (``re``, ``im``) a row is kept if either passes.
    """
    values = _keys(values)
    cond = None
    for v in values:
        c = F.coalesce(F.abs(F.col(v)) > F.lit(tol), F.lit(False))
        cond = c if cond is None else (cond | c)
    return df.filter(cond)


def vector_to_rows(df: DataFrame, keys: Sequence[str], vec: str, idx: str = "idx", value: str = "value") -> DataFrame:
    """Unnest an array column to ``(keys..., idx, value)``, index from 0."""
    keys = _keys(keys)
    return df.select(*keys, F.posexplode(vec).alias("_pos", value)).select(
        *keys, F.col("_pos").cast("long").alias(idx), value)


def matrix_to_cells(df: DataFrame, keys: Sequence[str], m: str, width: int | None = None,
                    row: str = "row", col: str = "col", value: str = "value") -> DataFrame:
    """Unnest a 2-D array (or a flat row-major array of ``width``) to cells."""
    keys = _keys(keys)
    if width is None:
        rows = df.select(*keys, F.posexplode(m).alias(row, "_r"))
        return rows.select(*keys, row, F.posexplode("_r").alias(col, value))
    if width < 1:
        raise ValueError("width must be at least 1")
    flat = df.select(*keys, F.posexplode(m).alias("_p", value))
    return flat.select(*keys, (F.col("_p") / width).cast("int").alias(row), (F.col("_p") % width).alias(col), value)


def _dense(entries: Column, size: Column, fill: Column) -> Column:
    """Array of ``size`` values from structs ``(i, v)`` sorted by i, with ``fill`` in the gaps.

    Each entry adds the gap before it and itself, so the time is
    proportional to the array's length.
    """
    index = lambda k: F.when(k < 0, -1).when(k < F.size(entries), F.get(entries, k)["i"]).otherwise(size)

    def piece(k):
        gap = index(k) - index(k - 1) - 1
        missing = F.when(gap >= 0, gap).otherwise(F.raise_error(F.lit("an index occurs twice")).cast("long")).cast("int")
        return F.concat(F.array_repeat(fill, missing), F.when(k < F.size(entries), F.array(F.coalesce(F.get(entries, k)["v"], fill))).otherwise(F.array()))
    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(entries)), piece))


def _fill_gaps(batches, most: int = 1 << 20):
    """Dense vectors from rows ``(keys..., size, places, values)``, whose last value stands for absent places.

    A batch holds about ``most`` entries, or one longer vector.
    """
    for b in batches:
        sizes = np.maximum(b.column("size").fill_null(0).to_numpy(), 0)
        first = 0
        while first < b.num_rows:
            n = max(1, int(np.searchsorted(np.cumsum(sizes[first:]), most, "right")))
            yield _dense_batch(b.slice(first, n), sizes[first:first + n])
            if sizes[first] > most:  # the reader lets go of a long vector when it reads the next batch
                yield _dense_batch(b.slice(0, 0), sizes[:0])
            first += n


def _dense_batch(b: pa.RecordBatch, sizes: np.ndarray) -> pa.RecordBatch:
    places, values = b.column("places"), b.column("values")
    counts = places.value_lengths().to_numpy()
    start, at = np.cumsum(sizes) - sizes, places.flatten().to_numpy()
    owner = np.repeat(np.arange(len(sizes)), counts)
    if ((np.diff(at) == 0) & (np.diff(owner) == 0)).any():
        raise ValueError("an index occurs twice")
    ends = np.cumsum(counts + 1, dtype=np.int32)  # each row's values end with its filling
    chosen = np.repeat(ends - 1, sizes)
    chosen[start[owner] + at] = np.arange(len(at)) + owner
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    vectors = pa.ListArray.from_arrays(offsets, values.flatten().take(pa.array(chosen)))
    return pa.RecordBatch.from_arrays([*b.columns[:-2], vectors], [*b.schema.names[:-2], "vector"])


def rows_to_vector(df: DataFrame, keys: Sequence[str], idx: str, value: str, out: str = "vector",
                   size=None, fill=None) -> DataFrame:
    """Collect each key's values into an array in index order.

    Without ``size`` the array holds the present rows sorted by index.  With
    ``size`` (int, or a column aggregated per key by max) entry i holds index
    i and absent indices get ``fill``, so no entry is shifted by a gap.
    """
    keys = _keys(keys)
    if size is None:
        g = df.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(F.col(idx).alias("i"), F.col(value).alias("v")))).alias("_e"))
        return g.select(*keys, F.transform("_e", lambda e: e["v"]).alias(out))
    size_agg = F.lit(size).cast("long") if isinstance(size, int) else F.max(size).cast("long")
    g = df.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col(idx).cast("long").alias("i"), F.col(value).alias("v")))).alias("_e"),
        size_agg.alias("_n"))
    g = g.withColumn("_e", F.filter("_e", lambda e: (e["i"] >= 0) & (e["i"] < F.col("_n"))))
    fill_c = F.lit(fill) if not isinstance(fill, Column) else fill
    # the longest vector comes first, as a task keeps its row buffer and doubles it for a longer row
    g = g.sortWithinPartitions(F.desc("_n")).select(
        *keys, F.col("_n").alias("size"), F.transform("_e", lambda e: e["i"]).alias("places"),
        F.concat(F.transform("_e", lambda e: F.coalesce(e["v"], fill_c)), F.array(fill_c)).alias("values"))
    return g.mapInArrow(_fill_gaps, T.StructType([*g.schema.fields[:-2], T.StructField(out, g.schema["values"].dataType)]))


def cells_to_matrix(df: DataFrame, keys: Sequence[str], row: str, col: str, value: str,
                    shape: tuple[int, int], fill=0.0, out: str = "matrix") -> DataFrame:
    """Build one small dense 2-D array per key; absent cells get ``fill``."""
    keys = _keys(keys)
    nr, nc = shape
    if nr < 1 or nc < 1:
        raise ValueError("shape must be positive")
    r, c = F.col(row).cast("long"), F.col(col).cast("long")
    g = df.where((r >= 0) & (r < nr) & (c >= 0) & (c < nc)).groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct((r * nc + c).alias("i"), F.col(value).alias("v")))).alias("_e"))
    fill_c = F.lit(fill) if not isinstance(fill, Column) else fill
    g = g.withColumn("_flat", _dense(F.col("_e"), F.lit(nr * nc).cast("long"), fill_c))
    mat = F.transform(F.sequence(F.lit(0), F.lit(nr - 1)), lambda k: F.slice("_flat", k * nc + 1, nc))
    return g.select(*keys, mat.alias(out))


def matrix_lookup(df: DataFrame, matrices: DataFrame, on: Sequence[str], row, col,
                  m: str = "matrix", out: str = "cell") -> DataFrame:
    """Fetch cell ``[row][col]`` (from 0) of a keyed 2-D array for every fact row.

    The matrix table is usually a small dimension (a rate card, a catalog);
    adaptive execution broadcasts it at runtime when it is under the
    broadcast threshold and shuffles both sides otherwise.  A missing key or
    an out-of-range index gives NULL.
    """
    on = _keys(on)
    r = F.col(row) if isinstance(row, str) else row
    c = F.col(col) if isinstance(col, str) else col
    j = df.join(matrices.select(*on, m), on, "left")
    return j.withColumn(out, F.get(F.get(F.col(m), r.cast("int")), c.cast("int"))).drop(m)
