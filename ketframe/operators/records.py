"""Record extraction, lookups and ordered rollups on logs.

Text is split with ``split``/``posexplode`` and matched with Java regular
expressions, all inside the JVM; no row goes through Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(keys) -> list[str]:
    if keys is None:
        return []
    if isinstance(keys, str):
        return [keys]
    return list(keys)


LINE_BREAK = r"\r\n|\r|\n"


def split_records(df: DataFrame, keys: Sequence[str], text: str, delimiter: str = LINE_BREAK,
                  step: str = "step", record: str = "record") -> DataFrame:
    """Split every text on a regex into ``(keys..., step, record)``.

    Steps count from 1 in text order; empty pieces keep their number, so a
    later filter never renumbers records.  A NULL text gives no rows.
    """
    keys = _keys(keys)
    return (df.select(*keys, F.posexplode(F.split(F.col(text), delimiter, -1)).alias("_p", record))
            .select(*keys, (F.col("_p") + 1).cast("int").alias(step), record))


NAME_ARGS = r"^([A-Za-z0-9_]+)\s*:\s*([-+]?[0-9]+(?:\s*,\s*[-+]?[0-9]+)*)$"


def extract_records(df: DataFrame, keys: Sequence[str], record: str, pattern: str = NAME_ARGS,
                    arg_sep: str = r"\s*,\s*", name: str = "name", args: str = "args",
                    keep: Sequence[str] = (), oversized: str = "error") -> DataFrame:
    """Extract ``name: 1,2,3`` records into ``(keys..., name, args array<int>)``.

    ``pattern`` must capture the name as group 1 and the argument list as
    group 2.  Rows that do not match are dropped.  An argument that is no int
    raises an error; with ``oversized='null'`` it makes the whole list NULL.
    """
    keys, keep = _keys(keys), _keys(keep)
    m = df.filter(F.col(record).rlike(pattern))
    raw = F.split(F.regexp_extract(F.col(record), pattern, 2), arg_sep)
    longs = F.transform(raw, lambda a: a.try_cast("long"))
    ints = F.when(F.forall(longs, lambda x: x.between(-(2 ** 31), 2 ** 31 - 1)),
                  F.transform(longs, lambda x: x.cast("int")))
    if oversized == "error":
        ints = F.coalesce(ints, F.raise_error(F.concat(F.lit("not a list of ints: "), F.col(record))).cast("array<int>"))
    elif oversized != "null":
        raise ValueError("oversized must be 'error' or 'null'")
    return m.select(*keys, *keep, F.regexp_extract(F.col(record), pattern, 1).alias(name), ints.alias(args))


def resolve_codes(log: DataFrame, catalog: DataFrame, on: Sequence[str] | str, unknown: str = "error") -> DataFrame:
    """Attach catalog attributes to every log row.

    How the two meet is left to Spark; pass ``broadcast(catalog)`` for a
    catalog of known small size.  Unknown codes raise with ``unknown='error'`` or are dropped with ``'drop'``.
    """
    on = _keys(on)
    if unknown == "drop":
        return log.join(catalog, on, "inner")
    if unknown != "error":
        raise ValueError("unknown must be 'error' or 'drop'")
    cat = catalog.withColumn("_known", F.lit(True))
    j = log.join(cat, on, "left")
    # a filter is never pruned, so every row is checked even when no later column is read
    message = F.concat(F.lit("unknown code: "), F.concat_ws(",", *[F.col(c).cast("string") for c in on]))
    return j.filter(F.when(F.col("_known").isNull(), F.raise_error(message)).otherwise(F.lit(True))).drop("_known")


def ordered_concat(df: DataFrame, keys: Sequence[str], order: Sequence[str] | str, value: str, sep: str,
                   out: str | None = None, count: str | None = None) -> DataFrame:
    """Join each key's values into one string in the given order.

    Values are collected with their sort key and sorted inside the group, so
    the result does not depend on shuffle order.  NULL values are skipped.
    With ``count`` the number of rows per key comes from the same aggregate.
    """
    keys, order = _keys(keys), _keys(order)
    out = out or value
    entry = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)], F.col(value).alias("_v"))
    aggs = [F.array_sort(F.collect_list(entry)).alias("_e")]
    if count:
        aggs.append(F.count(F.lit(1)).cast("int").alias(count))
    g = df.groupBy(*keys).agg(*aggs)
    return g.select(*keys, F.array_join(F.transform("_e", lambda e: e["_v"]), sep).alias(out), *([count] if count else []))


def final_rows(df: DataFrame, keys: Sequence[str], step: str, count: str = "steps") -> DataFrame:
    """Each history's last row (largest ``step``) and its number of rows."""
    keys = _keys(keys)
    others = [c for c in df.columns if c not in keys]
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count),
                              F.max_by(F.struct(*others), F.col(step)).alias("_last"))
    return g.select(*keys, *[F.col("_last")[c].alias(c) for c in others], count)
