"""What each filter of a corpus removes, for every order in which the filters can be applied.

Documents are first counted by which filters they fail. Each such cell is then folded across all orders of the filters with
higher-order functions, which gives one weighted entry per order and step; the entries of all cells are added up.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ketframe.llm.common import read_table

MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def interaction_table(cells: DataFrame, filters: Sequence[str]) -> DataFrame:
    """One row per part, order of ``filters`` and step, with what the filter at that step does.

    ``cells`` has a row per ``part`` and ``mask`` with the numbers ``docs``, ``good`` and ``toxic``; bit i of ``mask`` says that
    the documents fail filter i. All orders travel with the plan as one constant array, so ``filters`` should be six at most.
    A part has a row for each step even where nothing is removed. No cells give no rows.
    """
    orders, n = list(permutations(range(len(filters)))), len(filters)
    all_orders = F.array(*[F.array(*map(F.lit, o)) for o in orders])

    def entry(gone: Column, f: Column) -> Column:
        bit = F.call_function("shiftleft", F.lit(1), f)
        fails = F.col("mask").bitwiseAND(bit) != 0
        count = lambda condition, weight="docs": F.when(condition, F.col(weight)).otherwise(F.lit(0).cast("long"))
        return F.struct(count(~gone & ~fails).alias("kept"), count(~gone & fails).alias("removed"), count(gone & fails).alias("redundant"),
                        count(F.col("mask") == bit).alias("unique_fails"), count(~gone & fails, "good").alias("good_lost"),
                        count(~gone & fails, "toxic").alias("toxic_lost"))

    def fold(order: Column) -> Column:
        start = F.struct(F.lit(False).alias("gone"), F.lit(None).cast(f"array<struct<{','.join(f'{m}:bigint' for m in MEASURES)}>>").alias("steps"))
        step = lambda state, f: F.struct(
            (state["gone"] | (F.col("mask").bitwiseAND(F.call_function("shiftleft", F.lit(1), f)) != 0)).alias("gone"),
            F.concat(F.coalesce(state["steps"], F.array()), F.array(entry(state["gone"], f))).alias("steps"))
        return F.aggregate(order, start, step, lambda state: state["steps"])

    entries = cells.select("part", F.posexplode(F.flatten(F.transform(all_orders, fold))).alias("at", "entry"))
    sums = entries.groupBy("part", "at").agg(*[F.sum(f"entry.{m}").alias(m) for m in MEASURES])
    names = F.array(*[F.lit("".join(filters[i] for i in o)) for o in orders])
    steps = sums.select("part", F.get(names, F.expr(f"int(at div {n})")).alias("filter_order"), (F.col("at") % n + 1).cast("int").alias("step"), *MEASURES)
    used = F.substring("filter_order", F.col("step"), F.lit(1))
    return steps.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", used)))


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by language (``part``) and by which of five filters they fail (``mask``).

    The filters: A under 200 words, B less than half of the words distinct, C over 3 % capitals, D a character of ``#$%&*|``,
    E the same text as a document with a smaller id. Words are separated by ASCII white space. A NULL text counts as empty,
    a NULL language as the empty string, a NULL id as larger than all others. Of repeated rows of one id none is smaller than
    the other. A document is good or toxic if any of its ``labels`` says so; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    read = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"),
                       F.array_remove(F.split(text, "[ \t-\r]+"), "").alias("words"))
    words, distinct = F.size("words"), F.size(F.array_distinct("words"))
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    fails = [words < 200, 100 * distinct < 50 * words, 100 * capitals > 3 * F.length("text"), F.col("text").rlike("[#$%&*|]")]
    mask = sum((f.cast("int") * (1 << i) for i, f in enumerate(fails)), F.lit(0))
    seen = read.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), mask.alias("mask"))
    known = labels.groupBy("doc_id").agg(F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
                                         F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    kind = ["part", "mask", "good", "toxic"]
    rows = (seen.join(known, "doc_id", "left").fillna(False, ["good", "toxic"])
            .groupBy("doc_id", "digest", *kind).agg(F.count("*").alias("docs")))
    # copies of a text are added up before they meet, so that a text with very many copies is a few rows
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id")
    texts = rows.groupBy("digest", *kind).agg(F.sum("docs").alias("docs"), F.min(F.struct(place.alias("place"), "docs")).alias("first"))
    smallest = F.min("first.place").over(Window.partitionBy("digest"))
    first = F.when(F.col("first.place") == smallest, F.col("first.docs")).otherwise(0)
    split = texts.withColumn("originals", first).select(
        "part", "good", "toxic", F.explode(F.array(F.struct("mask", F.col("originals").alias("docs")),
                                                   F.struct((F.col("mask") + 16).alias("mask"), (F.col("docs") - F.col("originals")).alias("docs")))).alias("x"))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("x.docs"))), F.lit(0))
    return split.where("x.docs > 0").groupBy("part", F.col("x.mask").alias("mask")).agg(
        F.sum("x.docs").alias("docs"), total(F.col("good")).alias("good"), total(F.col("toxic")).alias("toxic"))


def filter_interactions(spark: SparkSession, base: str) -> DataFrame:
    """How the five filters of :func:`failure_cells` act on all documents, per language, order and step."""
    cells = failure_cells(read_table(spark, base, "documents"), read_table(spark, base, "labels"))
    return interaction_table(cells, "ABCDE")
