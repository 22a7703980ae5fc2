"""Approximate nearest neighbours with a forest of hash prefixes.

Vectors are spread over slices. In a slice each tree holds the vectors' hash strings in one sorted array, so the vectors that share
a prefix with a query are a range of it. A query starts at its longest shared prefix and gives up one bit at a time in all
trees at once until the ranges hold enough candidates. These are compared exactly; the slices' best are then merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ketframe.llm.common import keep, read_table


def hash_strings(vectors: np.ndarray, trees: int, rng: np.random.Generator) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each tree, normals of 64 planes between random pairs of vectors, and the side strings as integers."""
    out = []
    for _ in range(trees):
        a, b = rng.integers(0, len(vectors), (2, 64))
        normals = vectors[a] - vectors[b]
        flat = np.linalg.norm(normals, axis=1) < 1e-9
        normals[flat] = rng.standard_normal((int(flat.sum()), vectors.shape[1]))
        out.append((normals, side_strings(vectors, normals)))
    return out


def side_strings(vectors: np.ndarray, normals: np.ndarray) -> np.ndarray:
    return np.packbits(vectors @ normals.T > 0, axis=1).view(">u8").ravel().astype(np.uint64)


def forest_search(vectors: np.ndarray, queries: np.ndarray, trees: int, least: int, seed: int) -> list[np.ndarray]:
    """Candidates of each query: positions of at least ``least`` range entries (or all vectors), each position once."""
    n, rng = len(vectors), np.random.default_rng(seed)
    if n <= least:
        return [np.arange(n)] * len(queries)
    orders, low, high = [], np.empty((65, trees, len(queries)), np.int32), np.empty((65, trees, len(queries)), np.int32)
    for t, (normals, strings) in enumerate(hash_strings(vectors, trees, rng)):
        order = np.argsort(strings, kind="stable")
        ranked, own = strings[order], side_strings(queries, normals)
        orders.append(order)
        low[0, t], high[0, t] = 0, n
        for bits in range(1, 65):
            rest = np.uint64((1 << 64 - bits) - 1)
            low[bits, t] = np.searchsorted(ranked, own & ~rest, "left")
            high[bits, t] = np.searchsorted(ranked, own | rest, "right")
    held = (high - low).sum(axis=1, dtype=np.int64)
    depth = 64 - np.argmax(held[::-1] >= least, axis=0)
    out = []
    for q, d in enumerate(depth):
        seen = np.zeros(n, bool)
        for t, order in enumerate(orders):
            seen[order[low[d, t, q]:high[d, t, q]]] = True
        out.append(np.flatnonzero(seen))
    return out


def nearest(rows: pd.DataFrame, queries: pd.DataFrame, k: int, trees: int, share: float) -> pd.DataFrame:
    """The ``k`` nearest rows of one slice for each query, by cosine, ties to the smaller id."""
    empty = pd.DataFrame({"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"), "score": pd.Series(dtype="float64")})
    if rows.empty or queries.empty:
        return empty
    ids, x = rows["vec_id"].to_numpy(), np.stack(rows["v"].to_numpy()).astype(np.float64)
    # equal vectors tie in every search: only the k+1 smallest ids of each can be among the nearest
    _, same = np.unique(x.view(np.dtype((np.void, x.strides[0]))).ravel(), return_inverse=True)
    order = np.lexsort((ids, same))
    begins = np.concatenate([[True], same[order][1:] != same[order][:-1]])
    rank = np.arange(len(order)) - np.maximum.accumulate(np.where(begins, np.arange(len(order)), 0))
    order = order[rank <= k]
    ids, x = ids[order], x[order]
    y = np.stack(queries["v"].to_numpy()).astype(np.float64)
    norm_x, norm_y = np.sqrt((x * x).sum(1)), np.sqrt((y * y).sum(1))
    unit_x, unit_y = x / norm_x[:, None], y / norm_y[:, None]
    found = []
    for q, near in enumerate(forest_search(unit_x, unit_y, trees, int(share * len(x)), 42)):
        query_id = queries["vec_id"].iat[q]
        near = near[ids[near] != query_id]
        rough = unit_x[near] @ unit_y[q]
        if len(near) > k:
            near = near[rough >= np.partition(rough, -k)[-k] - 1e-9]
        score = (x[near] * y[q]).sum(1) / (norm_x[near] * norm_y[q])
        best = np.lexsort((ids[near], -score))[:k]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][best], "score": score[best]}))
    return pd.concat(found) if found else empty


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, trees: int = 24, share: float = 0.85,
                    slice_rows: int = 16_384, slice_queries: int = 4096, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest rows by cosine that the forest finds for each query.

    A query's own id is no candidate. In each slice its ranges hold at least ``share`` of the slice's rows, counted over all
    trees; lower it for vectors with clear clusters. Of rows that share an id, the one with the smallest vector counts. Vectors that are NULL or zero, or hold NULL or a non-finite
    part, take no part, nor do rows without an id; vectors of different lengths are not compared. With no query or no
    candidate the result is empty.
    """
    v = F.col(embedding).cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = keep(vectors.where(F.col(vec_id).isNotNull() & fine).select(
        F.col(vec_id).cast("long").alias("vec_id"), v.alias("v"), is_query.alias("asks")).groupBy("vec_id").agg(
        F.min("v").alias("v"), F.bool_or("asks").alias("asks")).withColumn("length", F.size("v")), "vectors")
    n, asked = rows.agg(F.count("*"), F.count_if(F.col("asks"))).first()
    slices, blocks = max(1, -(-n // slice_rows)), max(1, -(-asked // slice_queries))
    part = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    stored = rows.select("vec_id", "v", "length", part(slices).alias("slice"), every(blocks).alias("block"))
    asking = rows.where("asks").select("vec_id", "v", "length", part(blocks).alias("block"), every(slices).alias("slice"))
    keys = ["length", "slice", "block"]
    found = stored.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInPandas(
        lambda a, b: nearest(a, b, k, trees, share), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all others."""
    return nearest_vectors(read_table(spark, base, "embeddings"), F.col("vec_id") % 50 == 0)
