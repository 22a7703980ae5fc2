"""Benchmark passages in documents, by SimHash over windows as long as each benchmark item.

A window of an item's length is fingerprinted wherever a document shares a shingle with any item; elsewhere the similarity
is zero. A document shorter than the item is one window as a whole. Fingerprints are looked up in a multi-index: two of them within the radius agree in at least one of
``radius + 1`` blocks. What is found is then compared shingle by shingle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ketframe.llm.common import read_table

#: ASCII other than letters and digits separates words, and so do the marks of other scripts below.
SEPARATORS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
MARKS = re.compile("[\u00a0-\u00a9\u00ab-\u00b4\u00b6-\u00b9\u00bb-\u00bf\u2000-\u206f\u3000-\u303f]")
MIX = np.uint64(0xD6E8FEB86659FD93)
LEAK = "array<struct<item_id: bigint, first_word: int, n_words: int, similarity: double>>"


PIECE = 1 << 20
BASE = 0x9E3779B97F4A7C15
#: Powers of an odd number and of its inverse, by which sums over a text's bytes give a hash for each word.
POWERS = np.multiply.accumulate(np.full(PIECE + 1, BASE, np.uint64))
INVERSES = np.multiply.accumulate(np.full(PIECE + 1, pow(BASE, -1, 1 << 64), np.uint64))


def word_hashes(text: str) -> np.ndarray:
    """Hashes of a text's words, without case or punctuation."""
    text = text.lower()
    data = (text if text.isascii() else MARKS.sub(" ", text)).encode().translate(SEPARATORS)
    found, at = [np.empty(0, np.uint64)], 0
    while at < len(data):
        end = len(data) if len(data) - at <= PIECE else data.rfind(b" ", at, at + PIECE) + 1 or at + PIECE
        raw = np.frombuffer(data, np.uint8, end - at, at)
        inside = np.zeros(len(raw) + 2, bool)
        inside[1:-1] = raw != 32
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        first, last = edges[::2], edges[1::2]
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(raw * POWERS[:len(raw)], out=sums[1:])
        h = (sums[last] - sums[first]) * INVERSES[first]
        found.append((h ^ h >> np.uint64(32)) * MIX)
        at = end
    return np.concatenate(found)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each ``width`` words in a row."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    h = words[:n].copy()
    for i in range(1, width):
        h = (h ^ h >> np.uint64(29)) * MIX + words[i:i + n]
    h = (h ^ h >> np.uint64(32)) * MIX
    return h ^ h >> np.uint64(29)


def window_fingerprints(shingles: np.ndarray, length: int) -> np.ndarray:
    """SimHash of every ``length`` shingles in a row."""
    ones = np.zeros((len(shingles) + 1, 64), np.int32)
    np.cumsum(np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"), axis=0, out=ones[1:])
    return np.packbits(2 * (ones[length:] - ones[:-length]) > length, axis=1, bitorder="little").view(np.uint64).ravel()


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Shared over joint weight of two bags of shingles, each shingle weighing as often as it occurs."""
    shared = (a & b).total()
    return shared / (a.total() + b.total() - shared)


class HammingIndex:
    """Finds all stored fingerprints within a radius: block by block, in arrays sorted by the block's value."""

    def __init__(self, values: np.ndarray, radius: int):
        self.values, self.radius, self.blocks = values, radius, []
        edges = [round(i * 64 / (radius + 1)) for i in range(radius + 2)]
        for low, high in zip(edges, edges[1:]):
            part = values >> np.uint64(low) & np.uint64((1 << high - low) - 1)
            order = np.argsort(part, kind="stable")
            self.blocks.append((np.uint64(low), np.uint64((1 << high - low) - 1), part[order], order))

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of queries and stored values that are within the radius."""
        found = [np.empty(0, np.int64)]
        for low, mask, part, order in self.blocks:
            q = queries >> low & mask
            first, last = np.searchsorted(part, q, "left"), np.searchsorted(part, q, "right")
            n = last - first
            query = np.repeat(np.arange(len(q)), n)
            stored = order[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)]
            near = np.bitwise_count(queries[query] ^ self.values[stored]) <= self.radius
            found.append(query[near] * len(self.values) + stored[near])
        both = np.unique(np.concatenate(found))
        return both // len(self.values), both % len(self.values)


class LeakFinder:
    """Benchmark items prepared for search. Items with fewer words than a shingle have all of them as their only one."""

    def __init__(self, items: list[tuple[int, str]], shingle: int, radius: int, least: float):
        self.least, groups = least, {}
        for item, text in items:
            if len(words := word_hashes(text or "")):
                groups.setdefault(len(words), []).append((item, shingle_hashes(words, min(shingle, len(words)))))
        self.lengths = {}
        for n, group in groups.items():
            prints = np.array([window_fingerprints(s, len(s))[0] for _, s in group], np.uint64)
            self.lengths[n] = [i for i, _ in group], [Counter(s.tolist()) for _, s in group], HammingIndex(prints, radius)
        self.widths = {}
        for width in {min(shingle, n) for n in groups}:
            lengths = sorted(n for n in groups if min(shingle, n) == width)
            known = np.unique(np.concatenate([s for n in lengths for _, s in groups[n]]))
            seen = np.zeros(1 << 22, bool)
            seen[known >> np.uint64(42)] = True
            self.widths[width] = lengths, known, seen

    def find(self, texts: list[str | None]) -> list[list[tuple[int, int, int, float]]]:
        """For each text, its leaked items at their most similar window: ``(item, first word, words, similarity)``."""
        best: list[dict] = [{} for _ in texts]
        hits = {width: [] for width in self.widths}
        for i, text in enumerate(texts):
            words = word_hashes(text) if text else ()
            for width, (_, known, seen) in self.widths.items():
                if len(words) >= width:
                    shingles = shingle_hashes(words, width)
                    at = np.flatnonzero(seen[shingles >> np.uint64(42)])
                    at = at[known[np.searchsorted(known, shingles[at]) % len(known)] == shingles[at]]
                    if len(at):
                        hits[width].append((i, shingles, at))
        for width, (lengths, _, _) in self.widths.items():
            for n in lengths:
                count, windows, held = n - width + 1, [], 0
                for i, shingles, at in hits[width]:
                    if len(shingles) < self.least * count:
                        continue  # too short to be similar enough
                    for low, high in _stretches(at, count, len(shingles)) if len(shingles) >= count else [(0, len(shingles))]:
                        windows.append((i, low, shingles[low:high], window_fingerprints(shingles[low:high], min(count, high - low))))
                        held += high - low
                        if held > 1 << 18:
                            self._verify(n, count, windows, best)
                            windows, held = [], 0
                if windows:
                    self._verify(n, count, windows, best)
        return [[(item, *b) for item, b in sorted(found.items())] for found in best]

    def _verify(self, n: int, count: int, windows: list, best: list[dict]) -> None:
        """Look up the windows' fingerprints, and keep those that are similar enough shingle by shingle."""
        ids, bags, index = self.lengths[n]
        starts = np.cumsum([0, *(len(w[3]) for w in windows)])
        query, stored = index.search(np.concatenate([w[3] for w in windows]))
        owner = np.searchsorted(starts, query, "right") - 1
        for q, k, w in zip((query - starts[owner]).tolist(), stored.tolist(), owner.tolist()):
            i, low, shingles, _ = windows[w]
            alike = weighted_similarity(Counter(shingles[q:q + count].tolist()), bags[k])
            if alike >= self.least and alike > best[i].get(ids[k], (0, 0, 0.0))[2]:
                best[i][ids[k]] = low + q, n - max(0, count - len(shingles)), alike


def _stretches(at: np.ndarray, count: int, end: int) -> Iterator[tuple[int, int]]:
    """Runs of shingles that hold every window of ``count`` shingles with one of the positions ``at`` in it."""
    cut = np.flatnonzero(np.diff(at) >= 2 * count) + 1
    for part in np.split(at, cut):
        for i in range(max(0, int(part[0]) - count + 1), min(end, int(part[-1]) + count) - count + 1, 1 << 16):
            yield i, min(end, int(part[-1]) + count, i + (1 << 16) + count - 1)


def leaks_of(docs: DataFrame, benchmark: DataFrame, shingle: int = 5, least: float = 0.8, radius: int = 16, text: str = "text",
             item_id: str = "item_id", item_text: str = "text", items_at_once: int = 50_000) -> Column:
    """An array of the benchmark items that each text of ``docs`` contains, nearly or exactly; empty if there are none.

    Items are sent to the tasks in blocks of ``items_at_once``; a larger benchmark takes more passes over the texts.
    Words are compared without case and punctuation. NULL and empty texts and items match nothing.
    """
    items = benchmark.select(F.col(item_id).cast("long"), F.col(item_text)).where(F.col(item_text).isNotNull()).toLocalIterator()
    found, block = [], []

    def finder_of(block):
        shared = docs.sparkSession.sparkContext.broadcast(LeakFinder(block, shingle, radius, least))

        @F.pandas_udf(LEAK)
        def leaks(texts: pd.Series) -> pd.Series:
            return pd.Series([[dict(zip(("item_id", "first_word", "n_words", "similarity"), x)) for x in found]
                              for found in shared.value.find(texts.tolist())])

        return leaks(F.col(text))

    for row in items:
        block.append(tuple(row))
        if len(block) == items_at_once:
            found.append(finder_of(block))
            block = []
    if block or not found:
        found.append(finder_of(block))
    return found[0] if len(found) == 1 else F.concat(*found)


def with_leaks(docs: DataFrame, benchmark: DataFrame, column: str = "leaks", **options) -> DataFrame:
    """``docs`` with :func:`leaks_of` as ``column``, which takes the place of a column of that name."""
    return docs.withColumn(column, leaks_of(docs, benchmark, **options))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item, its place and the similarity."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = with_leaks(docs, read_table(spark, base, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns. NULL and empty texts hold none."""
    return docs.where(F.size(leaks_of(docs, read_table(spark, base, "benchmark"))) == 0)
