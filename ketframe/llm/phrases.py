"""Words that stand together more often than apart, for every language of a corpus.

Frequent phrases are found by partitioning. The documents are cut into equal shards; a phrase with ``support`` occurrences in
all has its share of them, ``support / shards``, in at least one. So every shard is mined completely at that lower support, first its
words and pairs, then the longer phrases made of frequent pairs. The phrases found in any shard are the candidates, and a last pass
counts those exactly over all documents.

Tasks count their own part before anything is shuffled, so a phrase of every document costs one row per task. Candidates reach
the tasks as bit maps of bounded size. A bit map may let a rare phrase through, which the exact count then drops.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ketframe.llm.common import keep, read_table
from ketframe.operators.ordering import top_k_per_group

#: lower case, one kind of space (32) and one kind of break between pieces (10)
FOLD = bytes(10 if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
FACTOR = 0x9E3779B97F4A7C15
SLICES = 64
LONGEST = 4


class ByteHash:
    """Hashes of many slices of one buffer at once, from running sums of its bytes times powers of an odd number."""

    def __init__(self):
        self.powers = self.inverse = np.ones(1, np.uint64)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(data) > len(self.powers):
            self.powers, self.inverse = (np.cumprod(np.full(len(data), f, np.uint64)) for f in (FACTOR, pow(FACTOR, -1, 1 << 64)))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[:len(data)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self.inverse[starts])


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


_byte_hash = ByteHash()


class Phrases:
    """All phrases of up to four words in texts of one language, with a hash each that depends on the language."""

    def __init__(self, lang: str, texts: list[bytes]):
        self.buffer = b"\n".join(texts).translate(FOLD)
        data = np.frombuffer(self.buffer, np.uint8)
        inside = np.concatenate(([False], (data != 32) & (data != 10), [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.piece = np.searchsorted(np.flatnonzero(data == 10), self.starts)
        word = _byte_hash(data, self.starts, self.ends)
        self.hashes = [mixed(word ^ np.uint64(xxhash.xxh64_intdigest(lang)))]
        for n in range(2, LONGEST + 1):
            self.hashes.append(mixed(self.hashes[-1][:-1] * np.uint64(FACTOR) + word[n - 1:]) if len(word) >= n else word[:0])

    def within_pieces(self, n: int) -> np.ndarray:
        """Which words begin a phrase of ``n`` words that doesn't cross a break."""
        return self.piece[:len(self.hashes[n - 1])] == self.piece[n - 1:]

    def text(self, first: int, n: int) -> bytes:
        return b" ".join(self.buffer[self.starts[first]:self.ends[first + n - 1]].split())


def phrases_of(batches: Iterator[pa.RecordBatch], size: int = 1 << 20) -> Iterator[tuple[str, Phrases]]:
    """The phrases of rows ``(lang, text)``, taken together in runs of about ``size`` bytes."""
    held, total = {}, 0
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            text = text.as_py()
            held.setdefault(lang.as_py(), []).append(text)
            total += len(text)
            if total >= size:
                yield from ((lang, Phrases(lang, texts)) for lang, texts in held.items())
                held, total = {}, 0
    yield from ((lang, Phrases(lang, texts)) for lang, texts in held.items())


class HashFilter:
    """A bit map over the leading bits of 64-bit hashes: says of every hash in it, and of few others, that it is in it."""

    def __init__(self, bits: bytes):
        self.bits, self.shift = np.frombuffer(bits, np.uint8), np.uint64(64 - (8 * len(bits)).bit_length() + 1)

    def which(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes >> self.shift
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def filter_bits(hashes: DataFrame, most: int = 28) -> bytes:
    """The bit map of a column ``hash``: 16 bits per hash or more, but never over ``2 ** most`` bits. Tasks make its slices."""
    size = min(most, max(16, (16 * hashes.count()).bit_length()))
    width = size - SLICES.bit_length() + 1

    def fill(batches):
        slices = {}
        for batch in batches:
            at = batch.column(0).to_numpy().view(np.uint64) >> np.uint64(64 - size)
            part = at >> np.uint64(width)
            for s in np.unique(part).tolist():
                slices.setdefault(s, np.zeros(1 << width, bool))[at[part == s] & np.uint64((1 << width) - 1)] = True
        for s, bits in slices.items():
            yield pa.RecordBatch.from_arrays([pa.array([s], pa.int32()), pa.array([np.packbits(bits, bitorder="little").tobytes()])], ["slice", "bits"])

    dealt = hashes.select("hash").repartition(SLICES, F.shiftrightunsigned("hash", 64 - SLICES.bit_length() + 1))
    out, step = bytearray((1 << size) // 8), (1 << width) // 8
    for r in dealt.mapInArrow(fill, "slice int, bits binary").collect():
        out[r["slice"] * step:(r["slice"] + 1) * step] = r["bits"]
    return bytes(out)


def added_up(hashes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    h, c = np.concatenate(hashes), np.concatenate(counts)
    order = np.argsort(h)
    h, c = h[order], c[order]
    first = np.flatnonzero(np.concatenate(([True], h[1:] != h[:-1])))
    return h[first], np.add.reduceat(c, first, dtype=c.dtype)


def shard_phrases(texts: DataFrame, lengths: tuple[int, ...], pairs: bytes | None, shards: int, least: int, most_held: int = 1_500_000) -> DataFrame:
    """Hashes of the phrases of some ``lengths`` that occur ``least`` times in one of the ``shards``.

    Phrases of three words and more are only counted where each of their pairs is in the bit map ``pairs``.
    """
    def count(batches):
        known = pairs and HashFilter(pairs)
        hashes, counts, held = [], [], 0

        def rows():
            h, c = added_up(hashes, counts)
            for i in range(0, len(h), 200_000):
                yield pa.RecordBatch.from_arrays([pa.array(h[i:i + 200_000].view(np.int64)), pa.array(c[i:i + 200_000])], ["hash", "n"])

        for _, p in phrases_of(batches):
            often = known.which(p.hashes[1]) if known else None
            for n in lengths:
                use = p.within_pieces(n)
                for i in range(n - 1 if known else 0):
                    use = use & often[i:i + len(use)]
                h, c = np.unique(p.hashes[n - 1][use], return_counts=True)
                hashes.append(h)
                counts.append(c.astype(np.int32))
                held += len(h)
            if held >= most_held:
                hashes, counts = map(lambda x: [x], added_up(hashes, counts))
                held = len(hashes[0])
                if held >= most_held // 2:
                    yield from rows()
                    hashes, counts, held = [], [], 0
        if held:
            yield from rows()

    counted = texts.mapInArrow(count, "hash long, n int").withColumn("shard", (F.spark_partition_id() % shards).cast("byte"))
    return counted.groupBy("hash", "shard").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("hash").distinct()


def candidate_counts(texts: DataFrame, short: bytes, long: bytes, most_held: int = 250_000) -> DataFrame:
    """Exact counts ``(lang, phrase, words, a)`` of the phrases in two bit maps: up to two words, and more.

    An empty phrase of 0 words carries the number of all words of the language.
    """
    def count(batches):
        filters, counts = [HashFilter(short)] * 2 + [HashFilter(long)] * (LONGEST - 2), Counter()

        def rows():
            keys = list(counts)
            yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in keys], pa.string()), pa.array([k[2] for k in keys], pa.binary()).cast(pa.string()),
                                              pa.array([k[1] for k in keys], pa.int32()), pa.array(counts.values(), pa.int64())], ["lang", "phrase", "words", "n"])

        for lang, p in phrases_of(batches):
            counts[lang, 0, b""] += len(p.starts)
            for n, known in enumerate(filters, 1):
                at = np.flatnonzero(p.within_pieces(n) & known.which(p.hashes[n - 1]))
                _, first, c = np.unique(p.hashes[n - 1][at], return_index=True, return_counts=True)
                for i, k in zip(at[first].tolist(), c.tolist()):
                    counts[lang, n, p.text(i, n)] += k
            if len(counts) >= most_held:
                yield from rows()
                counts.clear()
        if counts:
            yield from rows()

    return texts.mapInArrow(count, "lang string, phrase string, words int, n long").groupBy("lang", "phrase", "words").agg(F.sum("n").alias("a"))


def frequent_phrases(docs: DataFrame, support: int, shards: int = 6) -> DataFrame:
    """Phrases of one to four words with at least ``support`` occurrences in their language: ``(lang, phrase, words, a)``.

    ``docs`` has ``lang`` and ``text``. A NULL language counts as ``und``; a NULL text has no words. ``a`` counts every occurrence,
    overlapping ones too, that crosses none of ``.,;:!?`` and no line end. Words are lower-cased in A-Z and joined by one
    space. One more row per language, with 0 words, holds the number of all its words.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"))
    least = -(-support // shards)
    short = filter_bits(keep(shard_phrases(texts, (1, 2), None, shards, least), "short-phrases"))
    long = filter_bits(keep(shard_phrases(texts, tuple(range(3, LONGEST + 1)), short, shards, least), "long-phrases"))
    return candidate_counts(texts, short, long).where((F.col("a") >= support) | (F.col("words") == 0))


def collocations(phrases: DataFrame, most: int = 2000, scale: int = 2_000_000, absorbed: int = 80) -> DataFrame:
    """The ``most`` best phrases of two words and more of every language, from the table of :func:`frequent_phrases`.

    A phrase of ``a`` occurrences that is cut into two parts with ``l`` and ``r`` has the score ``scale * a / (l + r)``, rounded
    down. Its worst cut counts, the earliest of equal ones. A phrase is left out if a longer one that holds it has at least
    ``absorbed`` percent of its occurrences. Equal scores are ranked by ``a``, then by the bytes of the phrase.
    """
    several = phrases.where("words > 1")
    part = phrases.select("lang", F.col("phrase").alias("part"), F.col("a").alias("f"))
    first = F.call_function("substring_index", F.col("phrase"), F.lit(" "), F.col("k"))
    cuts = several.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "words", "a", "k", first.alias("first"), F.substr("phrase", F.length(first) + 2).alias("rest"))
    cuts = (cuts.join(part.withColumnsRenamed({"part": "first", "f": "l"}), ["lang", "first"])
            .join(part.withColumnsRenamed({"part": "rest", "f": "r"}), ["lang", "rest"]))
    score = F.expr(f"cast({scale} * cast(a as decimal(20, 0)) as decimal(38, 0)) div cast(l + r as decimal(20, 0))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    word = F.split("phrase", " ")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("words") - n + 1), lambda i: F.array_join(F.slice(word, i, n), " "))))
    holders = several.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = scored.join(holders, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < absorbed * F.col("a"), F.lit(True)))
    ranked = top_k_per_group(free.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"), ["lang"], [("score", "desc"), ("a", "desc"), "phrase"], most, ["phrase"])
    words = phrases.where("words = 0").select("lang", F.col("a").alias("n"))
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The collocations of all documents by language, among phrases that occur 30 times or more."""
    return collocations(keep(frequent_phrases(read_table(spark, base, "documents"), support=30), "phrases"))
