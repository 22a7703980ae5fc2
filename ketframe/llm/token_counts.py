"""Token counts by byte-pair merging on ragged arrays, without building the tokens.

Each distinct word is merged once. All words of a batch lie in one flat array of symbols; every round finds each word's
lowest-ranked pair and merges it in all words at the same time. What is left after the last round are the tokens.
"""

from __future__ import annotations

import json
import unicodedata
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ketframe.llm.common import read_table, tokenizer_file
from ketframe.llm.token_files import batches_of_texts

NO_PAIR = np.iinfo(np.int32).max


def byte_characters() -> list[str]:
    """The printable character by which byte-level vocabularies write each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b if b in shown else next(rest)) for b in range(256)]


class PairRanks:
    """Rank and result of every merge, looked up for whole arrays of symbol pairs in an open hash table."""

    def __init__(self, left: np.ndarray, right: np.ndarray, result: np.ndarray, bits: int = 19):
        self.bits = np.uint64(64 - bits)
        self.key = np.full(1 << bits, np.uint64(0xFFFFFFFFFFFFFFFF))
        self.rank = np.full(1 << bits, NO_PAIR, np.int32)
        self.result = result
        keys = self._keys(left, right)
        waiting, at, self.probes = np.arange(len(keys)), self._slot(keys), 0
        while len(waiting):
            self.probes += 1
            free = self.key[at] == self.key.dtype.type(0xFFFFFFFFFFFFFFFF)
            _, first = np.unique(at, return_index=True)
            take = np.zeros(len(at), bool)
            take[first] = True
            take &= free
            self.key[at[take]], self.rank[at[take]] = keys[waiting[take]], waiting[take]
            waiting, at = waiting[~take], (at[~take] + 1) & (len(self.key) - 1)

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.bits).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or ``NO_PAIR``."""
        keys = self._keys(left, right)
        at = self._slot(keys)
        rank = np.where(self.key[at] == keys, self.rank[at], NO_PAIR)
        open_ = np.flatnonzero((rank == NO_PAIR) & (self.rank[at] != NO_PAIR))
        while len(open_):  # the slot holds another pair: look at the next one
            at[open_] = (at[open_] + 1) & (len(self.key) - 1)
            here = at[open_]
            hit = self.key[here] == keys[open_]
            rank[open_[hit]] = self.rank[here[hit]]
            open_ = open_[~hit & (self.rank[here] != NO_PAIR)]
        return rank


def merged_lengths(symbols: np.ndarray, sizes: np.ndarray, pairs: PairRanks) -> np.ndarray:
    """How many symbols are left of each sequence once no pair can be merged.

    ``symbols`` holds the sequences one after another, ``sizes`` (all above zero) their lengths.
    """
    left, owner = np.ones(len(sizes), np.int64), np.arange(len(sizes))
    while len(symbols):
        of = np.repeat(np.arange(len(sizes)), sizes)
        rank = np.full(len(symbols), NO_PAIR, np.int32)
        inner = np.flatnonzero(of[1:] == of[:-1])
        rank[inner] = pairs.find(symbols[inner], symbols[inner + 1])
        best = np.minimum.reduceat(rank, np.cumsum(sizes) - sizes)
        done = best == NO_PAIR
        left[owner[done]] = sizes[done]
        at = np.flatnonzero((rank == best[of]) & ~done[of])
        # in a run such as "aaa" the pairs overlap: take every second one, from the left
        begins = np.concatenate([[True], at[1:] != at[:-1] + 1])[:len(at)]
        run_start = np.maximum.accumulate(np.where(begins, np.arange(len(at)), 0)) if len(at) else at
        at = at[(np.arange(len(at)) - run_start) % 2 == 0]
        symbols[at] = pairs.result[rank[at]]
        stays = ~done[of]
        stays[at + 1] = False
        sizes = (sizes - np.bincount(of[at], minlength=len(sizes)))[~done]
        symbols, owner = symbols[stays], owner[~done]
    return left


class WordCounter:
    """Number of tokens of words, as the tokenizer library gives them, for byte-level vocabularies with word ends.

    ``definition`` is the tokenizer's JSON file. Supported are the steps that such files use: composed and lower-cased text,
    one split pattern, byte characters, and special strings found before all else. Others raise an error.
    """

    def __init__(self, definition: bytes, most: int = 600_000):
        d = json.loads(definition)
        steps = d["normalizer"]["normalizers"] if d["normalizer"]["type"] == "Sequence" else [d["normalizer"]]
        split, *rest = d["pre_tokenizer"]["pretokenizers"]
        blank = {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}
        if not all(s["type"] in ("NFC", "Lowercase") or s == blank for s in steps) or [r["type"] for r in rest] != ["ByteLevel"] \
                or not split["invert"] or d["model"]["type"] != "BPE":
            raise ValueError("this kind of tokenizer is not supported")
        self.lower = any(s["type"] == "Lowercase" for s in steps)
        self.pattern = regex.compile(split["pattern"]["Regex"])
        special = [t["content"] for t in d["added_tokens"]]
        if any(s.split() != [s] for s in special):
            raise ValueError("special strings with white space are not supported")
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        vocabulary, end = d["model"]["vocab"], d["model"]["end_of_word_suffix"] or ""
        marks = byte_characters()
        self.inner = np.array([vocabulary[m] for m in marks], np.int32)
        self.last = np.array([vocabulary[m + end] for m in marks], np.int32)
        merges = [m if isinstance(m, list) else m.split(" ") for m in d["model"]["merges"]]
        self.pairs = PairRanks(*(np.array([vocabulary[f(m)] for m in merges], np.int32) for f in (lambda m: m[0], lambda m: m[1], "".join)))
        self.most, self.known = most, {}

    def pieces(self, word: str) -> tuple[list[bytes], int]:
        """A word's parts to be merged, and the number of special strings in it."""
        if self.special and "<" in word and (found := self.special.findall(word)):
            parts = [self.pieces_of_plain(p) for p in self.special.split(word)]
            return list(chain.from_iterable(parts)), len(found)
        return self.pieces_of_plain(word), 0

    def pieces_of_plain(self, word: str) -> list[bytes]:
        if not word.isascii():
            word = unicodedata.normalize("NFC", word)
            if self.lower:
                word = "".join(map(str.lower, word))  # letter by letter: the form of a sigma doesn't depend on its place
        elif self.lower:
            word = word.lower()
        return [p.encode() for p in self.pattern.findall(word)]

    def learn(self, texts: list[bytes]) -> None:
        if len(self.known) > self.most:
            self.known.clear()
        new = list({w for t in texts for w in t.split()} - self.known.keys())
        for i in range(0, len(new), 50_000):
            part = new[i:i + 50_000]
            split = [self.pieces(w.decode()) for w in part]
            index: dict[bytes, int] = {}
            flat = np.array([index.setdefault(p, len(index)) for ps, _ in split for p in ps], np.int64)
            sizes = np.fromiter(map(len, index), np.int64, len(index))
            raw = np.frombuffer(b"".join(index), np.uint8)
            symbols = self.inner[raw]
            symbols[np.cumsum(sizes) - 1] = self.last[raw[np.cumsum(sizes) - 1]]
            lengths = merged_lengths(symbols, sizes, self.pairs)
            owner = np.repeat(np.arange(len(part)), [len(ps) for ps, _ in split])
            counts = np.bincount(owner, lengths[flat], len(part)).astype(np.int64) + [s for _, s in split]
            self.known.update(zip(part, counts.tolist()))

    def count(self, text: bytes) -> int:
        return sum(map(self.known.__getitem__, text.split()))


_counters: dict[int, WordCounter] = {}


def word_counter(definition: bytes) -> WordCounter:
    """The counter of this Python worker; later tasks of the same worker find its words known."""
    key = xxhash.xxh64_intdigest(definition)
    if key not in _counters:
        _counters.clear()
        _counters[key] = WordCounter(definition)
    return _counters[key]


def count_tokens(docs: DataFrame, definition: bytes, limit: int = 2048, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` of every row; NULL and empty texts count zero bytes and tokens.

    Repeated rows come back as often as they came; other columns are left out.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))

    def run(batches):
        counter = word_counter(definition)
        for batch in batches:
            sizes, counts = [], []
            for _, texts in batches_of_texts(batch.column(1)):
                counter.learn(texts)
                sizes += map(len, texts)
                counts += map(counter.count, texts)
            counts = np.array(counts, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(counts), pa.array(counts > limit)],
                                             ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return rows.mapInArrow(run, f"doc_id {dict(rows.dtypes)['doc_id']}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 2048."""
    return count_tokens(read_table(spark, base, "documents"), tokenizer_file("word_bpe_49k.json"))
