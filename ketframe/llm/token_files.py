"""Token-id files: documents as separately compressed id arrays under one trained dictionary.

A token table is a folder of three Parquet datasets, written and read by Spark, so they may lie in any store it reaches:

``dictionary``  one row: ``hash`` (xxhash64 of the dictionary) and its ``bytes``.
``shards``      one row per shard: its number, and the ids and documents before it (``first_id``, ``first_doc``).
``documents``   rows of up to ``block_docs`` documents: ``shard``, ``block``, the dictionary's ``hash``, the documents' ids, their
                token counts, the byte ``offsets`` of their frames, and ``frames``, the joined zstandard frames.

Each frame holds one document's ids as little-endian unsigned 32-bit integers. A short document costs one dictionary
lookup and one small frame to read, not a whole block.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from ketframe.llm.common import read_table, shared_folder, tokenizer_file


LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())


class WordEncoder:
    """Encodes texts with a tokenizer that never joins words across ASCII white space, each distinct word once.

    The ids of a text are then those of its words in a row. About ``most`` words are remembered: each time half as many are
    known, those not seen since the time before are forgotten.

    Most new words are letters with or without marks behind them. Where the tokenizer treats the two apart and ignores case
    (``plain``), the letters go to its model in bulk, past the patterns that would only find the same words again.
    """

    def __init__(self, definition: bytes, most: int = 600_000):
        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.most, self.known, self.older = most, {b"": b""}, {}
        ids = lambda text, by=self.tokenizer: by.encode(text, add_special_tokens=False).ids
        #: which ids end a word, where the vocabulary marks them
        suffix, vocabulary = json.loads(definition)["model"].get("end_of_word_suffix"), self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for t, i in vocabulary.items() if suffix and t.endswith(suffix)]] = True
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.ascii, self.letters = Tokenizer(self.tokenizer.model), Tokenizer(self.tokenizer.model)
        self.ascii.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.letters.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self.letters.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.plain = (self.ends.any() and ids("A") == ids("a") and all(ids("a" + m) == ids("a") + ids(m) for m in MARKS.decode())
                      and ids("plain words") == ids("plain words", self.ascii) and ids("\u00c9t\u00e9 \u6f22") == ids("\u00c9t\u00e9 \u6f22", self.letters))

    def split(self, text: bytes) -> list[bytes]:
        """Words that the tokenizer treats one by one."""
        return (text.translate(LOWER) if self.plain and not any(s in text for s in self.special) else text).split()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Each text's ids, as little-endian unsigned 32-bit integers."""
        if len(self.known) > self.most // 2:
            self.older, self.known = self.known, {b"": b""}
        split = list(map(self.split, texts))
        known, older = self.known, self.older
        new = [w for w in set().union(*split) if w not in known]
        known.update((w, older[w]) for w in new if w in older)
        self._learn([w for w in new if w not in older])
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def _learn(self, new: list[bytes]) -> None:
        if self.plain:
            self._learn_letters([w for w in new if w.isalpha() and w.islower()], self.ascii, self.known)
            new = [w for w in new if w not in self.known]
            stems = [w.rstrip(MARKS) for w in new]
            unknown = {s for s in stems if s not in self.known}
            found = {s: self.known[s] for s in stems if s in self.known}
            self._learn_letters([s for s in unknown if s.isalpha() and s.islower()], self.ascii, found)
            self._learn_letters([s for s in unknown if not s.isascii() and s.decode().lower().isalpha()], self.letters, found)
            marked = [(w, s, w[len(s):]) for w, s in zip(new, stems) if s in found]
            self._learn_whole([m for m in {m for _, _, m in marked} if m not in self.known])
            self.known.update((w, found[s] + self.known[m]) for w, s, m in marked)
        self._learn_whole([w for w in new if w not in self.known])

    def _learn_letters(self, new: list[bytes], tokenizer: Tokenizer, found: dict[bytes, bytes]) -> None:
        for i in range(0, len(new), 1000):
            part = new[i:i + 1000]
            ids = np.array(tokenizer.encode_batch_fast([b" ".join(part).decode()], add_special_tokens=False)[0].ids, "<u4")
            ends = np.flatnonzero(self.ends[ids]) + 1
            if len(ends) == len(part):  # else the model has no token for some letter
                data, ends = ids.tobytes(), (4 * ends).tolist()
                found.update((w, data[a:b]) for w, a, b in zip(part, [0, *ends], ends))

    def _learn_whole(self, new: list[bytes]) -> None:
        for i in range(0, len(new), 2000):
            part = new[i:i + 2000]
            e = self.tokenizer.encode([w.decode() for w in part], is_pretokenized=True, add_special_tokens=False)
            ids = np.array(e.ids, "<u4")
            ends = np.searchsorted(np.array([-1 if x is None else x for x in e.word_ids], np.int64), np.arange(len(part) + 1))
            self.known.update((w, ids[a:b].tobytes()) for w, a, b in zip(part, ends[:-1].tolist(), ends[1:].tolist()))


_encoders: dict[int, WordEncoder] = {}


def word_encoder(definition: bytes) -> WordEncoder:
    """The encoder of this Python worker; later tasks of the same worker find its words known."""
    key = xxhash.xxh64_intdigest(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def batches_of_texts(column: pa.Array, most: int = 4 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """A binary column in runs of about ``most`` bytes, each with its first row; NULL counts as empty."""
    first, texts, held = 0, [], 0
    for i, value in enumerate(column):
        texts.append(value.as_py() or b"")
        held += len(texts[-1])
        if held >= most:
            yield first, texts
            first, texts, held = i + 1, [], 0
    if texts:
        yield first, texts


def train_dictionary(docs: DataFrame, text: str, definition: bytes, end_id: int, samples: int, size: int) -> bytes:
    """A zstandard dictionary from the id arrays of ``samples`` documents at most; empty if there is too little to learn from.

    It only affects how small the frames get, so it may come from a part of the documents. A task trains it, as the
    tokenizer takes more memory than the driver should give.
    """
    sample = docs.select(F.substring(F.col(text), 1, 4000).cast("binary").alias("text")).where("length(text) > 0").limit(samples).collect()

    def run(batches):
        texts = [t.as_py() for b in batches for t in b.column(0)]
        arrays = [ids + np.array([end_id], "<u4").tobytes() for ids in word_encoder(definition).encode(texts)]
        enough = sum(map(len, arrays)) >= 20 * size and len(arrays) >= 20
        yield pa.RecordBatch.from_arrays([pa.array([zstandard.train_dictionary(size, arrays).as_bytes() if enough else b""], pa.binary())], ["bytes"])

    one_task = docs.sparkSession.createDataFrame(sample, "text binary").coalesce(1)
    return bytes(one_task.mapInArrow(run, "bytes binary").first()[0]) if sample else b""


def write_tokens(docs: DataFrame, path: str, definition: bytes, end_id: int, doc_id: str = "doc_id", text: str = "text",
                 ordered: bool = True, block_docs: int = 512, dictionary_samples: int = 2000, dictionary_size: int = 64 << 10,
                 level: int = 3) -> None:
    """Write every document's ids, each closed by ``end_id``, as a token table at ``path``.

    ``ordered`` writes documents in ascending id order; otherwise they keep the order in which Spark reads ``docs``, as
    after a shuffled mixture. A NULL text counts as empty and gives the end id alone. NULL ids come first. Repeated rows
    are written as often as they come. Other columns are left out.
    """
    spark = docs.sparkSession
    trained = train_dictionary(docs, text, definition, end_id, dictionary_samples, dictionary_size)
    name = xxhash.xxh64_intdigest(trained) - (1 << 63)
    spark.createDataFrame([(name, bytearray(trained))], "hash long, bytes binary").write.parquet(f"{path}/dictionary")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    kind = dict(rows.dtypes)["doc_id"]
    if ordered:
        rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows = rows.select("doc_id", "text", F.spark_partition_id().alias("shard"))
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        encoder, block = word_encoder(definition), 0
        shared = zstandard.ZstdCompressionDict(trained) if trained else None
        pack = zstandard.ZstdCompressor(level=level, dict_data=shared)
        for batch in batches:
            for first, texts in batches_of_texts(batch.column(1)):
                for i in range(0, len(texts), block_docs):
                    part = [ids + end for ids in encoder.encode(texts[i:i + block_docs])]
                    frames = [pack.compress(x) for x in part]
                    at = first + i
                    yield pa.RecordBatch.from_arrays([
                        pa.array([batch.column(2)[at].as_py()], pa.int32()), pa.array([block], pa.int32()), pa.array([name], pa.int64()),
                        pa.array([batch.column(0)[at:at + len(part)].to_pylist()], pa.list_(batch.column(0).type)),
                        pa.array([[len(x) // 4 for x in part]], pa.list_(pa.int64())),
                        pa.array([np.cumsum([0, *map(len, frames)])], pa.list_(pa.int64())),
                        pa.array([b"".join(frames)], pa.binary()),
                    ], ["shard", "block", "hash", "doc_ids", "counts", "offsets", "frames"])
                    block += 1

    made = rows.mapInArrow(run, f"shard int, block int, hash long, doc_ids array<{kind}>, counts array<long>, offsets array<long>, frames binary")
    made.write.option("compression", "none").parquet(f"{path}/documents")
    ids = F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)
    sizes = spark.read.parquet(f"{path}/documents").groupBy("shard").agg(F.sum(ids).alias("ids"), F.sum(F.size("counts")).alias("docs"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    sizes.select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("first_id"),
                 F.coalesce(F.sum("docs").over(before), F.lit(0)).alias("first_doc")).write.parquet(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token table: ``(position, doc_id, start, n_tokens, ids)``.

    ``position`` counts documents and ``start`` ids before this one, in file order; ``ids`` are the bytes of the
    document's ids. Raises if a block names another dictionary than the table's.
    """
    dictionary = spark.read.parquet(f"{path}/dictionary").first()
    blocks = spark.read.parquet(f"{path}/documents")
    kind = dict(blocks.dtypes)["doc_ids"].removeprefix("array<").removesuffix(">")
    ids = F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)
    order = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    index = blocks.select("shard", "block", ids.alias("ids"), F.size("counts").alias("docs")).join(
        spark.read.parquet(f"{path}/shards"), "shard")
    starts = index.select("shard", "block", (F.col("first_id") + F.coalesce(F.sum("ids").over(order), F.lit(0))).alias("start"),
                          (F.col("first_doc") + F.coalesce(F.sum("docs").over(order), F.lit(0))).alias("position"))
    rows = blocks.join(starts, ["shard", "block"]).select("start", "position", "hash", "doc_ids", "counts", "offsets", "frames")
    name, trained = dictionary["hash"], bytes(dictionary["bytes"])

    def run(batches):
        unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
        for batch in batches:
            for b in batch.to_pylist():
                if b["hash"] != name:
                    raise ValueError(f"a block was written with dictionary {b['hash']}, not {name}")
                n, counts, at = len(b["counts"]), np.array(b["counts"], np.int64), b["offsets"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(b["position"] + np.arange(n)), pa.array(b["doc_ids"], batch.schema.field("doc_ids").type.value_type),
                    pa.array(b["start"] + np.cumsum(counts) - counts), pa.array(counts),
                    pa.array([unpack.decompress(b["frames"][i:j]) for i, j in zip(at, at[1:])], pa.binary()),
                ], ["position", "doc_id", "start", "n_tokens", "ids"])

    return rows.mapInArrow(run, f"position long, doc_id {kind}, start long, n_tokens long, ids binary")


def token_index(docs: DataFrame, definition: bytes, end_id: int, ordered: bool = True) -> DataFrame:
    """Write ``docs`` as a token table in the shared folder, read it back, and return each document's place and checksum."""
    path = shared_folder(docs.sparkSession, "tokens")
    write_tokens(docs, path, definition, end_id, ordered=ordered)
    return read_tokens(docs.sparkSession, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "position")


def tokenized_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents in ascending id order as token files, read back: start, length and checksum of each."""
    return token_index(read_table(spark, base, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1)


def tokenize_mixture(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token files of a shuffled mixture, in the order in which it is read."""
    return token_index(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, ordered=False)
