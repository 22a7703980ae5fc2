"""Near-duplicate documents by SimHash fingerprints, compared as vertical bit planes.

Fingerprints within ``max_distance`` bits agree in at least two of ``max_distance + 2`` blocks, so only fingerprints that
share two blocks meet. A meeting group is cut into slices, and slice pairs are compared in tasks of bounded size. There the
fingerprints lie as 64 bit planes: one machine word holds a bit of 64 fingerprints, and carry-save counters add up 64
distances at once.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ketframe.llm.common import keep, read_table
from ketframe.llm.components import connected_components, local_components

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles; a text without words has fingerprint zero."""
    words = (text or b"").translate(LOWER).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), parts), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        ones += _bits(hashes[i:i + (1 << 16)]).sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def _bits(values: np.ndarray) -> np.ndarray:
    """One row of 64 bits per value, lowest bit first."""
    return np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row, the fingerprint as a signed long."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))

    def run(batches):
        for b in batches:
            values = np.array([fingerprint(t.as_py(), shingle) for t in b.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(values)], ["doc_id", "fingerprint"])

    kind = dict(rows.dtypes)["doc_id"]
    return rows.mapInArrow(run, f"doc_id {kind}, fingerprint long")


def close_pairs(values: np.ndarray, sizes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions, within groups of the given sizes (largest first), whose values differ in ``radius`` bits or fewer.

    Items i and i+s are compared for all i at once, for every distance s inside a group. Groups that lie side by side share
    the words of a plane; a pair across groups that is close is a true link too.
    """
    n, ends = len(values), np.cumsum(sizes)
    bits = np.zeros((64, n + 128 + -n % 64), np.uint8)
    bits[:, :n] = _bits(values).T
    planes = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)
    found_a, found_b, held = [], [], 0
    for r in range(min(64, int(sizes[0]))):
        moved = np.packbits(np.roll(bits, -r, axis=1), axis=1, bitorder="little").view(np.uint64)
        for first, last in ((0 if r else 1, 1), (1, -(-(int(sizes[0]) - r) // 64))):
            if last <= first:
                continue
            reach = int(ends[np.count_nonzero(sizes > 64 * first + r) - 1]) if (sizes > 64 * first + r).any() else 0
            width = -(-reach // 64)
            for q in range(first, last, max(1, (1 << 16) // max(width, 1))):
                steps = np.arange(q, min(last, q + max(1, (1 << 16) // max(width, 1))))
                which, words = _within(planes[:, :width], moved, steps, radius)
                for step, near in zip(which, words):
                    i = np.flatnonzero(np.unpackbits(near.view(np.uint8), bitorder="little"))
                    i = i[i + 64 * step + r < n]
                    found_a.append(i)
                    found_b.append(i + 64 * step + r)
                    held += len(i)
                if held > 8 * n + 100_000:  # a dense group: keep a star for each component
                    root = local_components(n, np.concatenate(found_a), np.concatenate(found_b))
                    i = np.flatnonzero(root != np.arange(n))
                    found_a, found_b, held = [i], [root[i]], len(i)
    none = np.empty(0, np.int64)
    return np.concatenate([none, *found_a]), np.concatenate([none, *found_b])


def _within(planes: np.ndarray, moved: np.ndarray, steps: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """The steps with a close pair, and for each a word row whose set bits are the close items."""
    width = planes.shape[1]
    k = max(1, radius.bit_length())
    # counters start so high that they run over exactly when a distance exceeds the radius
    start = (1 << k) - 1 - radius
    count = [np.full((len(steps), width), FULL if start >> j & 1 else 0, np.uint64) for j in range(k)]
    over = np.zeros((len(steps), width), np.uint64)
    columns = np.arange(width)
    for bit in range(64):
        shifted = np.zeros((len(steps), width), np.uint64)
        at = steps[:, None] + columns
        inside = at < moved.shape[1]
        shifted[inside] = moved[bit][at[inside]]
        carry = planes[bit] ^ shifted
        for c in count:
            c ^= carry
            carry = carry & ~c
        over |= carry
        if bit % 8 == 7:  # steps in which every distance exceeds the radius are done
            open_ = (over != FULL).any(axis=1)
            if not open_.all():
                steps, over, count = steps[open_], over[open_], [c[open_] for c in count]
                if not len(steps):
                    break
    return steps, ~over


def fingerprint_links(values: DataFrame, max_distance: int = 2, slice_size: int = 4096) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``max_distance`` bits.

    ``values`` has distinct rows of one long column ``fingerprint``. Within one comparison task only a spanning star per
    component is returned, so a dense group gives as many links as members, not as pairs.
    """
    edges = [round(i * 64 / (max_distance + 2)) for i in range(max_distance + 3)]
    blocks = [((1 << hi) - (1 << lo)) for lo, hi in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = values.select("fingerprint", F.explode(F.array(*(
        F.struct(F.lit(i).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("part")) for i, m in enumerate(masks)
    ))).alias("key")).select("fingerprint", "key.pair", "key.part")
    shared = keyed.groupBy("pair", "part").agg(F.count("*").alias("n")).where("n > 1")
    slices = F.ceil(F.col("n") / slice_size)
    cells = (keyed.join(shared, ["pair", "part"])
             .withColumn("mine", F.pmod(F.xxhash64("fingerprint"), slices))
             .withColumn("other", F.explode(F.sequence(F.lit(0), slices - 1)))
             .groupBy("pair", "part", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"))
             .agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1).select("members"))

    def run(batches):
        for batch in batches:
            lists = batch.column(0)
            sizes = np.diff(lists.offsets.to_numpy())
            items = lists.flatten().to_numpy().view(np.uint64)
            starts = np.concatenate([[0], np.cumsum(sizes)])
            order = np.argsort(-sizes, kind="stable")
            piece, held = [], 0
            for g in [*order, None]:
                if g is not None:
                    piece.append(g)
                    held += sizes[g]
                if piece and (g is None or held >= 1 << 16):
                    v = np.concatenate([items[starts[x]:starts[x + 1]] for x in piece])
                    a, b = close_pairs(v, sizes[piece], max_distance)
                    root = local_components(len(v), a, b)
                    i = np.flatnonzero(v != v[root])
                    yield pa.RecordBatch.from_arrays([pa.array(v[i].view(np.int64)), pa.array(v[root[i]].view(np.int64))], ["a", "b"])
                    piece, held = [], 0

    return cells.mapInArrow(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                          max_distance: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per row: which documents are copies of each other.

    Fingerprints link at ``max_distance`` or fewer differing bits; ``component_id`` is the smallest id reachable over links,
    the document's own included. The fingerprint comes as 16 hex digits. NULL and empty texts have fingerprint zero and
    link like any other; repeated rows come back as often as they came; a NULL id never becomes a component's id unless
    the component has no other. Other columns of ``docs`` play no part.
    """
    rows = keep(fingerprints(docs, doc_id, text, shingle), "fingerprints")
    values = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = connected_components(fingerprint_links(values.select("fingerprint"), max_distance))
    named = values.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    named = keep(named, "fingerprint-roots")
    groups = named.groupBy("root").agg(F.min("least").alias("component_id"))
    labels = named.join(groups, "root").select("fingerprint", "component_id")
    return rows.join(labels, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Copy groups of all documents, from three-word shingles and fingerprints at most two bits apart."""
    return near_duplicate_groups(read_table(spark, base, "documents"))


def one_per_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The document with the smallest id of every copy group, with all its columns; the others go.

    Of rows that share that id, one stays. Rows without an id are kept: nothing says which of them to drop.
    """
    groups = near_duplicate_groups(docs)
    chosen = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    kept = docs.join(chosen, "doc_id", "left_semi")
    return kept.dropDuplicates(["doc_id"]).unionByName(docs.where(F.col("doc_id").isNull()))
