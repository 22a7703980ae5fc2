"""Quality filter from weak labels: simple rules vote, expectation maximisation weighs them, a linear scorer learns the result.

Every rule sees one sign of a bad or a good document and may keep silent. How accurate each one is follows from where they
overlap: only how often each combination of votes occurs is needed, so all documents take part. The posterior of a
document's votes is the label from which a hashed linear model is trained, which then scores every whole text.

Words of abuse, in any language, are those that stand out in the toxic ones of a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ketframe.llm.common import keep, read_table

INSULTS = frozenset(b"clown disgusting dumbass idiot idiots imbecile loser losers moron morons pathetic scum stupid trash worthless".split())
LOWER_WORDS = bytes(ord(chr(b).lower()) if chr(b).isalnum() or b >= 128 else 32 for b in range(128)) + bytes(range(128, 256))
PLAIN = bytes(b for b in range(256) if b >= 128 or chr(b).isalnum() or chr(b) in " \t\r\n.,;:'\"?-()")
MARKS = frozenset(b"!#$%&*+/<=>@\\^_`{|}~")
RULES = ("symbols", "marked_words", "odd_words", "capitals", "same_words", "few_words", "insult", "insults", "abuse", "much_abuse", "plain_prose")
BUCKETS = 1 << 17


def signs(text: bytes, abusive: frozenset[bytes] = frozenset()) -> tuple[tuple[int, ...], list[bytes], set[bytes]]:
    """The rules' votes (1 bad, -1 good, 0 silent), marks of the text's shape, and its distinct words."""
    raw, words = text.split(), text.translate(LOWER_WORDS).split()
    n, known = max(1, len(raw)), set(words)
    symbols = len(text.translate(None, PLAIN)) / max(1, len(text))
    odd = 1 - len(words) / n if len(words) < n else 0.0
    marked = len(raw) and sum(w[-1] in MARKS for w in raw) / n
    capitals = sum(map(bytes.isupper, raw)) / n
    repeated = sum(map(eq, raw, raw[1:])) / n
    variety = len(known) / max(1, len(words))
    insults, abuse = len(known & INSULTS), len(known & abusive)
    shares = (("symbols", symbols), ("marked", marked), ("odd", odd), ("capitals", capitals), ("repeated", repeated))
    shape = [b"%s %d" % (name.encode(), min(9, int(20 * share))) for name, share in shares if share >= 0.05]
    if insults:
        shape.append(b"insult")
    if abuse > 1:  # a single word may stand out by chance
        shape.append(b"abuse")
    bad = (symbols > 0.04, marked > 0.2, odd > 0.2, capitals > 0.5 and n > 5, repeated > 0.2, variety < 0.1 and n > 50, insults > 0, insults > 1,
           abuse > 1, abuse > 2)
    good = not shape and 0.15 < variety and n >= 5
    return (*map(int, bad), -int(good)), shape, known


def abusive_words(docs: DataFrame, labels: DataFrame, sample: int = 4000, least: int = 4, ratio: float = 20.0, most: int = 20_000) -> frozenset[bytes]:
    """Words that are ``ratio`` times as frequent in toxic documents as in others, and in ``least`` toxic ones.

    ``docs`` has ``doc_id, text``, ``labels`` has ``doc_id, toxic``. About ``sample`` labelled documents are read, drawn by a
    hash of the id, and the ``most`` commonest of the words found are returned.
    """
    share = int(min(1.0, sample / max(1, labels.count())) * (1 << 30))
    drawn = labels.where(F.col("toxic").isNotNull() & (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share))
    texts = docs.join(F.broadcast(drawn), "doc_id").select((F.col("toxic") > 0).alias("toxic"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    texts = keep(texts, "labelled-texts")
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}

    def words(batches):
        for b, items in _texts(batches):
            for toxic, text in zip(b.column(0).to_pylist(), items):
                known = list(set(text.translate(LOWER_WORDS).split()))
                yield pa.RecordBatch.from_arrays([pa.array(known, pa.binary()), pa.array([toxic] * len(known), pa.bool_())], ["word", "toxic"])

    counts = texts.mapInArrow(words, "word binary, toxic boolean").groupBy("word").agg(F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good"))
    often = F.col("bad") * (sizes.get(False, 0) + 1) >= ratio * (F.col("good") + 1) * sizes.get(True, 0)
    return frozenset(bytes(r["word"]) for r in counts.where((F.col("bad") >= least) & often).orderBy(F.desc("bad"), "word").limit(most).collect())


def vote_accuracies(votes: np.ndarray, counts: np.ndarray, prior: tuple[float, float] = (18.0, 2.0), bad: float = 0.2,
                    rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Each rule's accuracy and each vote combination's probability of being bad, by expectation maximisation.

    ``votes`` has a row per distinct combination, ``counts`` how many documents have it. ``prior`` are the right and wrong votes,
    in hundredths of all documents' votes, with which each rule starts; they keep a rule that overlaps with no other
    from losing its meaning.
    """
    accuracy = np.full(votes.shape[1], prior[0] / sum(prior))
    share, weight = bad, counts / max(1, counts.sum())
    for _ in range(rounds):
        odds = np.log(share / (1 - share)) + votes @ np.log(accuracy / (1 - accuracy))
        p = 1 / (1 + np.exp(-odds))
        right = ((votes > 0) * p[:, None] + (votes < 0) * (1 - p)[:, None]) * weight[:, None]
        given = (votes != 0) * weight[:, None]
        new = (right.sum(0) + prior[0] / 100) / (given.sum(0) + sum(prior) / 100)
        share = float(np.clip((p * weight).sum(), 0.01, 0.5))
        if np.abs(new - accuracy).max() < 1e-6:
            break
        accuracy = np.clip(new, 0.55, 0.999)
    return accuracy, p


def hashed(shape: list[bytes], words: set[bytes]) -> np.ndarray:
    """Features of a text: buckets of its distinct words and of its shape marks."""
    return np.unique(np.fromiter(map(crc32, [*words, *(b"\x00" + s for s in shape)]), np.int64) % BUCKETS)


def _texts(batches) -> Iterator[tuple[pa.RecordBatch, Iterator[bytes]]]:
    for b in batches:
        yield b, (x.as_py() or b"" for x in b.column(b.num_columns - 1))


class QualityModel:
    """Weights of the linear scorer. ``score`` is the probability that a text is bad."""

    def __init__(self, weights: np.ndarray, bias: float, abusive: frozenset[bytes] = frozenset()):
        self.weights, self.bias, self.abusive = weights, bias, abusive

    def score(self, text: bytes) -> float:
        _, shape, words = signs(text, self.abusive)
        z = self.bias + self.weights[hashed(shape, words)].sum()
        return float(1 / (1 + np.exp(-np.clip(z, -500, 500))))


def train_quality(docs: DataFrame, text: str = "text", sample: int = 10_000, seed: int = 42,
                  abusive: frozenset[bytes] = frozenset()) -> QualityModel:
    """Weigh the rules over all documents, then fit the scorer to about ``sample`` of them, drawn by a hash of the text."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))

    def votes(batches):
        for b, items in _texts(batches):
            yield pa.RecordBatch.from_arrays([pa.array([list(signs(t, abusive)[0]) for t in items], pa.list_(pa.int32()))], ["votes"])

    patterns = texts.mapInArrow(votes, "votes array<int>").groupBy("votes").count().collect()  # at most 2 ** len(RULES) rows
    if not patterns:
        return QualityModel(np.zeros(BUCKETS), -1.0)
    table, counts = np.array([r["votes"] for r in patterns], float), np.array([r["count"] for r in patterns], float)
    _, bad = vote_accuracies(table, counts)
    posterior = {tuple(r["votes"]): float(p) for r, p in zip(patterns, bad)}
    share = min(1.0, sample / counts.sum())

    def features(batches):
        for b, items in _texts(batches):
            rows = [(posterior[v], hashed(shape, words)) for v, shape, words in (signs(t, abusive) for t in items)]
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in rows], pa.float64()), pa.array([f for _, f in rows], pa.list_(pa.int64()))],
                                             ["bad", "features"])

    drawn = texts.where(F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 30)) < int(share * (1 << 30)))
    # kept before the next Python step, so that no task runs two Python workers at once
    rows = keep(drawn.mapInArrow(features, "bad double, features array<long>"), "quality-sample")
    weights, bias = fit_scorer(rows)
    return QualityModel(weights, bias, abusive)


def logistic_weights(features: list[np.ndarray], bad: np.ndarray, penalty: float = 0.002, rate: float = 0.1, rounds: int = 5) -> tuple[np.ndarray, float]:
    """A sparse logistic model of soft labels: one weight per bucket and a bias.

    The rows are gone through ``rounds`` times, each moving the weights of its own buckets. A bucket keeps a weight only if the
    errors of its rows add up to more than ``penalty`` of all rows, so words that say nothing stay at zero.
    """
    pull, seen, weights = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    least = np.full(BUCKETS + 1, penalty * len(bad))
    least[BUCKETS] = 0.0  # the bias
    rows = [np.append(f, BUCKETS) for f in features]
    for _ in range(rounds):
        for at, y in zip(rows, bad.tolist()):
            w, n, z = weights[at], seen[at], pull[at]
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - y
            more = n + error * error
            z += error - (np.sqrt(more) - np.sqrt(n)) / rate * w
            seen[at], pull[at] = more, z
            weights[at] = np.where(np.abs(z) <= least[at], 0.0, (np.sign(z) * least[at] - z) * rate / (1 + np.sqrt(more)))
    return weights[:BUCKETS], float(weights[BUCKETS])


def fit_scorer(rows: DataFrame) -> tuple[np.ndarray, float]:
    """The scorer's weights from the bounded sample ``(bad, features)``. One task fits them and returns those that aren't zero."""
    def fit(batches):
        found = sorted(((r["features"], r["bad"]) for b in batches for r in b.to_pylist()), key=lambda r: (crc32(repr(r[0]).encode()), r))
        weights, bias = logistic_weights([np.array(f, np.int64) for f, _ in found], np.array([p for _, p in found]))
        at = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array([bias]), pa.array([at.tolist()], pa.list_(pa.int64())), pa.array([weights[at].tolist()], pa.list_(pa.float64()))],
                                         ["bias", "buckets", "weights"])

    model, weights = rows.coalesce(1).mapInArrow(fit, "bias double, buckets array<long>, weights array<double>").first(), np.zeros(BUCKETS)
    if model is None:
        return weights, -1.0
    weights[model["buckets"]] = model["weights"]
    return weights, model["bias"]


def badness(docs: DataFrame, model: QualityModel, text: str = "text") -> Column:
    """The probability that each text of ``docs`` is bad. NULL counts as empty; equal texts get the same."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t.as_py() or b"") for t in texts], pa.float64())

    return score(F.col(text).cast("binary"))


def with_quality(docs: DataFrame, model: QualityModel, column: str = "bad", text: str = "text") -> DataFrame:
    """``docs`` with :func:`badness` as ``column``, which takes the place of a column of that name."""
    return docs.withColumn(column, badness(docs, model, text))


def document_quality(spark: SparkSession, base: str, threshold: float = 0.5) -> DataFrame:
    """Every document with its probability of being bad, and whether it is kept."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    model = train_quality(docs, abusive=abusive_words(docs, read_table(spark, base, "labels").select("doc_id", "toxic")))
    return with_quality(docs, model).select("doc_id", "bad", (F.col("bad") < threshold).alias("kept"))


def good_documents(spark: SparkSession, docs: DataFrame, base: str, threshold: float = 0.5) -> DataFrame:
    """The documents that the scorer keeps, trained on the same documents, with all their columns.

    NULL and empty texts are scored like any other, repeated rows stay or go together, and an empty table stays empty.
    """
    model = train_quality(docs, abusive=abusive_words(docs.select("doc_id", "text"), read_table(spark, base, "labels").select("doc_id", "toxic")))
    return docs.where(badness(docs, model) < threshold)
