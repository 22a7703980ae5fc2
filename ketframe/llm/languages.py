"""Language identification in two steps: the family first, then one-versus-one support vector machines inside it.

Texts are described by the shares of their letter triples, hashed into buckets. Close languages differ in few triples,
so each pair of them gets a machine of its own; unrelated ones are told apart by the family machines alone.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ketframe.llm.common import held_out, keep, read_table

BUCKETS = 1 << 12
LETTER = regex.compile(r"\p{L}")

#: Languages by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl af sv da no nb nn is fy lb yi",
    "romance": "es fr it pt ro ca gl oc la",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "indic": "hi ur bn mr gu pa ne si or as",
    "turkic": "tr az kk ky uz tk tt ug",
    "uralic": "fi et hu",
    "semitic": "ar he mt am",
    "malayic": "id ms jv su tl",
}
FAMILY = {language: family for family, names in FAMILIES.items() for language in names.split()}


def triple_shares(text: bytes) -> np.ndarray:
    """How often each bucket of three bytes occurs, scaled to length one. Everything but letters counts as one blank."""
    raw = np.frombuffer(b" " + b" ".join(text.lower().translate(LETTERS).split()) + b" ", np.uint8)
    counts = np.zeros(BUCKETS)
    for i in range(0, max(0, len(raw) - 2), 1 << 20):
        a = raw[i:i + (1 << 20) + 2].astype(np.uint32)
        h = (a[:-2] << 16 | a[1:-1] << 8 | a[2:]) * np.uint32(0x9E3779B1)
        counts += np.bincount(h >> np.uint32(20), minlength=BUCKETS)
    counts = np.sqrt(counts)
    return counts / max(np.linalg.norm(counts), 1e-12)


LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


class LanguageModel:
    """``machines`` holds ``(weights, bias)`` by pair: of families under their names, of languages under theirs."""

    def __init__(self, families: dict[str, list[str]], machines: dict[tuple[str, str], tuple[np.ndarray, float]]):
        self.families, self.machines = families, machines

    def _vote(self, names: list[str], x: np.ndarray) -> tuple[str, float]:
        """The name that wins most comparisons, then by margin, and how sure its weakest comparison is."""
        wins, sure = dict.fromkeys(names, 0.0), dict.fromkeys(names, 1.0)
        for a, b in combinations(names, 2):
            weights, bias = self.machines[a, b]
            p = 1 / (1 + np.exp(-np.clip(2 * (weights @ x + bias), -50, 50)))  # of b
            wins[a] += (p < 0.5) + (1 - p) / len(names)
            wins[b] += (p >= 0.5) + p / len(names)
            sure[a], sure[b] = min(sure[a], 1 - p), min(sure[b], p)
        best = max(names, key=lambda n: wins[n])
        return best, float(sure[best])

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and certainty from 0 to 1; ``und`` and 0 if there is no letter or nothing was learned."""
        if not text or not self.families or not LETTER.search(text):
            return "und", 0.0
        x = triple_shares(text.encode())
        family, p = self._vote(sorted(self.families), x)
        language, q = self._vote(self.families[family], x)
        return language, p * q


def train_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 1500, seed: int = 42) -> LanguageModel:
    """Learn from about ``per_language`` texts of each language, drawn by a hash of the text. NULL texts and languages are left out."""
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}  # one row per language
    names = sorted(counts)
    families: dict[str, list[str]] = {}
    for name in names:
        families.setdefault(FAMILY.get(name.lower()[:2], name), []).append(name)
    if len(names) < 2:
        return LanguageModel(families, {})
    share = F.create_map(*(F.lit(x) for n in names for x in (n, min(1.0, per_language / counts[n]))))[F.col("lang")]
    drawn = rows.where(F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 30)) < share * (1 << 30))

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def shares(texts: pa.Array) -> pa.Array:
        return pa.array([triple_shares(t.as_py().encode()) for t in texts], pa.list_(pa.float64()))

    sample = keep(drawn.select("lang", shares("text").alias("x")), "language-sample").select("lang", array_to_vector("x").alias("features"))
    sample = sample.repartition(4).persist()
    family_of = F.create_map(*(F.lit(x) for f, ns in families.items() for n in ns for x in (n, f)))[F.col("lang")]
    machines = {}

    def fit(group: Column, a: str, b: str) -> None:
        pair = sample.where(group.isin(a, b)).select("features", (group == b).cast("double").alias("label"))
        m = LinearSVC(regParam=0.0005, maxIter=25, standardization=False).fit(pair)
        machines[a, b] = m.coefficients.toArray(), float(m.intercept)

    for a, b in combinations(sorted(families), 2):
        fit(family_of, a, b)
    for members in families.values():
        for a, b in combinations(members, 2):
            fit(F.col("lang"), a, b)
    sample.unpersist()
    return LanguageModel(families, machines)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; only the text is looked at."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    @F.arrow_udf(kind)
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                                          ["lang_pred", "score"])

    return docs.withColumn("_found", predict(F.col(text))).select(*docs.columns, "_found.lang_pred", "_found.score")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; the others show how well it works."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang", held_out("doc_id", 3).alias("held_out"))
    model = train_languages(docs.where("not held_out"))
    return identify(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")
