"""Phrase mining against plain counting. All texts are made up for the test."""

import random
import re
from collections import Counter

import pytest

from ketframe.llm.phrases import collocations, frequent_phrases


def plain_counts(docs, support):
    counts = Counter()
    for lang, text in docs:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", text):
            words = re.findall("[^ \t]+", piece)
            counts[lang or "und", ""] += len(words)
            counts.update((lang or "und", " ".join(words[i:i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    return {k: a for k, a in counts.items() if a >= support or not k[1]}


def plain_collocations(counts, most):
    out = {}
    for lang in {k[0] for k in counts}:
        f, rows = {p: a for (g, p), a in counts.items() if g == lang}, []
        for p, a in f.items():
            w = p.split(" ")
            if len(w) < 2 or any(f" {p} " in f" {q} " and q != p and 100 * b >= 80 * a for q, b in f.items()):
                continue
            score, _, l, r = min((2_000_000 * a // (f[" ".join(w[:k])] + f[" ".join(w[k:])]), k, f[" ".join(w[:k])], f[" ".join(w[k:])]) for k in range(1, len(w)))
            rows.append((p, a, l, r, f[""], score))
        for rank, row in enumerate(sorted(rows, key=lambda x: (-x[5], -x[1], x[0].encode()))[:most], 1):
            out[lang, rank] = row
    return out


@pytest.fixture(scope="module")
def docs():
    r = random.Random(8)
    words = ["new", "york", "City", "of", "the", "é", "x\x1cy", "rain", "Ab-c", "\x00", "the", "of"]
    rows = [(r.choice(["en", "fr", None]), "".join(r.choice(words) + r.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ","]) for _ in range(r.randint(0, 60)))) for _ in range(300)]
    rows += [("en", "New York City hall is open")] * 70 + [("en", "york city")] * 9 + [("en", None), (None, ""), ("de", "einmal nur"), ("en", "a " * 40_000)]
    return rows


@pytest.mark.parametrize("shards", [1, 6])
def test_phrases_equal_plain_counts(spark, docs, shards):
    df = spark.createDataFrame([(*d, "-") for d in docs], "lang string, text string, words string").repartition(9)
    got = {(x["lang"], x["phrase"]): x["a"] for x in frequent_phrases(df, 30, shards).collect()}
    assert got == plain_counts(docs, 30)


def test_collocations_equal_plain_search(spark, docs):
    df = spark.createDataFrame(docs, "lang string, text string").repartition(7)
    for most in (25, 2000):
        got = {(x["lang"], x["rank"]): tuple(x)[2:] for x in collocations(frequent_phrases(df, 30), most).collect()}
        assert got == plain_collocations(plain_counts(docs, 30), most) and len(got) > 30


def test_no_documents(spark):
    assert collocations(frequent_phrases(spark.createDataFrame([], "lang string, text string"), 30)).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark):
    big = 6 * 10**15
    df = spark.createDataFrame([("en", "a b", 2, big), ("en", "a", 1, big + 1), ("en", "b", 1, big), ("en", "", 0, 3 * big)], "lang string, phrase string, words int, a long")
    assert collocations(df).first()["score"] == 2_000_000 * big // (2 * big + 1)
