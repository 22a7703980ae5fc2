"""The stages of the corpus pipeline: each on its own small table. All texts are made up for the test."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ketframe.llm import decontamination, mixing, near_duplicates, quality, token_files
from tests.llm.test_corpus import prose

#: names that the stages might use themselves
CLASHING = ["_source", "copy", "_bad", "_leaks", "_n", "bad", "row", "fingerprint"]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, prose(40, 900)), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark):
    texts = [prose(60, i) for i in range(100)] + [prose(60, 7), "W$$$ " * 60, prose(30, 901) + " " + prose(40, 900), None, ""]
    df = spark.createDataFrame([(i, t, "en", "web" if i % 4 else None, 5) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    return df.withColumns({c: F.lit(c) for c in CLASHING})


def ids(df):
    return Counter(r["doc_id"] for r in df.collect())


def test_bad_documents_go(spark, docs, base):
    got = quality.good_documents(spark, docs, base)
    assert got.columns == docs.columns and 101 not in ids(got) and len(set(range(101)) - set(ids(got))) <= 1


def test_one_document_of_each_group_stays(spark, docs, base):
    got = near_duplicates.one_per_group(spark, docs, base)
    assert got.columns == docs.columns and ids(got) == Counter(set(range(105)) - {100, 104})


def test_documents_with_benchmark_passages_go(spark, docs, base):
    got = decontamination.without_benchmark(spark, docs, base)
    assert got.columns == docs.columns and ids(got) == Counter(set(range(105)) - {102})


def test_mixture_keeps_columns_and_values(spark, docs, base):
    got = mixing.mix_sources(spark, docs, base)
    assert got.columns == docs.columns and {r["copy"] for r in got.select("copy").collect()} == {"copy"}
    assert 60 < got.count() < 160 and ids(got) == ids(mixing.mix(docs))


def test_tokens_of_every_row(spark, docs, base):
    got = token_files.tokenize_mixture(spark, docs.unionByName(docs.where("doc_id = 5")), base)
    assert ids(got) == ids(docs) + Counter([5])


def test_poisson_steps_invert_the_distribution():
    from math import exp, factorial
    for mean in (0.3, 4.0):
        low, steps = mixing.poisson_steps(mean)
        for u in (0.0, 0.1, 0.5, 0.9, 0.999):
            k, total = 0, exp(-mean)
            while total <= u:
                k += 1
                total += exp(-mean) * mean**k / factorial(k)
            assert low + sum(p <= u for p in steps) == k
