"""Preparing a training corpus from the table ``documents``: filter, de-duplicate, decontaminate, mix, tokenize.

Each stage takes ``(spark, docs, base)`` and returns a table; :func:`run` writes it to the shared folder and hands it to the
next stage. All stages but the last keep the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession

from ketframe.llm.common import keep, read_table
from ketframe.llm.decontamination import without_benchmark
from ketframe.llm.mixing import mix_sources
from ketframe.llm.near_duplicates import one_per_group
from ketframe.llm.quality import good_documents
from ketframe.llm.token_files import tokenize_mixture

STAGES = [
    ("quality", good_documents),
    ("near duplicates", one_per_group),
    ("benchmark passages", without_benchmark),
    ("mixture", mix_sources),
    ("tokens", tokenize_mixture),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """The token index of the finished corpus."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
