"""Clean and mix a corpus for training, stage by stage.

Each stage takes the session, the documents that the stage before kept and
the folder of the tables, and returns documents with the same columns.  Its
result is written to the shared folder and read back, so a lost executor
never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carenet.llm import decontaminate, exact, language, mixing, simhash
from carenet.llm.storage import read_table, stage

SURE = 0.3  # least chance of the likeliest language


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with letters and a language that the model can tell; it learns from the documents' own labels."""
    told = language.identify(docs, language.train(docs))
    return told.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= SURE)).select("row.*")


def one_of_each_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with the same text, the one with the largest id."""
    return exact.distinct_documents(docs, keep="largest")


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents within 3 bits of each other, directly or by others, the one with the smallest id."""
    return simhash.without_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages of benchmark items are cut out; documents that are mostly such passages go."""
    kept = decontaminate.remove_passages(docs, read_table(spark, folder, "benchmark"))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources in their target shares: documents repeat, no source more than twice."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("language", known_language),
    ("exact duplicates", one_of_each_text),
    ("near duplicates", one_of_near_duplicates),
    ("benchmark passages", without_benchmark),
    ("source mix", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, folder), name.replace(" ", "-"))
    return docs
