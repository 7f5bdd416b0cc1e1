"""Exact duplicates: documents whose texts are the same bytes.

Documents are grouped by the 128-bit MD5 of their text and, inside a digest,
by the text itself, so two texts that merely share a digest stay apart.  The
grouping combines copies inside each task before the shuffle; a text that a
third of all rows share reaches its group as one row per task.

Defined results: a null text equals an empty one; ids may be null or repeat
(a null id is kept only if the whole group has no other); an empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carenet.llm.storage import read_table


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest") -> DataFrame:
    """One row per document: the id its group keeps, the group's size, whether it stays.

    Columns: the id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    ``keep`` is ``smallest`` or ``largest``.  Rows that repeat both id and
    text are one document: all carry ``kept``; ``distinct_documents`` leaves
    a single row of them.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    text = F.coalesce(F.col(text_col), F.lit(""))
    copies = (docs.select(F.col(id_col).alias("id"), F.md5(text).alias("digest"), text.alias("body"))
                  .groupBy("digest", "body")
                  .agg(pick("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
                  .where("group_size > 1")
                  .select("digest", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"))
    rows = docs.select(F.col(id_col).alias("id"), F.md5(text).alias("digest"),
                       F.sha2(text, 256).alias("text_sha256"))
    return (rows.join(copies, ["digest", "text_sha256"], "left")
                .select(F.col("id").alias(id_col),
                        F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
                        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                        (F.col("group_size").isNull() | F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
                        "text_sha256"))


def distinct_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       keep: str = "smallest") -> DataFrame:
    """``docs`` with one row for each different text, all columns as they were."""
    row = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    rest = F.struct(*[F.when(F.col(f"row.`{c}`").isNull(), F.lit(True)).alias(f"c{i}") if c == text_col
                      else F.col(f"row.`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)])
    key = F.col(f"row.`{id_col}`")
    pick = {"smallest": F.min_by, "largest": F.max_by}[keep]
    present = key.isNull() if keep == "smallest" else key.isNotNull()
    best = (row.select(F.md5("body").alias("digest"), "body", rest.alias("rest"),
                       F.struct(present.alias("p"), key.alias("k"), F.xxhash64(rest).alias("h")).alias("rank"))
               .groupBy("digest", "body").agg(pick("rest", "rank").alias("rest")))
    return best.select(*[F.when(F.col(f"rest.c{i}").isNull(), F.col("body")).alias(c) if c == text_col
                         else F.col(f"rest.c{i}").alias(c) for i, c in enumerate(docs.columns)])


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays: the one with the largest id."""
    return duplicate_groups(read_table(spark, folder, "documents"), keep="largest")


EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY coalesce(text, '')) AS keep_id,
       count(*) OVER (PARTITION BY coalesce(text, '')) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY coalesce(text, '')) AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
"""
