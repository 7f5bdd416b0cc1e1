"""The stock table of record: whatever changes it is logged in the same commit.

The table lives under one folder as versions.  A version holds the whole
table and the log entries of the change that made it, and becomes current
only when its manifest row is written last.  A job that stops before that has
changed and logged nothing and can simply be run again; afterwards both the
new quantities and their entries are there.

Log ids run from 1 without gaps.  An entry's ``seq`` is the stock record's
change number, null for updates made here.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carenet.functions.expressions import contains_ci
from carenet.operators.sequence import assign_ids
from carenet.session import checkpoint_root, scratch_path
from carenet.sources.io import current_folder, new_folder, publish, update_rows, version_folders
from carenet.sources.schemas import SCHEMAS
from carenet.sources.tables import Tables, as_tables, latest_by
from carenet.streaming.stock import LOG_COLUMNS, PAIR, stock_changes

CHANGES_SCHEMA = "id bigint, pharmacyID bigint, medicineID bigint, seq bigint, quantity int"


def read_stock(spark: SparkSession, path: str) -> DataFrame:
    """The current stock: one row per pharmacy and medicine (none before the first delivery)."""
    folder = current_folder(spark, path)
    if folder is None:
        return spark.createDataFrame([], SCHEMAS["keep"])
    return spark.read.schema(SCHEMAS["keep"]).parquet(os.path.join(folder, "stock"))


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """Every logged change of the table, oldest version to newest."""
    folders = [os.path.join(folder, "changes") for folder in version_folders(spark, path)]
    if not folders:
        return spark.createDataFrame([], CHANGES_SCHEMA)
    return spark.read.schema(CHANGES_SCHEMA).parquet(*folders)


def _commit(spark: SparkSession, path: str, stock: DataFrame, changes: DataFrame) -> DataFrame:
    """Write a version with its numbered log entries, then make it current; returns the entries."""
    last = read_changes(spark, path).agg(F.max("id")).first()[0] or 0
    numbered = assign_ids(changes, [F.col("seq"), *[F.col(c) for c in PAIR]], start=last + 1)
    folder = new_folder(path)
    stock.write.parquet(os.path.join(folder, "stock"))
    numbered.select(*LOG_COLUMNS).write.parquet(os.path.join(folder, "changes"))
    publish(spark, path, folder)
    return spark.read.schema(CHANGES_SCHEMA).parquet(os.path.join(folder, "changes"))


def receive_records(spark: SparkSession, records: DataFrame, path: str) -> DataFrame:
    """Bring the table up to date with stock records; returns the changes logged.

    A pair's first record is its initial stock and logs nothing, every later
    one logs its difference to the quantity before it.  Replayed records and
    those older than the pair's line change nothing.
    """
    checkpoint_root(spark)
    columns = [f.name for f in SCHEMAS["keep"].fields]
    stock = read_stock(spark, path)
    known = stock.select(*PAIR, F.col("seq").alias("known"))
    newer = (records.select(*columns).dropDuplicates(["seq"]).join(known, PAIR, "left")
                    .where(F.col("known").isNull() | (F.col("seq") > F.col("known"))).select(*columns))
    history = stock.unionByName(newer).checkpoint()
    return _commit(spark, path, latest_by(history, PAIR, "seq").select(*columns), stock_changes(history))


def recall_medicines(spark: SparkSession, medicines: DataFrame, path: str) -> DataFrame:
    """Set every line of the given medicines to zero; returns one logged change per line, also for lines at zero."""
    checkpoint_root(spark)
    stock = read_stock(spark, path)
    recalled = medicines.select("medicineID", F.lit(True).alias("recalled")).distinct()
    updated, images = update_rows(stock.join(recalled, "medicineID", "left"), F.col("recalled"), {"quantity": F.lit(0)}, PAIR)
    changes = images.select(*PAIR, F.lit(None).cast("bigint").alias("seq"), (F.col("new_quantity") - F.col("old_quantity")).alias("quantity"))
    return _commit(spark, path, updated.select(*stock.columns), changes)


def recall_substance(spark: SparkSession, tables: "str | Tables", text: str = "ranitidin", path: str | None = None) -> DataFrame:
    """Take medicines whose substance contains ``text`` off every shelf and log each change.

    The stock table under ``path`` first receives the keep feed; what it has
    already is skipped.  Returns the recall's log entries.
    """
    t = as_tables(spark, tables)
    path = path or scratch_path(spark, "stock-table")
    receive_records(spark, t.keep, path)
    medicines = t.medicine.where(contains_ci("substanceName", text))
    return recall_medicines(spark, medicines, path).select("id", *PAIR, "quantity")
