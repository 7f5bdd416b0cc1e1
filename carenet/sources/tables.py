"""The table bundle: raw tables read with declared schemas, and the cleaned
views every report starts from.

Cleaning rules shared by the reports:

* treatment, claim and prescription rows that repeat a key are copies of one
  another, so one row per key is kept;
* contain lines count once per distinct row (replayed loads);
* insurance plans resolve to one row per ``uin``, from the latest dump line;
* current stock is, per (pharmacyID, medicineID), the keep record with the
  highest ``seq``.

All views are lazy.  Dedupes are aggregates, so Spark combines map-side
before the shuffle and a hot key does not reach the reducer row by row.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carenet.session import side_by_side
from carenet.sources.schemas import SCHEMAS, TABLE_NAMES


#: Rows that one task of a large exchange should hold.
ROWS_PER_TASK = 1 << 19


def dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, of some ``rows`` rows, hash-partitioned by ``keys``, with about :data:`ROWS_PER_TASK` rows a task at most.

    Adaptive execution merges partitions until there are about as many as
    cores, so a task's memory would grow with the table; it leaves a number
    that is asked for as it is.  The session's own number is used where it is
    enough, as frames joined on ``keys`` then have it too.
    """
    spark = df.sparkSession
    tasks = -(-rows // ROWS_PER_TASK)
    if tasks <= spark.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys)


def latest_by(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One row per key: the row with the largest ``order_col``; rows that tie there must be copies.

    Written as one ``max_by`` per column, so it is a plain aggregate (partial
    aggregation before the shuffle) rather than a window that would buffer a
    whole key group in one task, and columns that a report doesn't use are
    not even read.
    """
    others = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*[F.max_by(c, order_col).alias(f"latest_{c}") for c in others]).select(
        *keys, *[F.col(f"latest_{c}").alias(c) for c in others])


class _LazyFrames(dict):
    """Table name -> DataFrame, opening each Parquet table on first use only."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__()
        self._spark, self._folder = spark, folder

    def __missing__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        path = os.path.join(self._folder, f"{name}.parquet")
        df = self._spark.read.schema(SCHEMAS[name]).parquet(path)
        self[name] = df
        return df

    def __contains__(self, name: object) -> bool:
        return name in SCHEMAS


@dataclass
class Tables:
    """Lazily read health network tables, with cleaned views on top."""

    spark: SparkSession
    raw: dict[str, DataFrame] = field(default_factory=dict)
    _counts: dict[str, int] = field(default_factory=dict, repr=False)
    _prepared: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Tables":
        """Tables at ``<folder>/<table>.parquet``, declared schemas, opened on first use."""
        return cls(spark, _LazyFrames(spark, folder))

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Tables":
        """Bundle DataFrames built elsewhere (tests, streams, clean snapshots)."""
        raw = {}
        for name in TABLE_NAMES:
            df = frames[name]
            raw[name] = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                                    for f in SCHEMAS[name].fields])
        return cls(spark, raw)

    def __getattr__(self, name: str) -> DataFrame:
        raw = self.__dict__.get("raw", {})
        if name in raw:
            return raw[name]
        raise AttributeError(name)

    def rows(self, name: str) -> int:
        """Rows of a raw table, counted once; for Parquet only file footers are read."""
        if name not in self._counts:
            self._counts[name] = self.raw[name].count()
        return self._counts[name]

    # ---- cleaned views -------------------------------------------------
    def prepared(self, folder: str) -> "Tables":
        """The same tables with the costly cleaned views written to ``folder`` once, for many reports on them."""
        views = {"treatments": self.treatments, "claims": self.claims, "prescriptions": self.prescriptions,
                 "lines": self.lines, "current_stock": self.current_stock}

        def write(name: str) -> DataFrame:
            path = os.path.join(folder, f"{name}.parquet")
            rows = views[name]()
            rows.write.mode("errorifexists").parquet(path)
            return self.spark.read.schema(rows.schema).parquet(path)

        return Tables(self.spark, self.raw, self._counts, dict(zip(views, side_by_side(write, views))))

    def treatments(self, when: Column | None = None) -> DataFrame:
        """One row per treatment, optionally filtered on its date first."""
        rows = self._prepared.get("treatments", self.raw["treatment"])
        if when is not None:
            rows = rows.where(when)
        return rows if "treatments" in self._prepared else rows.dropDuplicates(["treatmentID"])

    def claims(self) -> DataFrame:
        return self._prepared["claims"] if "claims" in self._prepared else self.raw["claim"].dropDuplicates(["claimID"])

    def prescriptions(self) -> DataFrame:
        if "prescriptions" in self._prepared:
            return self._prepared["prescriptions"]
        return self.raw["prescription"].dropDuplicates(["prescriptionID"])

    def lines(self) -> DataFrame:
        """Distinct prescription lines, hash-partitioned by prescriptionID.

        Partitioning on prescriptionID first satisfies both the dedupe and
        every later join or aggregate on prescriptionID, so the largest table
        is shuffled once instead of twice.
        """
        if "lines" in self._prepared:
            return dealt(self._prepared["lines"], self.rows("contain"), "prescriptionID")
        return dealt(self.raw["contain"], self.rows("contain"), "prescriptionID").distinct()

    def plans(self) -> DataFrame:
        return latest_by(self.raw["insuranceplan"], ["uin"], "dump_line")

    def current_stock(self) -> DataFrame:
        if "current_stock" in self._prepared:
            return self._prepared["current_stock"]
        return latest_by(self.raw["keep"], ["pharmacyID", "medicineID"], "seq")

    def patients(self) -> DataFrame:
        """People who are patients: patientID, name, gender, addressID, dob."""
        return (self.raw["person"].where(F.col("patient").isNotNull())
                .select(F.col("personID").alias("patientID"), "personName", "gender",
                        "addressID", F.col("patient.dob").alias("dob")))


def as_tables(spark: SparkSession, source: "str | Tables") -> Tables:
    """Accept a folder of Parquet tables or an already loaded bundle."""
    if isinstance(source, Tables):
        return source
    return Tables.load(spark, source)


def year_filter(col: str | Column, year: int) -> Column:
    """Dates in one calendar year, as a half-open range Parquet can prune on."""
    import datetime as dt
    c = F.col(col) if isinstance(col, str) else col
    return (c >= F.lit(dt.date(year, 1, 1))) & (c < F.lit(dt.date(year + 1, 1, 1)))


def years_filter(col: str | Column, years) -> Column:
    """Dates in any of the given calendar years."""
    cond = None
    for y in sorted(set(years)):
        part = year_filter(col, y)
        cond = part if cond is None else (cond | part)
    return cond


def read_if_exists(spark: SparkSession, path: str, schema=None) -> "DataFrame | None":
    """Read a Parquet table, or None when nothing has been written there yet.

    With ``schema`` (partition columns included) folders holding no data
    files, such as those of empty micro-batches, read as empty.
    """
    from pyspark.errors import AnalysisException
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException:
        return None
