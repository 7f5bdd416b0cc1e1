"""The places log: every state and city the first time an address carries it.

Batch form: all address rows are inserts, taken in (added_at, addressID)
order; each address offers its state, then its city.  A place is
(placeType, place_key) with place_key the trimmed, lower-cased name, so case
and spaces don't matter and one city name in two states is one city.

Each place's first sighting is a ``min_by`` aggregate (combined map-side, so
a place carried by a third of all addresses costs one partial row per task),
and log ids come from :func:`carenet.operators.sequence.assign_ids`, which
numbers rows in global order without a single-task window.

Streaming form: address files arrive in micro-batches in any order.  Each
micro-batch writes its output under its own batch folder and reads only the
folders of earlier batches, so a batch replayed after a restart rewrites the
same rows.  A late address carrying an earlier ``added_at`` for a known
place appends a correction row with the same placeID; the log view takes the
earliest time per place.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carenet.operators.sequence import assign_ids
from carenet.session import checkpoint_root, scratch_path
from carenet.sources.io import append_rows
from carenet.sources.schemas import SCHEMAS
from carenet.sources.tables import Tables, as_tables, read_if_exists

LOG_COLUMNS = ["placeID", "placeName", "placeType", "place_key", "timeAdded"]
STREAM_LOG_SCHEMA = ("placeID bigint, placeName string, placeType string, place_key string, "
                     "timeAdded timestamp, batch int")


def _bare(column: str) -> Column:
    """The text without white space of any kind at its ends."""
    return F.regexp_replace(column, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def place_sightings(addresses: DataFrame) -> DataFrame:
    """One row per (address, place it carries): state first (order 0), city second."""
    offered = addresses.select(
        "addressID", "added_at",
        F.explode(F.array(
            F.struct(F.lit(0).alias("sub"), F.lit("state").alias("placeType"), _bare("state").alias("name")),
            F.struct(F.lit(1).alias("sub"), F.lit("city").alias("placeType"), _bare("city").alias("name")),
        )).alias("p"))
    return (offered.select("addressID", "added_at", "p.sub", "p.placeType",
                           F.col("p.name").alias("placeName"),
                           F.lower(F.col("p.name")).alias("place_key"))
                   .where(F.col("place_key").isNotNull() & (F.col("place_key") != "")))


def first_sightings(sightings: DataFrame) -> DataFrame:
    """Per place, the earliest sighting in (added_at, addressID, state-before-city) order."""
    order = F.struct("added_at", "addressID", "sub")
    first = F.min_by(F.struct("placeName", "added_at", "addressID", "sub"), order)
    return (sightings.groupBy("placeType", "place_key").agg(first.alias("f"))
                     .select("placeType", "place_key", "f.placeName",
                             F.col("f.added_at").alias("timeAdded"), "f.addressID", "f.sub"))


def append_places(spark: SparkSession, addresses: DataFrame, log_path: str) -> DataFrame:
    """Append places not yet in the log at ``log_path``; ids continue from its maximum.

    Returns the rows appended by this call.
    """
    firsts = first_sightings(place_sightings(addresses))
    log = read_if_exists(spark, log_path)
    start = 1
    if log is not None:
        firsts = firsts.join(log.select("placeType", "place_key"), ["placeType", "place_key"], "left_anti")
        start = (log.agg(F.max("placeID")).first()[0] or 0) + 1
    numbered = assign_ids(firsts, [F.col("timeAdded"), F.col("addressID"), F.col("sub")],
                          id_col="placeID", start=start)
    new_rows = numbered.select(*LOG_COLUMNS)
    new_rows.write.mode("append").parquet(log_path)
    return new_rows


def places_added(spark: SparkSession, tables: "str | Tables", log_path: str | None = None) -> DataFrame:
    """Build the places log from the address table and return the whole log.

    ``log_path`` defaults to a new folder under the checkpoint root.
    """
    t = as_tables(spark, tables)
    path = log_path or scratch_path(spark, "places-log")
    append_places(spark, t.address, path)
    return spark.read.parquet(path).select(*LOG_COLUMNS)


def insert_addresses(spark: SparkSession, delivery: DataFrame, table_path: str, log_path: str) -> DataFrame:
    """Insert delivered addresses into the stored table and log the places they bring.

    ``added_at`` is the time of the insertion where the delivery lacks the
    column.  Addresses stored already aren't inserted again, so a delivery
    can be repeated; one that stopped between table and log then completes
    the log.  Returns the places logged by this call.
    """
    stored = read_if_exists(spark, table_path, SCHEMAS["address"])
    new = delivery.dropDuplicates(["addressID"])
    if stored is not None:
        new = new.join(stored.select("addressID"), "addressID", "left_anti")
    append_rows(new, table_path, {"added_at": F.current_timestamp()}, "address")
    stored = spark.read.schema(SCHEMAS["address"]).parquet(table_path)
    return append_places(spark, stored.join(delivery.select("addressID"), "addressID", "left_semi"), log_path)


# ---- streaming ---------------------------------------------------------

def _earlier_batches(spark: SparkSession, log_path: str, before: int) -> DataFrame | None:
    """Log rows written by micro-batches numbered below ``before``."""
    rows = read_if_exists(spark, log_path, STREAM_LOG_SCHEMA)
    if rows is None:
        return None
    return rows.where(F.col("batch") < before).drop("batch")


def current_places(rows: DataFrame) -> DataFrame:
    """Collapse log rows (first entries and corrections) to one row per place."""
    return (rows.groupBy("placeType", "place_key")
                .agg(F.min("placeID").alias("placeID"),
                     F.min_by("placeName", "timeAdded").alias("placeName"),
                     F.min("timeAdded").alias("timeAdded"))
                .select(*LOG_COLUMNS))


def _process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, log_path: str) -> None:
    firsts = first_sightings(place_sightings(batch))
    earlier = _earlier_batches(spark, log_path, batch_id)
    known = None if earlier is None else current_places(earlier)
    if known is None:
        new = firsts
        corrections = None
        start = 1
    else:
        k = known.select("placeType", "place_key", F.col("placeID").alias("_id"),
                         F.col("timeAdded").alias("_t"))
        joined = firsts.join(k, ["placeType", "place_key"], "left")
        new = joined.where(F.col("_id").isNull()).drop("_id", "_t")
        corrections = (joined.where(F.col("_id").isNotNull() & (F.col("timeAdded") < F.col("_t")))
                       .select(F.col("_id").alias("placeID"), "placeName", "placeType", "place_key", "timeAdded"))
        start = (known.agg(F.max("placeID")).first()[0] or 0) + 1
    numbered = assign_ids(new, [F.col("timeAdded"), F.col("addressID"), F.col("sub")],
                          id_col="placeID", start=start).select(*LOG_COLUMNS)
    out = numbered if corrections is None else numbered.unionByName(corrections)
    out.write.mode("overwrite").parquet(os.path.join(log_path, f"batch={batch_id}"))


def run_places_stream(spark: SparkSession, source_folder: str, log_path: str, checkpoint: str,
                      files_per_batch: int = 1) -> None:
    """Run the places log over every address file in ``source_folder`` now present.

    Uses an available-now trigger: it processes what is there in
    micro-batches of ``files_per_batch`` files and stops; rerunning resumes
    from the checkpoint.
    """
    checkpoint_root(spark)
    stream = (spark.readStream.schema(SCHEMAS["address"])
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_folder))
    query = (stream.writeStream
             .foreachBatch(lambda df, bid: _process_batch(spark, df, bid, log_path))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_places_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The current places log written by the stream: one row per place."""
    rows = read_if_exists(spark, log_path, STREAM_LOG_SCHEMA)
    if rows is None:
        rows = spark.createDataFrame([], STREAM_LOG_SCHEMA)
    return current_places(rows.drop("batch"))


def places_added_stream(spark: SparkSession, source_folder: str, log_path: str | None = None,
                        checkpoint: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Maintain the places log from an address folder read as a stream; return the log."""
    log_path = log_path or scratch_path(spark, "places-stream-log")
    # Kept with the log, so that a later run over the same folder goes on with its batch numbers.
    checkpoint = checkpoint or os.path.join(log_path, "_checkpoint")
    run_places_stream(spark, source_folder, log_path, checkpoint, files_per_batch)
    return read_places_log(spark, log_path)
