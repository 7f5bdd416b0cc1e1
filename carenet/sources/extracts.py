"""Readers for the two text extract formats the network's tables arrive in.

* Headed CSV extracts: UTF-8 with a byte-order mark, comma separated, text
  in double quotes with inner quotes doubled, null as an empty unquoted
  field, empty text as "", ISO dates.  The person extract flattens the
  patient record into ``ssn`` and ``dob`` columns.
* One-row-per-line SQL INSERT dumps: ``insert into NAME values(v1, ...);``
  with text in single quotes (inner quotes doubled), bare numbers, the bare
  word NULL, and dates and timestamps as quoted ISO text.  Other lines
  (comments, blanks, DDL) are skipped.

Both are read by Spark's own CSV machinery with the declared schema, never
inferred, so a file is split across tasks like any other text input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carenet.operators.scalars import attach
from carenet.sources.schemas import SCHEMAS

BOM = "﻿"
NULL_MARKER = "\u0000"


def flat_schema(table: str) -> T.StructType:
    """The declared schema with the person's patient record as two columns."""
    fields = []
    for f in SCHEMAS[table].fields:
        if isinstance(f.dataType, T.StructType):
            fields.extend(T.StructField(sub.name, sub.dataType, True) for sub in f.dataType.fields)
        else:
            fields.append(f)
    return T.StructType(fields)


def flatten(df: DataFrame, table: str) -> DataFrame:
    """Rows of a table in the flat extract layout."""
    cols = []
    for f in SCHEMAS[table].fields:
        if isinstance(f.dataType, T.StructType):
            cols.extend(F.col(f"{f.name}.{sub.name}").alias(sub.name) for sub in f.dataType.fields)
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def read_csv_extract(spark: SparkSession, path: str, table: str, multi_line: bool = False) -> DataFrame:
    """Read a headed CSV extract of ``table`` with its declared (flat) schema.

    ``enforceSchema`` is off, so Spark checks each file's header names
    against the declared columns; the byte-order mark is not part of the
    first name.  Files are split over tasks; set ``multi_line`` if quoted
    values hold line breaks, which makes each file one task.
    """
    return (spark.read.schema(flat_schema(table))
            .option("header", True).option("enforceSchema", False)
            .option("encoding", "UTF-8").option("quote", '"').option("escape", '"')
            # An unquoted empty field is null and a quoted "" is empty text:
            # the parser hands unquoted empties over as the null marker, so it
            # must differ from "", the value quoted empties arrive as.
            .option("nullValue", NULL_MARKER).option("emptyValue", "")
            .option("multiLine", multi_line).option("mode", "FAILFAST")
            .option("dateFormat", "yyyy-MM-dd")
            .csv(path))


QUOTED = "\x01"
_VALUES = r"(?is)^\s*insert\s+into\s+[`\"]?(\w+)[`\"]?\s+values\s*\((.*)\)\s*;?\s*$"


def read_insert_dump(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Parse the value lines of an INSERT dump of ``table`` into its declared types."""
    schema = SCHEMAS[table]
    flat = flat_schema(table)
    lines = spark.read.text(path)
    values = (lines.where(F.col("value").rlike(_VALUES))
                   .where(F.lower(F.regexp_extract("value", _VALUES, 1)) == table.lower())
                   .select(F.regexp_extract("value", _VALUES, 2).alias("tuple")))
    # Quoted values get a marker in front, so that the text 'NULL' differs from the bare word.
    marked = F.regexp_replace("tuple", r"'([^']*+(?:''[^']*+)*+)'", f"'{QUOTED}$1'")
    options = {"quote": "'", "escape": "'", "nullValue": "NULL", "ignoreLeadingWhiteSpace": "true",
               "ignoreTrailingWhiteSpace": "false", "mode": "FAILFAST"}
    texts = ", ".join(f"`{f.name}` string" for f in flat.fields)
    parsed = values.select(F.from_csv(marked, texts, options).alias("r")).select(*[
        F.regexp_replace(f"r.{f.name}", f"^{QUOTED}", "").cast(f.dataType).alias(f.name) for f in flat.fields])
    if flat == schema:
        return parsed
    return parsed.select(*[F.col(f.name) for f in flat.fields])


def multiset_mismatch(read: DataFrame, source: DataFrame) -> DataFrame:
    """One row: rows read but not in the source plus source rows not read (as multisets)."""
    extra = read.exceptAll(source).agg(F.count(F.lit(1)).alias("_a"))
    missing = source.exceptAll(read).agg(F.count(F.lit(1)).alias("_b"))
    return attach(extra, missing).select((F.col("_a") + F.col("_b")).alias("mismatched"))
