r"""Lines that many documents share: menus, notices, licence lines.

``LineRuns`` counts in how many documents each line occurs.  It holds sorted
runs of 128-bit line hashes in levels: a new batch of documents adds one run
to level 0, and once a level holds ``fanout`` runs they are merged into one
run of the next level.  So each hash is rewritten once per level, and a new
batch never touches the documents of earlier ones.  A line that one run has
seen in enough documents needs no more counting: each new batch is anti-joined
with these lines before its own run is written, so the most common lines stop
taking part early.  Other lines are known to be shared only after the last
batch, when the runs' counts are added up.

A line's key is the line without white space at both ends and with A-Z in
lower case.  Everything here is DataFrame code.

Defined results: a null or empty text is one empty line, whose key is empty
and never counts as shared; repeated rows count as documents of their own;
extra columns pass through; an empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carenet.llm.storage import read_table, shared_folder, stage

BLANKS = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """The line as compared: no outer white space, A-Z in lower case, other letters unchanged."""
    bare = F.btrim(line, F.lit(BLANKS))
    # lower() is the fast way, right for lines without capitals beyond A-Z.
    other_capitals = bare.rlike(r"[\p{IsUppercase}\p{Lt}&&[^A-Z]]")
    return F.when(other_capitals, F.translate(bare, UPPER, UPPER.lower())).otherwise(F.lower(bare))


def key_hash(key: Column) -> Column:
    """128 bits of a key, null for an empty one."""
    return F.when(key != "", F.struct(F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")))


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def lines_by_hash(docs: DataFrame, text: Column, keys: list[Column]) -> DataFrame:
    """``keys``, hash (``h1``, ``h2``) and position (``at``) of every line that isn't blank; ``new`` marks one line of each hash in a text.

    A text's lines are put in order by hash, so repeated ones stand together
    and the work doesn't grow with the square of its lines.
    """
    hashed = F.transform(split_lines(text), lambda x, i: F.struct(key_hash(line_key(x)).alias("h"), i.alias("at")))
    rows = docs.select(*keys, F.sort_array(F.filter(hashed, lambda x: x["h"].isNotNull())).alias("ordered"))
    marked = F.transform("ordered", lambda x, i: F.struct(
        x["h"].alias("h"), x["at"].alias("at"), (~x["h"].eqNullSafe(F.get("ordered", i - 1)["h"])).alias("new")))
    rows = rows.withColumn("line", F.explode(marked)).drop("ordered")
    return rows.select("*", "line.h.h1", "line.h.h2", "line.at", "line.new").drop("line")


class LineRuns:
    """Levelled sorted runs of line hashes with document counts.

    A line counts as shared from ``min_docs`` documents on.  ``runs`` lists
    (level, path) and can be stored and passed back in to go on with the same
    runs in a later session.
    """

    def __init__(self, spark: SparkSession, min_docs: int = 10, fanout: int = 4, runs: list[tuple[int, str]] | None = None):
        self.spark, self.min_docs, self.fanout, self.runs = spark, min_docs, fanout, list(runs or [])

    def _write(self, counts: DataFrame, level: int) -> None:
        path = shared_folder(self.spark, f"line-run-{level}")
        counts.sortWithinPartitions("h1", "h2").write.parquet(path)
        self.runs.append((level, path))

    def _read(self, paths: list[str]) -> DataFrame:
        return reduce(DataFrame.unionAll, [self.spark.read.schema("h1 long, h2 long, docs long").parquet(p) for p in paths])

    def _merged(self, paths: list[str]) -> DataFrame:
        return self._read(paths).groupBy("h1", "h2").agg(F.sum("docs").alias("docs"))

    def add(self, hashes: DataFrame) -> None:
        """Add a batch: rows (h1, h2), one for each document and different line in it."""
        counts = hashes.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("docs"))
        if self.runs:
            settled = self._read([p for _, p in self.runs]).where(F.col("docs") >= self.min_docs)
            counts = counts.join(settled, ["h1", "h2"], "left_anti")
        self._write(counts, 0)
        level = 0
        while len(full := [p for k, p in self.runs if k == level]) >= self.fanout:
            self._write(self._merged(full), level + 1)
            self.runs = [(k, p) for k, p in self.runs if p not in full]
            level += 1

    def shared(self) -> DataFrame:
        """Hashes of lines found in at least ``min_docs`` documents of all batches."""
        if not self.runs:
            return self.spark.createDataFrame([], "h1 long, h2 long")
        return self._merged([p for _, p in self.runs]).where(F.col("docs") >= self.min_docs).select("h1", "h2")


def drop_shared_lines(docs: DataFrame, runs: LineRuns | None = None, min_docs: int = 10, batches: int = 4,
                      text_col: str = "text") -> DataFrame:
    """``docs`` without the lines found in at least ``min_docs`` documents.

    The documents are first added to ``runs`` in ``batches`` batches; given
    runs keep their own ``min_docs``.  ``text_col`` then holds the lines that stay, and
    ``n_lines`` and ``n_dropped`` count the lines before and dropped; columns
    of these names are replaced.
    """
    spark = docs.sparkSession
    runs = runs or LineRuns(spark, min_docs)
    text = F.col(text_col)
    # A row is known by 128 bits of its columns; equal rows lose the same lines.
    row = [F.xxhash64(text, *[F.col(f"`{c}`") for c, t in docs.dtypes if c != text_col and "map<" not in t]),
           F.xxhash64(F.lit(1), text)]
    found = stage(lines_by_hash(docs, text, [row[0].alias("r1"), row[1].alias("r2")]), "lines")
    for k in range(batches):
        runs.add(found.where(F.col("new") & (F.pmod("r2", F.lit(batches)) == k)).select("h1", "h2"))
    dropped = (found.join(stage(runs.shared(), "shared-lines"), ["h1", "h2"], "left_semi")
                    .groupBy("r1", "r2").agg(F.collect_list("at").alias("gone")))
    keyed = docs.select(F.struct("*").alias("row"), row[0].alias("r1"), row[1].alias("r2"))
    kept = F.when(F.col("gone").isNull(), F.col("lines")).otherwise(
        F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone"), lambda at: F.get("lines", at)))
    return (keyed.join(dropped, ["r1", "r2"], "left").withColumn("lines", split_lines(F.col(f"row.`{text_col}`")))
                 .select("row", F.size("lines").cast("long").alias("n_lines"), kept.alias("kept"))
                 .select(*[F.array_join("kept", "\n").alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c)
                           for c in docs.columns if c not in ("n_lines", "n_dropped")],
                         "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped")))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, those dropped as shared by ten documents or more, and what is left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


SHARED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, pos, line,
           translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
                 generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
          FROM documents)),
shared AS (SELECT key FROM lines WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE NOT gone), '')) AS kept_sha256
FROM (SELECT *, key IN (SELECT key FROM shared) AS gone FROM lines)
GROUP BY doc_id
"""
