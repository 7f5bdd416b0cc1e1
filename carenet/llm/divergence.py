r"""How much the sources of each language differ in their words.

Arrow's compute functions cut texts into terms and count them, a few
megabytes of text at a time, so no text is touched word by word in Python.
The partial counts of all tasks are merged by term.  Terms that enough
documents of a language hold are dealt into shards, tables of all sources'
counts for some of the terms; each shard gives every pair of sources its part
of their divergence and every source the terms that set it apart most.

A term's share in a group is smoothed and scaled to whole numbers,
``p = 1 + floor(10^9 (count + 2) / (all counts + 2 terms))``, and the divergence of
two shares is ``floor((p - q)^2 / (p + q))``, so results are exact and
don't depend on the order of the work.

Defined results: null texts, languages and sources count as empty text; rows
that repeat count each; a source without terms is still compared; a language
without frequent terms has pairs of divergence 0; an empty table gives an
empty result; other columns play no part.  The result has a row for each pair
of sources in a language, and a shard holds one language's sources at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carenet.llm.storage import read_table, stage

BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
PIECE_BYTES, HELD_ROWS = 4 << 20, 1 << 18
SHARD_CELLS = 1 << 18
SCALE = 10**9
COUNTS = "lang string, source string, term string, times bigint, docs bigint"
FOUND = "source string, part string, item string, value bigint"


def pieces(batch: pa.RecordBatch, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows with about ``size`` bytes of text each."""
    ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + size, side="right")))
        yield batch.slice(start, end - start)
        start = end


def count_terms(piece: pa.RecordBatch) -> pa.Table:
    """Occurrences and documents of each term by language and source; an empty term stands for the group itself."""
    lists = pc.split_pattern_regex(pc.ascii_lower(piece["text"]), pattern=BETWEEN_TERMS)
    terms = pc.list_flatten(lists).dictionary_encode()
    owners = pc.list_parent_indices(lists)
    by_doc = pa.table({"doc": owners, "term": terms.indices}).group_by(["doc", "term"]).aggregate([([], "count_all")])
    groups = {name: piece[name].dictionary_encode() for name in ("lang", "source")}
    counted = (pa.table({**{name: codes.indices.take(by_doc["doc"]) for name, codes in groups.items()},
                         "term": by_doc["term"], "n": by_doc["count_all"]})
               .group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ("n", "count")]))
    table = pa.table({**{name: codes.dictionary.take(counted[name]) for name, codes in groups.items()},
                      "term": terms.dictionary.take(counted["term"]), "times": counted["n_sum"], "docs": counted["n_count"]})
    table = table.filter(pc.not_equal(table["term"], ""))
    names = pa.table({name: piece[name] for name in ("lang", "source")}).group_by(["lang", "source"]).aggregate([])
    none = pa.array(np.zeros(names.num_rows, np.int64))
    marks = pa.table({"lang": names["lang"], "source": names["source"], "term": pa.array([""] * names.num_rows, pa.string()),
                      "times": none, "docs": none})
    return pa.concat_tables([table, marks])


def merged(tables: list[pa.Table]) -> pa.Table:
    out = pa.concat_tables(tables).group_by(["lang", "source", "term"]).aggregate([("times", "sum"), ("docs", "sum")])
    return out.rename_columns({"times_sum": "times", "docs_sum": "docs"}).select(["lang", "source", "term", "times", "docs"])


def partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's counts, merged as long as they stay below ``HELD_ROWS`` rows."""
    held: list[pa.Table] = []
    for batch in batches:
        for piece in pieces(batch):
            held.append(count_terms(piece))
            if sum(t.num_rows for t in held) > 2 * HELD_ROWS:
                held = [merged(held)]
                if held[0].num_rows > HELD_ROWS:
                    yield from held.pop().to_batches()
    if held:
        yield from merged(held).to_batches()


def term_counts(docs: DataFrame, min_docs: int) -> DataFrame:
    """Counts by ``lang``, ``source`` and ``term`` for terms in at least ``min_docs`` documents of the language.

    ``lead`` is 1 in one row of each term and language.  Rows with an empty
    term name the groups and count nothing.
    """
    counts = (docs.mapInArrow(partial_counts, COUNTS).repartition("lang", "term")
                  .groupBy("lang", "term", "source").agg(F.sum("times").alias("times"), F.sum("docs").alias("docs")))
    same = Window.partitionBy("lang", "term")
    first = F.min("source").over(same) == F.col("source")
    return (counts.withColumn("holders", F.sum("docs").over(same)).withColumn("lead", F.when(first & (F.col("term") != ""), 1).otherwise(0))
                  .where((F.col("holders") >= min_docs) | (F.col("term") == "")).select("lang", "source", "term", "times", "lead"))


def share(times: np.ndarray, total: np.ndarray, n_terms: int) -> np.ndarray:
    """The smoothed share of each count, by long division so that large counts don't overflow."""
    rest, whole = times + 2, total + 2 * n_terms
    out = np.zeros(np.broadcast(rest, whole).shape, np.int64)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        out = out * 1000 + digits
    return out + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def compare_sources(shard: pa.Table, top: int) -> pa.Table:
    """The shard's part of the divergence of each pair of sources, and each source's ``top`` terms above the language's share."""
    whole = shard.filter(pc.equal(shard["term"], "")).sort_by("source")
    sources, total = whole["source"].to_pylist(), whole["total"].to_numpy()
    n_terms = whole["n_terms"][0].as_py()
    counts = shard.filter(pc.not_equal(shard["term"], ""))
    terms = pc.unique(counts["term"])
    terms = terms.take(pc.sort_indices(terms))
    times = np.zeros((len(sources), len(terms)), np.int64)
    times[pc.index_in(counts["source"], whole["source"]).to_numpy(), pc.index_in(counts["term"], terms).to_numpy()] = counts["times"].to_numpy()
    out: dict[str, list] = {"source": [], "part": [], "item": [], "value": []}

    def add(source, part, items, values):
        for column, new in zip(out.values(), ([source] * len(items), [part] * len(items), items, values)):
            column.extend(new)

    shares = share(times, total[:, None], n_terms) if len(terms) else times
    usual = share(times.sum(axis=0), total.sum(), n_terms) if len(terms) else times.sum(axis=0)
    for k, source in enumerate(sources):
        add(source, "pair", sources[k + 1:], divergence(shares[k + 1:], shares[k]).sum(axis=1).tolist())
        above = np.flatnonzero((times[k] > 0) & (shares[k] > usual))
        values = divergence(shares[k, above], usual[above])
        first = np.argsort(-values, kind="stable")[:top]
        add(source, "term", terms.take(pa.array(above[first])).to_pylist(), values[first].tolist())
    return pa.table(out, pa.schema([("source", pa.string()), ("part", pa.string()), ("item", pa.string()), ("value", pa.int64())]))


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10, text_col: str = "text", lang_col: str = "lang",
                      source_col: str = "source") -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part ``pair`` compares a source with each other one of its language; part
    ``term`` lists up to ``top`` terms that a source uses more than its language.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for name, c in (("text", text_col), ("lang", lang_col), ("source", source_col))])
    counts = stage(term_counts(texts, min_docs), "term-counts")
    language = Window.partitionBy("lang")
    totals = counts.groupBy("lang", "source").agg(F.sum("times").alias("total"), F.sum("lead").alias("lead"))
    totals = totals.select("lang", "source", "total", F.sum("lead").over(language).alias("n_terms"), F.count("*").over(language).alias("n_sources"))
    cells = totals.groupBy("lang").agg(F.max(F.col("n_terms") * F.col("n_sources")).alias("n")).agg(F.sum("n")).first()[0] or 0
    shards = 1 + cells // SHARD_CELLS
    none = F.lit(None).cast("bigint")
    rows = counts.where("term != ''").select("lang", F.pmod(F.xxhash64("term"), F.lit(shards)).alias("shard"), "source", "term", "times",
                                             none.alias("total"), none.alias("n_terms"))
    rows = rows.unionByName(totals.select("lang", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shards - 1).cast("bigint"))).alias("shard"), "source",
                                          F.lit("").alias("term"), none.alias("times"), "total", "n_terms"))

    def compare(key, shard):
        found = compare_sources(shard, top)
        return found.add_column(0, "lang", pa.array([key[0].as_py()] * found.num_rows, pa.string()))

    found = rows.groupBy("lang", "shard").applyInArrow(compare, f"lang string, {FOUND}")
    found = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    # A pair's divergence is the same from both sides.
    both = F.when(F.col("part") == "pair", F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    found = found.select("lang", "part", "value", F.explode(F.coalesce(both, F.array(F.struct("source", "item")))).alias("of"))
    best = Window.partitionBy("lang", "of.source", "part").orderBy(F.desc("value"), "of.item")
    return (found.withColumn("rank", F.row_number().over(best)).where((F.col("part") == "pair") | (F.col("rank") <= top))
                 .select("lang", "of.source", "part", "of.item", "value", "rank"))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of the sources of each language, by pairs and by terms."""
    return source_divergence(read_table(spark, folder, "documents"))
