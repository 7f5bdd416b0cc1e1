r"""Near duplicates by SimHash.

A text's fingerprint has 64 bits; each is the majority of that bit in the
hashes of its word shingles, so texts with mostly the same shingles differ
in few bits.  Two fingerprints within ``max_bits`` of each other are linked,
and linked documents form groups.

Links are found by pigeonhole blocks.  The 64 bits are cut into ``parts``
parts; if two fingerprints differ in at most ``max_bits`` bits, at least
``parts - max_bits`` parts are equal.  So each fingerprint is filed under
every choice of that many parts, and only fingerprints filed together are
compared.  With 6 parts and 3 bits a block is named by some 32 bits, which
keeps chance meetings rare up to billions of different fingerprints; more
parts make longer names.

Only different fingerprints are compared, so copies cost nothing.  A block of
more than ``chunk`` fingerprints is cut into chunks, and every pair of chunks
is compared by a task of its own.  A comparison returns links that connect
what belongs together, never all pairs.

Defined results: a text without words (null, empty or blank) has fingerprint
0 and is linked like any other; rows that repeat fall into one group; an
empty table gives an empty result.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carenet.llm.components import components
from carenet.llm.storage import read_table, stage
from carenet.llm.words import word_pieces

SEED = 42


def fingerprint(text: str | None, width: int = 3) -> int:
    """The SimHash of a text's ``width``-word shingles, A-Z lower-cased, as 64 unsigned bits."""
    ones, n, last = np.zeros(64, np.int64), 0, []
    for words in word_pieces((text or "").encode().lower()):
        words = last + words
        shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        n += len(hashes)
        for i in range(0, len(hashes), 255):  # sums of 255 bits fit a byte
            ones += np.unpackbits(hashes[i:i + 255].view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.uint8)
        last = words[-(width - 1):] if width > 1 else []
    if not n:
        return xxhash.xxh64_intdigest(b" ".join(last), SEED) if last else 0
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3) -> DataFrame:
    """The id and ``fp``, the fingerprint as a signed long, of every row."""
    def run(batches):
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), width) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], ["id", "fp"])

    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("fp", T.LongType())])
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def connect(fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints within ``max_bits`` steps of each other; fewer than there are fingerprints."""
    if len(fps) == 2:
        a, b = int(fps[0]), int(fps[1])
        return [(a, b)] if ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits else []
    links, rest, found = [], fps, []
    while len(rest):
        if not found:
            found, rest = [rest[0]], rest[1:]
        near = np.bitwise_count((rest ^ found[-1]).view(np.uint64)) <= max_bits
        at = found.pop()
        if near.any():
            links += [(int(at), int(x)) for x in rest[near]]
            found.extend(rest[near])
            rest = rest[~near]
    return links


def near_links(fps: DataFrame, max_bits: int = 3, parts: int = 6, chunk: int = 4096) -> DataFrame:
    """Links (a, b) between different fingerprints (``fp``) that connect all pairs within ``max_bits`` bits."""
    edges = [round(64 * i / parts) for i in range(parts + 1)]
    masks = [sum(2 ** edges[i + 1] - 2 ** edges[i] for i in kept) for kept in combinations(range(parts), parts - max_bits)]
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    blocks = fps.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in signed])).alias("c", "v"))
    sizes = blocks.groupBy("c", "v").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    chunks = F.ceil(F.col("n") / F.lit(chunk))
    members = (blocks.join(sizes, ["c", "v"])
                     .withColumn("own", F.pmod(F.xxhash64("fp"), chunks))
                     .select("c", "v", "fp", "own", F.explode(F.sequence(F.lit(0), chunks - 1)).alias("other"))
                     .select("c", "v", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"), "fp"))

    def run(batches):
        held = None
        for batch in batches:
            rows = np.stack([np.asarray(batch.column(i), np.int64) for i in range(5)], axis=1)
            rows = rows if held is None else np.concatenate([held, rows])
            if not len(rows):
                continue
            cuts = np.flatnonzero((rows[1:, :4] != rows[:-1, :4]).any(axis=1)) + 1
            held = rows[cuts[-1]:] if len(cuts) else rows
            yield from links_of(rows[:, 4], [0, *cuts.tolist()])
        if held is not None:
            yield from links_of(held[:, 4], [0, len(held)])

    def links_of(values, cuts):
        links = [x for i, j in zip(cuts, cuts[1:]) if j - i > 1 for x in connect(values[i:j], max_bits)]
        if links:
            a, b = np.array(links, dtype=object).T
            yield pa.RecordBatch.from_arrays([pa.array(a.tolist(), pa.int64()), pa.array(b.tolist(), pa.int64())], ["a", "b"])

    keys = ["c", "v", "lo", "hi"]
    members = members.select(*[F.col(k).cast("long").alias(k) for k in keys], "fp")
    return members.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """The id, ``fp`` and ``component_id`` of every row: the smallest id its near duplicates lead to."""
    rows = stage(fingerprints(docs, id_col, text_col, width), "fingerprints")
    texts = stage(rows.groupBy("fp").agg(F.min("id").alias("least")), "texts")
    groups = components(near_links(texts.select("fp"), max_bits))
    linked = texts.join(groups, texts.fp == groups.node, "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root"))
    least = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    return (rows.join(linked.join(least, "root").select("fp", "component_id"), "fp")
                .select(F.col("id").alias(id_col), "fp", "component_id"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id.

    Rows without an id can't be told apart and stay.
    """
    gone = (near_duplicates(docs, id_col, text_col, **options)
            .where(F.col(id_col) != F.col("component_id")).select(F.col(id_col)).distinct())
    return docs.join(gone, id_col, "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates (3-word shingles, 3 bits)."""
    return near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
