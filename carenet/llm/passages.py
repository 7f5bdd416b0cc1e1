r"""Word passages that occur more than once anywhere in a corpus.

Two equal runs of ``window`` words both contain a whole reference block if
texts are cut into blocks of ``(window + 1) // 2`` words.  So the
non-overlapping blocks of all documents are indexed, every rolling window of
a block's length probes them, and each hit is extended: the full windows
around it are compared, and overlapping equal windows make up the maximal
repeats.

Defined results: words stand between ASCII white space; a null or empty text
has none; texts shorter than the window lose nothing; rows that repeat are
repeats of each other; extra columns pass through.

Full windows are compared by 64-bit hashes.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carenet.llm.recurring import CANDIDATE_BITS, cells_of, covered, partitions_for, recurring, rolling
from carenet.llm.storage import read_table, stage
from carenet.llm.words import word_pieces

CELL = 16  # words in a cell


def word_hashes(text: str | None) -> np.ndarray:
    words = chain.from_iterable(word_pieces((text or "").encode()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def block_seeds(window: int):
    """All windows of a block's length, with those on block borders as references."""
    block = (window + 1) // 2

    def seeds(text, _):
        words = word_hashes(text)
        hashes = rolling(words, block) if len(words) >= window else words[:0]
        at = np.arange(len(hashes))
        return hashes, at // CELL, at % block == 0
    return seeds


def window_seeds(window: int):
    """The full windows that contain a block found before."""
    block = (window + 1) // 2

    def seeds(text, found):
        hashes = rolling(word_hashes(text), window)
        first = cells_of(found) * CELL - (window - block)
        near = covered(np.maximum(first, 0), CELL + window - block, len(hashes)) if len(hashes) else np.zeros(0, bool)
        at = np.flatnonzero(near)
        return hashes[at], at, np.ones(len(at), bool)
    return seeds


def numbered(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` as ``row`` with ``rid``, a 64-bit hash of the row, and ``text``; rows that repeat share a hash."""
    plain = [F.col(f"`{c}`") for c, t in docs.dtypes if "map<" not in t]
    return docs.select(F.struct("*").alias("row"), F.xxhash64(*plain).alias("rid"), F.col(text_col).alias("text"))


def remove_repeats(docs: DataFrame, window: int = 35, text_col: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``), ``n_words``, ``n_removed`` and ``kept``.

    ``kept`` has the words outside every run of ``window`` words that also
    starts anywhere else, joined by single spaces.
    """
    rows = numbered(docs, text_col)
    texts = rows.select("rid", "text")
    partitions = partitions_for(texts)
    blocks = stage(recurring(texts.withColumn("extra", F.lit(None).cast("binary")), block_seeds(window), partitions, CANDIDATE_BITS), "blocks")
    windows = stage(recurring(texts.join(blocks, "rid"), window_seeds(window), partitions), "windows")
    schema = T.StructType([rows.schema["row"], T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
                           T.StructField("kept", T.StringType())])

    def cut(batches):
        for batch in batches:
            out = []
            for text, found in zip(batch["text"], batch["extra"]):
                words = (text.as_py() or "").encode().split()
                gone = covered(cells_of(found.as_py()), window, len(words))
                out.append((len(words), int(gone.sum()), b" ".join(w for w, g in zip(words, gone.tolist()) if not g).decode()))
            yield pa.RecordBatch.from_arrays([batch["row"], *(pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.string())))],
                                             schema.names)

    return rows.drop("text").join(windows, "rid", "left").select("row", F.col(f"row.`{text_col}`").alias("text"), "extra").mapInArrow(cut, schema)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those in passages of 35 words found elsewhere too, and what is left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs).select(F.col("row.doc_id").alias("doc_id"), "n_words", "n_removed",
                                       F.sha2("kept", 256).alias("kept_sha256"))
