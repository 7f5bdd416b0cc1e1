r"""The best documents for each item of a query set, ranked by the words they share.

A document's score for an item sums, over the item's terms, the term's weight
(rarer is higher) times a factor that grows with its occurrences and falls with
the document's length.

The documents are read once and packed into blocks that hold only terms of the
query set.  In a block each item groups the documents by their mask: which of
its terms they have, one bit a term.  No document can score more than the
largest shares of the terms in its mask add up to, so masks are evaluated from
the highest such sum down, until no other can reach the best ones found.  What
a task has found so far goes on to its next block.

The query set may be large: it is read in blocks of about ``block_bytes``, and
only one of them, its terms and their frequencies are in memory at a time.

Defined results: a null text has no terms; rows that repeat are documents of
their own, and of equal scores the smallest id comes first, null last; equal
items count once; items without terms, or empty tables, give no rows; other
columns play no part.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carenet.llm.decontaminate import NORMAL, normal_words
from carenet.llm.storage import read_table, stage
from carenet.llm.words import word_pieces

BLOCK_DOCS, BLOCK_TERMS = 1 << 14, 1 << 20
BITS = 63
NULL_ID = np.iinfo(np.int64).max
PACKED = ("ids array<bigint>, lengths array<bigint>, sizes array<bigint>, terms array<bigint>, times array<bigint>, "
          "held array<bigint>, holders array<bigint>, n_docs bigint, n_terms bigint")


def item_blocks(items: DataFrame, block_bytes: int) -> Iterator[list]:
    """Distinct (item_id, text) rows, some ``block_bytes`` of text at a time."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    for k in range(blocks):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).distinct().collect()


def pack(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Blocks of documents (``id``, ``text``) that have terms in ``numbers``.

    ``ids``, ``lengths`` (all terms) and ``sizes`` have an entry per document;
    ``terms`` and ``times`` one per document and term, documents in order;
    ``held`` and ``holders`` count documents per term.  ``n_docs`` and
    ``n_terms`` count all documents with terms, packed or not.
    """
    def row(packed, n_docs, n_terms):
        held, holders = np.unique(np.array(packed[3], np.int64), return_counts=True)
        columns = [*packed, held, holders]
        return pa.RecordBatch.from_arrays([*[pa.array([c], pa.list_(pa.int64())) for c in columns], pa.array([n_docs]), pa.array([n_terms])],
                                          [field.split()[0] for field in PACKED.split(", ")])

    def run(batches):
        packed, n_docs, n_terms = [[], [], [], [], []], 0, 0
        for batch in batches:
            for doc, text in zip(batch["id"], batch["text"]):
                length, times = 0, Counter()
                for words in word_pieces((text.as_py() or "").encode().translate(NORMAL)):
                    length += len(words)
                    times.update(filter(None, map(numbers.get, words)))
                n_docs += length > 0
                n_terms += length
                if times:
                    for column, value in zip(packed, (doc.as_py(), length, len(times))):
                        column.append(value)
                    packed[3].extend(times)
                    packed[4].extend(times.values())
                if len(packed[0]) >= BLOCK_DOCS or len(packed[3]) >= BLOCK_TERMS:
                    yield row(packed, n_docs, n_terms)
                    packed, n_docs, n_terms = [[], [], [], [], []], 0, 0
        yield row(packed, n_docs, n_terms)

    return docs.mapInArrow(run, PACKED)


class Block:
    """Packed documents with what each of their terms adds to a score."""

    def __init__(self, row: dict, weights: np.ndarray, n_docs: int, n_terms: int):
        self.ids, lengths, self.sizes, self.terms, times = (row[c] for c in ("ids", "lengths", "sizes", "terms", "times"))
        self.first = np.cumsum(self.sizes) - self.sizes
        damping = 10 + 90 * lengths * n_docs // n_terms
        self.shares = weights[self.terms] * (10**9 * times // (1000 * times + 8 * np.repeat(damping, self.sizes)))
        order = np.argsort(self.terms, kind="stable")
        self.owners = np.repeat(np.arange(len(self.ids)), self.sizes)[order]
        self.cuts = np.searchsorted(self.terms[order], np.arange(len(weights) + 1))
        self.most = np.zeros(len(weights), np.int64)
        np.maximum.at(self.most, self.terms, self.shares)

    def masks(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each document the number of its mask, and for each mask the most that a document with it can score."""
        mask, most = np.zeros(len(self.ids), np.int64), np.zeros(1, np.int64)
        for at in range(0, len(wanted), BITS):
            part = wanted[at:at + BITS]
            bits = np.zeros(len(self.ids), np.int64)
            for k, term in enumerate(part):
                bits[self.owners[self.cuts[term]:self.cuts[term + 1]]] |= 1 << k
            kinds, bits = np.unique(bits, return_inverse=True)
            added = sum((kinds >> k & 1) * self.most[term] for k, term in enumerate(part))
            both, mask = np.unique(mask * len(kinds) + bits, return_inverse=True)
            most = most[both // len(kinds)] + added[both % len(kinds)]
        return mask, most

    def scores(self, docs: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """Exact scores of ``docs``; ``chosen`` is true for the item's terms."""
        sizes = self.sizes[docs]
        cuts = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self.first[docs] - cuts, sizes)
        return np.add.reduceat(np.where(chosen[self.terms[at]], self.shares[at], 0), cuts)


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    first = np.lexsort((ids, -scores))[:k]
    return scores[first], ids[first]


def improve(best: tuple[np.ndarray, np.ndarray], block: Block, wanted: np.ndarray, k: int, at_once: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """``best`` (scores, ids) with the documents of ``block`` that belong there."""
    mask, most = block.masks(wanted)
    chosen = np.zeros(len(block.most), bool)
    chosen[wanted] = True
    order = np.argsort(-most, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    docs = np.argsort(place[mask], kind="stable")
    ends = np.cumsum(np.bincount(place[mask], minlength=len(order)))
    done, n = 0, 0
    while n < len(order) and (limit := most[order[n]]) > 0 and (len(best[0]) < k or limit >= best[0][-1]):
        # The next masks with some ``at_once`` documents together, whole masks only.
        n = min(len(order), max(n + 1, int(np.searchsorted(ends, done + at_once, side="right"))))
        some, done = docs[done:ends[n - 1]], ends[n - 1]
        scores = block.scores(some, chosen)
        good = scores > 0
        best = best_of(np.concatenate([best[0], scores[good]]), np.concatenate([best[1], block.ids[some[good]]]), k)
    return best


def rank_blocks(blocks: DataFrame, items: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The ``k`` best documents of each task for each item: ``item`` (its position in ``items``), ``doc_id``, ``score``."""
    def run(batches):
        nothing = np.zeros(0, np.int64)
        best = [(nothing, nothing)] * len(items)
        for batch in batches:
            for r in range(batch.num_rows):
                row = {c: batch[c][r].values.fill_null(NULL_ID).to_numpy(zero_copy_only=False) for c in ("ids", "lengths", "sizes", "terms", "times")}
                if len(row["ids"]):
                    block = Block(row, weights, n_docs, n_terms)
                    best = [improve(b, block, wanted, k) for b, wanted in zip(best, items)]
        scores, ids = (np.concatenate([nothing, *column]) for column in ([b[0] for b in best], [b[1] for b in best]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(items)), np.array([len(b[0]) for b in best], np.int64))), pa.array(ids, mask=ids == NULL_ID),
             pa.array(scores)], ["item", "doc_id", "score"])

    return blocks.select("ids", "lengths", "sizes", "terms", "times").mapInArrow(run, "item bigint, doc_id bigint, score bigint")


def top_documents(docs: DataFrame, benchmark: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text", block_bytes: int = 1 << 20) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` best documents of each item; ids of documents are whole numbers."""
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text"))
    best = Window.orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    found = []
    for rows in item_blocks(items, block_bytes):
        terms = [sorted(set(normal_words(row.text))) for row in rows]
        numbers = {term: k + 1 for k, term in enumerate(sorted(set().union(*terms)))}
        blocks = stage(pack(docs, numbers), "packed-terms")
        n_docs, n_terms = blocks.agg(F.sum("n_docs"), F.sum("n_terms")).first()
        holders = (blocks.select(F.explode(F.arrays_zip("held", "holders")).alias("t")).groupBy("t.held").agg(F.sum("t.holders").alias("n")))
        weights = np.zeros(len(numbers) + 1, np.int64)
        for term, n in holders.toLocalIterator():  # at most the terms of this block of items
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
        wanted = [np.array([numbers[t] for t in of_item], np.int64) for of_item in terms]
        top = rank_blocks(blocks, wanted, weights, n_docs or 0, n_terms or 1, k)
        # Slices first, so that no item's rows of all tasks meet in one task.
        for keys in (["item", F.pmod("doc_id", F.lit(64))], ["item"]):
            top = top.withColumn("rank", F.row_number().over(best.partitionBy(*keys))).where(F.col("rank") <= k)
        names = spark.createDataFrame([(n, row.item_id) for n, row in enumerate(rows)], f"item bigint, item_id {items.schema['item_id'].dataType.simpleString()}")
        found.append(stage(top.join(names, "item").select("item_id", "rank", "doc_id", "score"), "top-documents"))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return top_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
