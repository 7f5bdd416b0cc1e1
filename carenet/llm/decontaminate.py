r"""Find and remove passages of benchmark items in training documents.

Items are normalised to words (A-Z lower-cased; runs of digits, letters and
characters beyond ASCII) and put into a generalised suffix automaton.  The
words of each document stream through it, which tracks the longest run that
ends at each word and occurs in an item.  A word is hit when it lies in a run
of at least ``window`` words of an item, or in an occurrence of a whole item
that is shorter.

The items are a query set: they are dealt into blocks of about
``block_words`` words, each block becomes one automaton of bounded size, and
the documents pass the blocks one after the other, without a shuffle.  What
the blocks so far found is written in between, so only one block is in the
driver and in the tasks at a time.

Defined results: a null text, or an item without words, has none and matches
nothing; repeated items are found each by its own id; the words of an item
without id are hit, but it isn't listed among the items found; extra columns
pass through; with an empty benchmark no word is hit.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carenet.llm.automaton import SuffixAutomaton
from carenet.llm.storage import read_table, stage
from carenet.llm.words import PIECE, word_pieces

WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
NORMAL = bytes(c if chr(c).isalnum() or c >= 128 else 32 for c in range(128)).lower() + bytes(range(128, 256))


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(NORMAL).split()


def search(automaton: SuffixAutomaton, text: str | None, piece: int = PIECE) -> tuple[int, list[int], set[str]]:
    """The number of words, hit runs as [start, end, start, end, ...] in words, and the items found."""
    spans, found, before, tail = [], set(), 0, []
    for words in word_pieces((text or "").encode().translate(NORMAL), piece):
        # Words that the last piece ended with are read again, so a run can cross the cut.
        known = len(tail)
        words, before = tail + words, before - known
        for at, covered, items in automaton.hits(words):
            if at < known:
                continue
            start, end = before + at + 1 - covered, before + at + 1
            while spans and start <= spans[-1]:
                start = min(start, spans[-2])
                del spans[-2:]
            spans += [start, end]
            found.update(items)
        before += len(words)
        tail = words[-automaton.window:]
    return before, spans, {automaton.ids[k] for k in found} - {None}


def merge(spans: list[int]) -> list[int]:
    """Runs in order, touching ones joined."""
    out: list[int] = []
    for start, end in sorted(zip(spans[::2], spans[1::2])):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def cut(text: str | None, spans: list[int]) -> str | None:
    """``text`` without the runs of words in ``spans`` (what stands between their words goes too)."""
    if not len(spans):
        return text
    raw, kept, start, at = text.encode(), [], 0, iter(spans)
    first, last = next(at), next(at)
    for k, word in enumerate(WORD.finditer(raw)):
        if k == first:
            kept.append(raw[start:word.start()])
        if k == last - 1:
            start = word.end()
            first, last = next(at, -1), next(at, -1)
    return b"".join([*kept, raw[start:]]).decode()


def item_blocks(benchmark: DataFrame, id_col: str, text_col: str, block_words: int):
    """The items as lists of (id, words) with about ``block_words`` words each, and whether a list is the last."""
    items = benchmark.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // (6 * block_words)  # some 6 bytes a word
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k)
        yield [(r.id, normal_words(r.text)) for r in rows.toLocalIterator()], k == blocks - 1


def with_texts(rows: pa.StructArray, column: str, texts: list[str | None]) -> pa.StructArray:
    """``rows`` with other texts in ``column``."""
    kinds = list(rows.type)
    values = [pa.array(texts, kind.type) if kind.name == column else rows.field(k) for k, kind in enumerate(kinds)]
    return pa.StructArray.from_arrays(values, fields=kinds)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "item_id",
                  text_col: str = "text", block_words: int = 100_000, max_share: float | None = None,
                  item_text_col: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``), ``n_words``, ``spans`` (hit runs in words) and ``items`` (ids found, sorted).

    With ``max_share`` the texts come without their hit runs, and documents
    with a larger share of their words hit don't come at all.
    """
    found = docs.select(F.struct("*").alias("row"), F.lit(0).cast("long").alias("n_words"),
                        F.array().cast("array<bigint>").alias("spans"), F.array().cast("array<string>").alias("items"))
    schema = found.schema

    def pass_block(items, last):
        def run(batches):
            automaton = SuffixAutomaton(items, window)
            for batch in batches:
                rows, n, spans, names, kept = batch.column(0), [], [], [], []
                for text, old, known in zip(rows.field(text_col), batch["spans"], batch["items"]):
                    words, new, ids = search(automaton, text.as_py())
                    n.append(words)
                    spans.append(merge(old.as_py() + new))
                    names.append(sorted(ids.union(known.as_py())))
                if last and max_share is not None:
                    kept = [sum(s[1::2]) - sum(s[::2]) <= words * max_share for s, words in zip(spans, n)]
                    rows = with_texts(rows, text_col, [cut(t.as_py(), s) if k else None for t, s, k in zip(rows.field(text_col), spans, kept)])
                out = pa.RecordBatch.from_arrays([rows, pa.array(n, pa.int64()), pa.array(spans, pa.list_(pa.int64())),
                                                  pa.array(names, pa.list_(pa.string()))], names=schema.names)
                yield out.filter(pa.array(kept, pa.bool_())) if kept else out
        return run

    for items, last in item_blocks(benchmark, id_col, item_text_col, block_words):
        found = found.mapInArrow(pass_block(items, last), schema)
        if not last:
            found = stage(found, "passages")
    return found


def hit_words() -> F.Column:
    """The number of words in ``spans``."""
    return F.aggregate(F.transform("spans", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)),
                       F.lit(0).cast("long"), lambda total, x: total + x)


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_share: float = 0.5,
                    text_col: str = "text") -> DataFrame:
    """``docs`` without the hit runs; a document with more than ``max_share`` of its words hit goes whole."""
    rest = find_passages(docs, benchmark, window, text_col=text_col, max_share=max_share)
    return rest.select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words inside passages of ten words of benchmark items, and the items found."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_passages(docs, read_table(spark, folder, "benchmark")).select(
        F.col("row.doc_id").alias("doc_id"), "n_words", hit_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hit_words() > 0).alias("contaminated"))
