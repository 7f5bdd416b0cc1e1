r"""Byte strings that an earlier document already has.

Every string of ``length`` bytes is named by the smallest hash among the
short grams in it, its anchor, so equal strings have equal anchors.  First
the anchors that recur are found.  Then each is sent, with the strings it
names, to the place of its hash; there the strings are sorted as suffixes,
equal ones stand side by side, and all but those of the document with the
smallest id are marked.  Copies of a whole surrounding, such as those in copied
texts, are settled before the sort.  Marked bytes are cut from the texts.

Defined results: a null text is an empty one; a text shorter than ``length``
loses nothing; rows that repeat an id don't remove each other's strings; rows
without an id count as last; extra columns pass through.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carenet.llm.passages import numbered
from carenet.llm.recurring import (CANDIDATE_BITS, SPREAD, addressed_together, by_document, cells_of, covered, pack,
                                     partitions_for, recurring, rolling, unpack)
from carenet.llm.storage import read_table, stage
from carenet.llm.suffixes import VALUES, Suffixes

GRAM = 24
SENT = 1 << 17  # strings' surroundings packed together
LAST = 2 ** 63 - 1
RUN = 256  # a run of strings is one number: its first string times this, plus how many follow on that


def sliding(pick, x: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        x = pick(x[:-step], x[step:])
        have += step
    return x


def anchors(text: str | None, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all grams, the smallest in each string of ``length`` bytes, and where those smallest stand."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    if len(data) < length:
        none = np.zeros(0, np.uint64)
        return none, none, np.zeros(0, np.int64)
    grams, width = rolling(VALUES[data], GRAM), length - GRAM + 1
    least = sliding(np.minimum, grams, width)
    edge = np.zeros(width - 1, np.uint64)
    named = sliding(np.maximum, np.concatenate([edge, least, edge]), width)
    return grams, least, np.flatnonzero(named == grams)


def anchor_seeds(length: int):
    def seeds(text, _):
        grams, _, at = anchors(text, length)
        return grams[at], at, np.ones(len(at), bool)
    return seeds


def _surroundings(length: int, buckets: int):
    """Packs of (hash, first string, strings, distance to the anchor, document) with the bytes around recurring anchors."""
    def strings(text, found):
        grams, least, _ = anchors(text, length)
        at, width = cells_of(found), length - GRAM + 1
        starts = at[:, None] - np.arange(width)[::-1]
        own = (starts >= 0) & (starts < len(least))
        own &= least[np.clip(starts, 0, max(len(least) - 1, 0))] == grams[at][:, None]
        n = own.sum(axis=1)
        return grams[at], starts[np.arange(len(at)), own.argmax(axis=1)], n, at

    def flush(docs):
        hashes, first, n, at, owner, bodies = [], [], [], [], [], []
        seen: dict[tuple[int, bytes], int] = {}
        settled = []
        # The smallest id comes first; later documents of the pack with the same surroundings are settled here.
        for k, (_, place, text, found) in enumerate(sorted(docs, key=lambda d: d[1])):
            data = text.encode()
            for h, s, m, p in zip(*(x.tolist() for x in strings(text, found))):
                if not m:
                    continue
                body = data[s:s + m + length - 1]
                earlier = seen.setdefault((h, body), place)
                if earlier < place:
                    settled.append((k, s, m))
                else:
                    hashes.append(h), first.append(s), n.append(m), at.append(p - s), owner.append(k), bodies.append(body)
        docs = sorted(docs, key=lambda d: d[1])
        rids, places = np.array([d[0] for d in docs], np.int64), np.array([d[1] for d in docs], np.int64)
        rows = []
        if settled:
            k, s, m = np.array(settled).T
            rows.append((-1, pack(rids[k], s.astype(np.uint32), m.astype(np.uint8))))
        hashes, first, n, at, owner = (np.array(c, t) for c, t in zip(
            (hashes, first, n, at, owner), (np.uint64, np.uint32, np.uint8, np.uint8, np.int64)))
        bucket = (hashes % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
            if len(part):
                own = owner[part]
                rows.append((int(bucket[part[0]]), pack(
                    hashes[part], first[part], n[part], at[part], rids[own], places[own],
                    np.frombuffer(b"".join(bodies[i] for i in part.tolist()), np.uint8))))
        return pa.RecordBatch.from_arrays([pa.array([b for b, _ in rows], pa.int64()), pa.array([v for _, v in rows], pa.binary())], ["bucket", "strings"])

    def run(batches):
        docs, size = [], 0
        for batch in batches:
            for rid, place, text, found in zip(*batch.columns):
                docs.append((rid.as_py(), place.as_py(), text.as_py() or "", found.as_py()))
                size += len(docs[-1][2])
                if size > SENT * 64:
                    yield flush(docs)
                    docs, size = [], 0
        if docs:
            yield flush(docs)

    return run


def later_strings(hashes, n, at, places, bodies, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Strings (piece, number in the piece) that a document with a smaller place has as well."""
    begins = np.cumsum(np.append(0, n[:-1] + length - 1))
    piece = np.repeat(np.arange(len(n)), n)
    number = np.arange(len(piece)) - np.repeat(np.cumsum(n) - n, n)
    starts, distance = begins[piece] + number, at[piece] - number
    text = Suffixes(bodies, length)
    # Strings with one anchor at one distance and the same first bytes are sorted on.
    keys = text.leading(starts), distance, hashes[piece]
    order = np.lexsort((places[piece], *keys))
    new = np.append(True, np.any([np.diff(k[order]) != 0 for k in keys], axis=0))
    several = ~(new & np.append(new[1:], True))
    order, groups = order[several], np.cumsum(new)[several]
    order = order[text.order(starts[order], groups)]  # equal strings stay in the order of places
    piece, number, starts = (x[order] for x in (piece, number, starts))
    equal = np.append(False, groups[1:] == groups[:-1])[:len(order)]
    equal[equal] = text.equal(starts[equal], starts[np.flatnonzero(equal) - 1])
    head = np.maximum.accumulate(np.where(equal, 0, np.arange(len(equal))))
    later = places[piece] > places[piece[head]]
    return piece[later], number[later]


def same_surroundings(hashes, n, at, places, begins, bodies, length: int) -> np.ndarray:
    """Pieces whose bytes another piece with a smaller place has in full."""
    sizes = n + length - 1
    text = Suffixes(bodies, int(sizes.max()))
    whole = text.whole(begins, sizes)
    order = np.lexsort((places, at, n, whole, hashes))
    keys = np.stack([hashes, whole, n.astype(np.uint64), at.astype(np.uint64)])[:, order]
    new = np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))
    head = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    later = np.flatnonzero(places[order] > places[head])
    mine, first = order[later], head[later]
    for k in range(int(sizes.max())):  # byte for byte
        same = (k >= sizes[mine]) | (text.buffer[begins[mine] + np.minimum(k, sizes[mine] - 1)] == text.buffer[begins[first] + np.minimum(k, sizes[mine] - 1)])
        if not same.all():
            mine, first = mine[same], first[same]
    out = np.zeros(len(n), bool)
    out[mine] = True
    return out


def _marks(length: int):
    """Documents and the starts of strings to cut there, from packs sorted by bucket."""
    def strings(rids, first, n):
        return rids, first * RUN + n - 1

    def settle(packs):
        hashes, first, n, at, rids, places, bodies = (np.concatenate(c) for c in zip(*packs))
        first, n, at = first.astype(np.int64), n.astype(np.int64), at.astype(np.int64)
        begins = np.cumsum(np.append(0, n[:-1] + length - 1))
        order = np.argsort(hashes, kind="stable")
        ordered = hashes[order]
        # Whole groups of one hash, some 10,000 pieces at a time.
        ends = np.append(np.flatnonzero(ordered[1:] != ordered[:-1]) + 1, len(order))
        start = 0
        for end in ends[np.append(np.diff(ends // 10_000) > 0, True)].tolist():
            part = order[start:end]
            start = end
            sizes = n[part] + length - 1
            spots = np.repeat(begins[part] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
            body = bodies[spots]
            known = same_surroundings(hashes[part], n[part], at[part], places[part], np.cumsum(sizes) - sizes, body, length)
            if known.any():
                yield strings(rids[part][known], first[part][known], n[part][known])
            body, part = body[np.repeat(~known, sizes)], part[~known]
            piece, number = later_strings(hashes[part], n[part], at[part], places[part], body, length)
            if len(piece):
                in_text = np.lexsort((number, piece))
                piece, number = piece[in_text], number[in_text]
                head = np.flatnonzero(np.append(True, (piece[1:] != piece[:-1]) | (number[1:] != number[:-1] + 1)))
                yield strings(rids[part][piece[head]], first[part][piece[head]] + number[head], np.diff(np.append(head, len(piece))))

    def run(batches):
        now, packs = None, []
        for batch in batches:
            for bucket, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                columns = unpack(value.as_py())
                if bucket < 0:
                    rids, first, n = columns
                    yield strings(rids, first.astype(np.int64), n.astype(np.int64))
                    continue
                if bucket != now and packs:
                    yield from settle(packs)
                    packs = []
                now = bucket
                packs.append(columns)
        if packs:
            yield from settle(packs)

    return run


def remove_earlier_strings(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``), ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the bytes that stay)."""
    rows = numbered(docs, text_col).withColumn("place", F.coalesce(F.col(f"row.`{id_col}`").cast("long"), F.lit(LAST)))
    texts = rows.select("rid", "place", "text")
    partitions = partitions_for(texts)
    found = stage(recurring(texts.withColumn("extra", F.lit(None).cast("binary")), anchor_seeds(length), partitions, CANDIDATE_BITS), "anchors")
    strings = texts.join(found, "rid").mapInArrow(_surroundings(length, partitions * SPREAD), "bucket long, strings binary")
    spread = F.when(F.col("bucket") < 0, F.xxhash64("strings")).otherwise(F.col("bucket"))
    settle = _marks(length)
    marks = by_document(strings.repartition(partitions, spread).sortWithinPartitions("bucket").mapInArrow(
        lambda batches: addressed_together(settle(batches), partitions), "bucket long, pieces binary"), partitions)
    schema = T.StructType([rows.schema["row"], *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")),
                           T.StructField("kept", T.BinaryType())])

    def cut(batches):
        for batch in batches:
            out = []
            for text, runs in zip(batch["text"], batch["extra"]):
                data, runs = np.frombuffer((text.as_py() or "").encode(), np.uint8), cells_of(runs.as_py())
                gone = covered(runs // RUN, runs % RUN + length, len(data))
                out.append((len(data), int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)), data[~gone].tobytes()))
            yield pa.RecordBatch.from_arrays([batch["row"], *(pa.array(c, f.dataType.typeName() == "binary" and pa.binary() or pa.int64())
                                                              for c, f in zip(zip(*out), schema.fields[1:]))], schema.names)

    return rows.select("row", "rid").join(stage(marks, "marks"), "rid", "left").select("row", F.col(f"row.`{text_col}`").alias("text"), "extra").mapInArrow(cut, schema)


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, those in strings of 50 bytes that an earlier document has, and what is left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_earlier_strings(docs).select(F.col("row.doc_id").alias("doc_id"), "n_bytes", "n_removed", "n_spans",
                                               F.sha2("kept", 256).alias("kept_sha256"))
