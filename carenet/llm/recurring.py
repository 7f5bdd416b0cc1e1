"""Find hashed pieces of texts that occur more than once in a corpus.

A *seeder* names the pieces of a text: their 64-bit hashes, the cells they
lie in, and whether each is filed as a reference.  A piece recurs if another
piece anywhere has its hash and at least one of the two is a reference.

Tasks pack the pieces of many documents into one row per hash bucket, so the
shuffle carries some 6 to 10 bytes a piece.  Pieces that recur inside a task's
own documents are settled there and only one of them is sent on: a passage
that a third of all documents share meets in its bucket as one piece per
pack.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACK = 1 << 20  # pieces packed together
PARTITION_BYTES = 16 << 20  # of text, whose pieces meet in one partition
SPREAD = 4  # buckets in a partition
CANDIDATE_BITS = 40  # of a hash within its bucket; pieces that only seem to recur are found out later
ODD = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(ODD), -1, 2**64))
Seeder = Callable[[object, object], tuple[np.ndarray, np.ndarray, np.ndarray]]


KEPT_POWERS = 1 << 18


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the polynomial's base and of its inverse; those that most texts need are kept."""
    if n > KEPT_POWERS:
        return tuple(np.cumprod(np.append(np.uint64(1), np.full(n - 1, x))) for x in (ODD, INVERSE))
    up, down = _first_powers()
    return up[:n], down[:n]


@lru_cache(1)
def _first_powers() -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(KEPT_POWERS - 1, x))) for x in (ODD, INVERSE))


def rolling(values: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` values (random 64-bit numbers), from prefix sums of a polynomial."""
    if len(values) < width:
        return values[:0]
    up, down = powers(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up, out=sums[1:])
    runs = (sums[width:] - sums[:-width]) * down[:len(values) - width + 1]
    return mixed(runs)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def pack(*columns: np.ndarray) -> bytes:
    """Columns as one compressed value; whole numbers that rise slowly take little room."""
    return pickle.dumps([(c.dtype.str, zstandard.compress(np.ascontiguousarray(c).view(np.uint8).reshape(len(c), c.itemsize).T.tobytes(), 1))
                         for c in columns])


def unpack(value: bytes) -> list[np.ndarray]:
    out = []
    for kind, body in pickle.loads(value):
        size = np.dtype(kind).itemsize
        raw = np.frombuffer(zstandard.decompress(body), np.uint8)
        out.append(np.ascontiguousarray(raw.reshape(size, -1).T).reshape(-1).view(kind))
    return out


def shared(hashes: np.ndarray, fixed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which pieces recur among these, and one piece of each hash (a reference if there is one)."""
    order = np.lexsort((~fixed, hashes))
    ordered = hashes[order]
    first = np.append(True, ordered[1:] != ordered[:-1])
    group = np.cumsum(first) - 1
    several = np.bincount(group)[group] > 1
    recurs = np.zeros(len(hashes), bool)
    recurs[order] = several & fixed[order][np.flatnonzero(first)][group]
    return recurs, order[first]


def _packs(seeder: Seeder, buckets: int, bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def flush(ids, parts):
        owner = np.repeat(np.arange(len(parts), dtype=np.uint32), [len(p[0]) for p in parts])
        hashes, cells, fixed = (np.concatenate([p[k] for p in parts]) for k in range(3))
        recurs, kept = shared(hashes, fixed)
        sent = np.zeros(len(hashes), np.uint8)
        sent[kept] = 1
        # Settled pieces need no hash; they ride along with any bucket.
        keep = np.flatnonzero((sent == 1) | recurs)
        keep = keep[np.argsort(np.where(sent[keep] == 1, hashes[keep] % np.uint64(buckets), owner[keep] % buckets), kind="stable")]
        bucket = np.where(sent[keep] == 1, hashes[keep] % np.uint64(buckets), owner[keep] % buckets).astype(np.int64)
        cuts = np.flatnonzero(np.diff(bucket)) + 1
        made = []
        for rows in np.split(keep, cuts):
            own, local = np.unique(owner[rows], return_inverse=True)
            flags = sent[rows] + 2 * recurs[rows].astype(np.uint8) + 4 * fixed[rows].astype(np.uint8)
            made.append(pack(ids[own], local.astype(np.uint16 if len(own) < 65536 else np.uint32), cells[rows].astype(np.uint32), flags,
                             hashes[rows][sent[rows] == 1] >> np.uint64(64 - bits)))
        return pa.RecordBatch.from_arrays([pa.array(bucket[np.append(0, cuts)].astype(np.int64)), pa.array(made, pa.binary())], ["bucket", "pieces"])

    def run(batches):
        ids, parts, size = [], [], 0
        for batch in batches:
            for key, text, extra in zip(*batch.columns):
                part = seeder(text.as_py(), extra.as_py())
                if len(part[0]):
                    ids.append(key.as_py())
                    parts.append(part)
                    size += len(part[0])
                if size > PACK:
                    yield flush(np.array(ids), parts)
                    ids, parts, size = [], [], 0
        if size:
            yield flush(np.array(ids), parts)

    return run


def distinct_pairs(ids: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of document and cell in order, each once."""
    order = np.lexsort((cells, ids))
    ids, cells = ids[order], cells[order]
    new = np.append(True, (ids[1:] != ids[:-1]) | (cells[1:] != cells[:-1]))
    return ids[new], cells[new]


def addressed(ids: np.ndarray, cells: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Answers for documents as one pack for each bucket of document ids."""
    ids, cells = distinct_pairs(ids, cells)
    bucket = ids % buckets
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    packs = [pack(ids[part], cells[part]) for part in np.split(order, cuts)]
    return pa.RecordBatch.from_arrays([pa.array(bucket[np.append(0, cuts)]), pa.array(packs, pa.binary())], ["bucket", "pieces"])


def addressed_together(answers: Iterator[tuple[np.ndarray, np.ndarray]], buckets: int) -> Iterator[pa.RecordBatch]:
    """:func:`addressed` for all answers of a task at once, or as many as :data:`PACK`."""
    held, size = [], 0
    for ids, cells in answers:
        held.append((ids, cells))
        size += len(ids)
        if size > PACK:
            yield addressed(*(np.concatenate(c) for c in zip(*held)), buckets)
            held, size = [], 0
    if size:
        yield addressed(*(np.concatenate(c) for c in zip(*held)), buckets)


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document with all its cells, from answers sorted by bucket."""
    def told(packs):
        ids, cells = distinct_pairs(*(np.concatenate(c) for c in zip(*packs)))
        cuts = np.flatnonzero(np.diff(ids)) + 1
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[np.append(0, cuts)]), pa.array([pack(c) for c in np.split(cells, cuts)], pa.binary())], ["rid", "extra"])

    now, packs = None, []
    for batch in batches:
        for bucket, pieces in zip(batch.column(0).to_pylist(), batch.column(1)):
            if bucket != now and packs:
                yield told(packs)
                packs = []
            now = bucket
            packs.append(unpack(pieces.as_py()))
    if packs:
        yield told(packs)


def by_document(answers: DataFrame, partitions: int) -> DataFrame:
    """``rid`` and ``extra`` (its cells, packed) from packs of answers."""
    return answers.repartition(partitions, "bucket").sortWithinPartitions("bucket").mapInArrow(_gather, "rid long, extra binary")


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Documents and cells of the recurring pieces in packs sorted by bucket."""
    def settle(packs):
        ids = np.concatenate([p[0] for p in packs])
        starts = np.cumsum([0, *(len(p[0]) for p in packs[:-1])])
        owner = np.concatenate([p[1].astype(np.int64) + s for p, s in zip(packs, starts)])
        cells, flags, hashes = (np.concatenate([p[k] for p in packs]) for k in (2, 3, 4))
        found = (flags & 2) > 0
        sent = np.flatnonzero(flags & 1)
        found[sent] |= shared(hashes, (flags[sent] & 4) > 0)[0]
        return ids[owner[found]], cells[found].astype(np.int64)

    now, packs = None, []
    for batch in batches:
        for bucket, pieces in zip(batch.column(0).to_pylist(), batch.column(1)):
            if bucket != now and packs:
                yield settle(packs)
                packs = []
            now = bucket
            packs.append(unpack(pieces.as_py()))
    if packs:
        yield settle(packs)


def partitions_for(texts: DataFrame) -> int:
    """Partitions of the exchanges: one for each :data:`PARTITION_BYTES` of ``text``, so what a task holds doesn't grow with the corpus."""
    return 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PARTITION_BYTES


def recurring(rows: DataFrame, seeder: Seeder, partitions: int, bits: int = 64) -> DataFrame:
    """``rid`` and ``extra`` (packed cells) of documents where pieces recur.

    ``rows`` has ``rid`` (a long), ``text`` and ``extra``, which the seeder
    gets.  Each partition settles :data:`SPREAD` buckets of hashes, one after the other.  Of each
    hash, ``bits`` are sent: fewer save room where a later step compares the
    pieces found once more.
    """
    packs = rows.select("rid", "text", "extra").mapInArrow(_packs(seeder, partitions * SPREAD, bits), "bucket long, pieces binary")
    met = packs.repartition(partitions, "bucket").sortWithinPartitions("bucket").mapInArrow(
        lambda batches: addressed_together(_meet(batches), partitions), "bucket long, pieces binary")
    return by_document(met, partitions)


def cells_of(packed: bytes | None) -> np.ndarray:
    """A document's cells, in order."""
    return unpack(packed)[0].astype(np.int64) if packed else np.zeros(0, np.int64)


def covered(starts: np.ndarray, width: int | np.ndarray, length: int) -> np.ndarray:
    """Which of ``length`` places lie in a run of ``width`` (one for all, or one each) from one of ``starts``."""
    steps = np.zeros(length + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + width, length), -1)
    return np.cumsum(steps[:-1]) > 0
