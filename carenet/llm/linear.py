"""Sparse linear classifiers over hashed text features.

Features are counted in tasks; only a bounded sample of labelled rows and a
table of at most ``2 ** BITS`` document frequencies reach the driver, which
fits the weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 14
PIECE = 1 << 20
MIX = np.uint32(0x9E3779B1)
LOGS = 1 + np.log(np.arange(1, 1 << 12, dtype=np.float32))


def ngram_counts(text: str, sizes: tuple[int, ...] = (1, 2, 3)) -> np.ndarray:
    """How often each hashed character n-gram occurs in the lower-cased text."""
    counts = np.zeros(2 ** BITS, np.int64)
    for start in range(0, len(text), PIECE):
        piece = text[start:start + PIECE + max(sizes) - 1].lower()
        codes = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
        value = codes * MIX
        for n in range(1, max(sizes) + 1):
            if n > 1:
                value = value[:-1] * MIX + codes[n - 1:] if len(value) else value
            if n in sizes:
                own = (value[:PIECE] * MIX) >> np.uint32(32 - BITS)
                counts += np.bincount(own, minlength=2 ** BITS)
    return counts


def document_frequencies(docs: DataFrame, text_col: str, features) -> tuple[int, np.ndarray]:
    """The number of rows, and for each feature the rows that have it, over all of ``docs``."""
    def run(batches):
        n, seen = 0, np.zeros(2 ** BITS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                seen += features(text.as_py() or "") > 0
                n += 1
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(seen[at], n))], ["feature", "n"])

    rows = docs.select(text_col).mapInArrow(run, "feature long, n long").groupBy("feature").agg(F.sum("n")).collect()
    found = dict(map(tuple, rows))
    n = found.pop(-1, 0)
    out = np.zeros(2 ** BITS)
    out[list(found)] = list(found.values())
    return n, out


def tf_idf(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The features present and their values, of length 1 together."""
    at = np.flatnonzero(counts)
    values = LOGS[np.minimum(counts[at], len(LOGS)) - 1] * idf[at]
    return at.astype(np.int32), values / np.float32(max(np.sqrt(values @ values), 1e-9))


def sampled(rows: DataFrame, n: int, limit: int) -> DataFrame:
    """A seeded sample that holds about ``limit`` of the ``n`` rows, and never more than twice that."""
    return rows.sample(min(1.0, limit / max(n, 1)), seed=17).limit(2 * limit)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(examples: list[tuple[np.ndarray, np.ndarray, np.ndarray]], classes: int, epochs: int = 4, alpha: float = 0.5,
        beta: float = 1.0, l1: float = 1e-3, l2: float = 1e-3, seed: int = 0) -> np.ndarray:
    """Multinomial logistic regression by follow-the-regularised-leader with elastic-net penalties.

    Examples are (features, values, target distribution).  The last row of
    the weights is the bias.
    """
    z, n = np.zeros((2 ** BITS + 1, classes)), np.zeros((2 ** BITS + 1, classes))

    def weights(at):
        lean = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) <= l1, 0.0, lean / ((beta + np.sqrt(n[at])) / alpha + l2))

    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for k in rng.permutation(len(examples)):
            at, x, y = examples[k]
            at, x = np.append(at, 2 ** BITS), np.append(x, 1.0)
            w = weights(at)
            slope = np.outer(x, softmax(x @ w) - y)
            z[at] += slope - (np.sqrt(n[at] + slope ** 2) - np.sqrt(n[at])) / alpha * w
            n[at] += slope ** 2
    return weights(slice(None))


def logits(weights: np.ndarray, at: np.ndarray, x: np.ndarray) -> np.ndarray:
    return x @ weights[at] + weights[-1]


def temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which held-out labels are likeliest.

    One more error than was seen is allowed for, so that a model without any
    on few rows doesn't claim certainty.
    """
    if not len(scores) or scores.shape[1] < 2:
        return 1.0
    doubt = 1 / (len(scores) + 2)
    target = np.full(scores.shape, doubt / (scores.shape[1] - 1))
    target[np.arange(len(labels)), labels] = 1 - doubt
    return float(min(np.geomspace(0.02, 20, 80), key=lambda t: -(target * np.log(softmax(scores / t) + 1e-12)).sum()))


def remainder(id_col: str, by: int) -> Column:
    """CRC32 of the id as text, modulo ``by``: a stable split of rows; a null id counts as empty."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % by
