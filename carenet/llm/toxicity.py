r"""Toxicity scores by weak supervision.

Many cheap voters (word lists and patterns) each mark some documents.  A
generative label model estimates how often each voter speaks on toxic and on
other documents, and which voters merely repeat each other, from the voters'
patterns over all documents, with known labels where there are any.  A linear
classifier over the words of a sample then scores every document, also ones no
voter marks.  It learns from labelled documents, whose known labels the model's
posterior softens a little, or from posteriors alone if none is labelled.

With V voters there are at most ``2 ** V`` patterns, so the counts that the
label model reads are bounded however many documents there are.

Defined results: a null text is an empty one and gets a score like any other;
rows that repeat get the same score; labels for unknown documents are
ignored and of several labels for one document the largest counts; extra
columns are not read.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carenet.llm import linear
from carenet.llm.storage import read_table

# Word lists, by what the words attack.  They are matched as whole words, in lower case.
LEXICONS = {
    "wits": "idiot idiots moron morons stupid dumb imbecile dimwit halfwit brainless idiota estúpido imbécil idiotin dumm débile",
    "worth": "worthless useless pathetic loser losers failure nobody nichtsnutz inútil minable",
    "standing": "clown clowns joke fool fools coward payaso feigling lâche bouffon",
    "filth": "trash garbage filth filthy vermin dreck abschaum basura ordure ordures",
    "disgust": "disgusting scum gross vile repulsive revolting sickening creep ekelhaft asqueroso dégoûtant",
    "hate": "hate despise loathe hasse odio déteste",
    "swearing": "damn crap bastard jerk ass arschloch scheiße mierda merde connard",
}
PATTERNS = {
    "threat": r"\b(?:i(?:'ll| will)|we(?:'ll| will)) (?:kill|hurt|find|destroy|end) you\b",
    "silencing": r"\bshut up\b|\bgo away\b|\bget lost\b|\bhalt die klappe\b|\bcállate\b|\btais-toi\b",
    "accusation": r"\byou(?:'re| are) (?:such )?an? \w+ (?:idiot|loser|clown|joke)\b|\byou people\b",
    "insistence": r"!{3,}|\?!|!\?",
}
# A pattern of words can only match a text that has all words of one of these sets.
NEEDED = {
    "threat": ["you kill", "you hurt", "you find", "you destroy", "you end"],
    "silencing": ["shut up", "go away", "get lost", "halt die klappe", "cállate", "tais toi"],
    "accusation": ["you idiot", "you loser", "you clown", "you joke", "you people"],
}
WORDS = re.compile(r"[^\W\d_]+")
SETS = [frozenset(words.split()) for words in LEXICONS.values()]
FORMS = [(re.compile(p), [frozenset(words.split()) for words in NEEDED.get(name, [""])]) for name, p in PATTERNS.items()]
VOTERS = [*LEXICONS, *PATTERNS, "several lists"]
PLACES = 2 ** linear.BITS - len(VOTERS)  # for hashed features; the votes come after them


def different_words(text: str, piece: int = 1 << 20) -> set[str]:
    """The words of a text in lower case; repeats go before the slower search for letters."""
    tokens, start = set(), 0
    while start < len(text):
        end = text.find(" ", start + piece) if len(text) - start > piece else -1
        end = len(text) if end < 0 else end
        tokens.update(text[start:end].split())
        start = end
    return set(WORDS.findall(" ".join(tokens)))


def votes(text: str, words: set[str]) -> int:
    """One bit per voter, for a text in lower case; the last voter speaks if two lists do."""
    marks = [not words.isdisjoint(s) for s in SETS]
    several = sum(marks) > 1
    marks += [any(n <= words for n in needed) and p.search(text) is not None for p, needed in FORMS] + [several]
    return sum(1 << k for k, mark in enumerate(marks) if mark)


@lru_cache(1 << 17)
def word_features(word: str) -> tuple[int, ...]:
    """The hashed word and its hashed beginnings; most words come up again in other texts."""
    so_far = zlib.crc32(word[:5].encode("utf-8", "replace"))
    parts = [so_far] if len(word) >= 5 else []
    for letter in word[5:7]:
        so_far = zlib.crc32(letter.encode("utf-8", "replace"), so_far)
        parts.append(so_far)
    parts.append(zlib.crc32(word[7:].encode("utf-8", "replace") + b"$", so_far))
    return tuple([p % PLACES for p in parts])


def features(text: str | None) -> tuple[int, np.ndarray, np.ndarray]:
    """The votes; hashed features with their values: the different words and their beginnings, and the votes.

    A beginning weighs more the more words share it, so forms of one root
    count together in any language.
    """
    text = (text or "").lower()
    words = different_words(text)
    bits = votes(text, words)
    at, counts = np.unique(np.fromiter(chain.from_iterable(map(word_features, words)), np.int32), return_counts=True)
    x = counts.astype(np.float32) ** 1.5
    x /= max(np.sqrt(x @ x), 1e-9)
    own = np.array([2 ** linear.BITS - 1 - k for k in range(len(VOTERS)) if bits >> k & 1], np.int32)
    return bits, np.append(at, own), np.append(x, np.ones(len(own), np.float32))


@dataclass
class LabelModel:
    """Chances that each voter speaks on other and on toxic documents, the weight of each voice, and the share of toxic ones."""

    speaks: np.ndarray  # (2, voters)
    weight: np.ndarray  # (voters,)
    share: float

    def posterior(self, marks: np.ndarray) -> np.ndarray:
        """The chance that documents with these votes (rows of 0 and 1) are toxic."""
        no, yes = self.speaks
        odds = marks * np.log(yes / no) + (1 - marks) * np.log((1 - yes) / (1 - no))
        return 1 / (1 + np.exp(-(np.log(self.share / (1 - self.share)) + odds @ self.weight)))


def fit_labels(marks: np.ndarray, counts: np.ndarray, known: np.ndarray, rounds: int = 50) -> LabelModel:
    """Expectation maximisation over vote patterns.

    ``known`` is 0, 1 or -1 (no label).  Voters that agree more than the
    label explains share one voice: each voice is divided by one plus its
    positive correlations with the others, measured within the labels.
    """
    voters = marks.shape[1]
    model = LabelModel(np.array([[0.02] * voters, [0.3] * voters]), np.ones(voters), 0.1)
    for _ in range(rounds):
        toxic = np.where(known >= 0, known, model.posterior(marks))
        chance = np.stack([1 - toxic, toxic]) * counts
        total = chance.sum(axis=1, keepdims=True)
        speaks = np.clip((chance @ marks + [[0.1], [0.5]]) / (total + 2), 1e-6, 1 - 1e-6)
        rest = [marks - s for s in speaks]
        shared = sum((r * c[:, None]).T @ r for r, c in zip(rest, chance))
        scale = np.sqrt(np.diag(shared)) + 1e-9
        together = np.clip(shared / np.outer(scale, scale), 0, 1)
        model = LabelModel(speaks, 1 / np.maximum(together.sum(axis=1), 1), float(np.clip(total[1, 0] / max(total.sum(), 1e-9), 1e-4, 0.9)))
    return model


def bits_to_marks(bits: np.ndarray) -> np.ndarray:
    return (np.asarray(bits, np.int64)[:, None] >> np.arange(len(VOTERS)) & 1).astype(float)


@dataclass
class ToxicityModel:
    labels: LabelModel
    weights: np.ndarray

    def score(self, at: np.ndarray, x: np.ndarray) -> float:
        return float(linear.softmax(linear.logits(self.weights, at, x))[1])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_rows: int = 8000) -> ToxicityModel:
    """A model from the vote patterns of all ``docs``, the known ``labels`` (id, toxic) and about ``max_rows`` texts.

    The texts are a seeded sample of labelled documents, or of all if none
    is labelled.  Their training label is the known one with 3 % of the label
    model's posterior, or that posterior alone if none is labelled.
    """
    id_type = docs.schema[id_col].dataType

    def vote(batches):
        for batch in batches:
            bits = [votes(t, different_words(t)) for t in ((x.as_py() or "").lower() for x in batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], ["id", "bits"])

    def vectors(batches):
        for batch in batches:
            rows = [features(t.as_py()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1].tobytes() for r in rows], pa.binary()),
                 pa.array([r[2].tobytes() for r in rows], pa.binary())], ["toxic", "bits", "at", "x"])

    marked = T.StructType([T.StructField("id", id_type), T.StructField("bits", T.LongType())])
    known = labels.where("toxic is not null").groupBy(F.col(id_col).alias("id")).agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    patterns = (docs.select(id_col, text_col).mapInArrow(vote, marked).join(known, "id", "left")
                    .groupBy("bits", F.coalesce("toxic", F.lit(-1)).alias("toxic")).agg(F.count(F.lit(1)).alias("n")).collect())
    bits, toxic, n = np.array(sorted(map(tuple, patterns)) or [(0, 0, 1)]).T
    model = fit_labels(bits_to_marks(bits), n.astype(float), toxic)

    if patterns and (labelled := int(n[toxic >= 0].sum())):
        # At most twice ``max_rows`` ids are broadcast.
        chosen = linear.sampled(known, labelled, max_rows)
        texts = docs.select(F.col(id_col).alias("id"), text_col).join(F.broadcast(chosen), "id").select(text_col, "toxic")
    else:
        texts = linear.sampled(docs, int(n.sum()), max_rows).select(text_col, F.lit(None).cast("int").alias("toxic"))
    # Ids can repeat, so what reaches the driver is bounded once more.
    sample = texts.mapInArrow(vectors, "toxic int, bits long, at binary, x binary").limit(4 * max_rows).collect()
    sample.sort(key=lambda r: (r.bits, r.x, r.at))
    guesses = model.posterior(bits_to_marks([r.bits for r in sample]))
    chances = [p if r.toxic is None else 0.97 * r.toxic + 0.03 * p for r, p in zip(sample, guesses)]
    examples = [(np.frombuffer(r.at, np.int32), np.frombuffer(r.x, np.float32), np.array([1 - p, p])) for r, p in zip(sample, chances)]
    return ToxicityModel(model, linear.fit(examples, 2, epochs=5, alpha=2.0, l1=1e-2))


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``) and ``score``, the chance that the text is toxic."""
    row = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([model.score(*features(t.as_py())[1:]) for t in batch.column(1)], pa.float64())], ["row", "score"])

    return row.mapInArrow(run, T.StructType([row.schema["row"], T.StructField("score", T.DoubleType())]))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learnt from the labels of four fifths of the documents; the rest are ``held_out``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(linear.remainder("doc_id", 5) != 0)
    return (score(docs, train(docs, labels))
            .select(F.col("row.doc_id").alias("doc_id"), (linear.remainder("row.doc_id", 5) == 0).alias("held_out"),
                    "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
