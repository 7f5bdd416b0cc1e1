"""Language identification by a linear model over character n-grams.

Texts become TF-IDF weights of hashed 1- to 3-grams.  Sparse multinomial
logistic regression is trained with follow-the-regularised-leader under
elastic-net penalties, and a temperature fitted on rows kept out of training
turns its scores into probabilities.

Languages and document frequencies come from all labelled rows; weights are
fitted on a seeded sample.  A language gets its share of ``max_rows`` there, but
at least about ``least_rows`` rows, or all it has if those are fewer.  Only from
its fifth row on are rows kept out of training, so every language is learnt.

Defined results: a null text and one without any letter are ``und`` with
score 0, as is every text when no labelled row exists; rows that repeat get
the same answer; extra columns are not read.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carenet.llm import linear
from carenet.llm.storage import read_table

UNKNOWN = "und"


class LanguageModel:
    def __init__(self, labels: list[str], idf: np.ndarray, weights: np.ndarray, temperature: float):
        self.labels, self.idf, self.weights, self.temperature = labels, idf, weights.astype(np.float32), temperature

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.labels or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0
        at, x = linear.tf_idf(linear.ngram_counts(text), self.idf)
        chances = linear.softmax(linear.logits(self.weights, at, x) / self.temperature)
        return self.labels[int(chances.argmax())], float(chances.max())


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
          max_rows: int = 4000, least_rows: int = 100) -> LanguageModel:
    """A model of the languages in ``labelled``; rows without text or language are left out."""
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).dropna()
    n, df = linear.document_frequencies(rows, "text", linear.ngram_counts)
    idf = (np.log((1 + n) / (1 + df)) + 1).astype(np.float32)
    sizes = dict(map(tuple, rows.groupBy("lang").count().collect()))
    labels = sorted(sizes)

    def vectors(batches):
        for batch in batches:
            made = [linear.tf_idf(linear.ngram_counts(t.as_py()), idf) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([a.tobytes() for a, _ in made], pa.binary()),
                 pa.array([x.tobytes() for _, x in made], pa.binary())], ["lang", "at", "x"])

    sample = rows.sampleBy("lang", {k: min(1.0, max(max_rows / n, least_rows / size)) for k, size in sizes.items()}, seed=17)
    found = sorted(sample.mapInArrow(vectors, "lang string, at binary, x binary").collect(), key=lambda r: (r.lang, r.x))
    targets, seen, used, kept_out = dict(zip(labels, np.eye(len(labels)))), Counter(), [], []
    for r in found:
        seen[r.lang] += 1
        (used if seen[r.lang] % 5 else kept_out).append(
            (np.frombuffer(r.at, np.int32), np.frombuffer(r.x, np.float32), targets[r.lang]))
    weights = linear.fit(used, len(labels)) if labels else np.zeros((1, 0))
    scores = np.array([linear.logits(weights, at, x) for at, x, _ in kept_out])
    return LanguageModel(labels, idf, weights, linear.temperature(scores, np.array([y.argmax() for *_, y in kept_out], int)))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``), ``lang_pred`` and ``score``, the chance the model gives it."""
    row = docs.select(F.struct("*").alias("row"))
    schema = T.StructType([row.schema["row"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def run(batches):
        for batch in batches:
            told = [model.predict(t.as_py()) for t in batch.column(0).field(text_col)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([a for a, _ in told], pa.string()),
                                              pa.array([b for _, b in told], pa.float64())], schema.names)

    return row.mapInArrow(run, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learnt from three quarters of the documents; the rest are marked ``held_out``."""
    docs = read_table(spark, folder, "documents")
    model = train(docs.where(linear.remainder("doc_id", 4) != 2))
    return identify(docs.select("doc_id", "text"), model).select(
        F.col("row.doc_id").alias("doc_id"), (linear.remainder("row.doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
