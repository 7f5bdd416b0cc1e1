r"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Fixed patterns find what is written by the rules.  A character-level
bidirectional LSTM with CRF transitions adds what is written a little
differently: ``name @ host . org``, a phone number without its ``+``, an IP
address with spaces.  It learns from spans that the patterns label in a sample
of texts, as they stand and rewritten in such loose forms.  All four kinds need
a digit or an ``@``, so the tagger reads exactly the windows around these;
windows overlap, and each character's scores come from the
window that sees most of its surroundings before one decoding runs over the
whole stretch.

Defined results: a null text is an empty one and has no spans; rows that
repeat get the same spans; extra columns pass through; without any labelled
span there is no tagger and the patterns alone decide.
"""

from __future__ import annotations

import random
import re
from heapq import nsmallest

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carenet.llm import tagger
from carenet.llm.storage import read_table, stage

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
Span = tuple[int, int]


def emails(text: str) -> list[Span]:
    """Each ``@`` with the address characters before it and a domain after it; work grows with the text alone."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            found.append((start, end))
        at = text.find("@", max(at + 1, end))
    return found


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def is_card(text: str) -> bool:
    return 16 <= len(d := digits_of(text)) <= 19 and luhn(d)


def is_phone(text: str) -> bool:
    return 8 <= len(digits_of(text)) <= 15


def is_ip(text: str) -> bool:
    return all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in text.split("."))


def base_spans(text: str) -> dict[str, list[Span]]:
    """The spans of each kind that the fixed patterns find, from left to right."""
    return {"email": emails(text), **{kind: [m.span() for m in form.finditer(text) if fits(m[0])]
                                      for kind, form, fits in (("ip", IP, is_ip), ("card", CARD, is_card), ("phone", PHONE, is_phone))}}


def listed(spans: dict[str, list[Span]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind in KINDS for start, end in sorted(spans[kind]))


def with_added(text: str, base: dict[str, list[Span]], model: tagger.Tagger | None) -> dict[str, list[Span]]:
    """The base spans and those of the tagger that touch none of them and have the digits their kind needs."""
    if model is None:
        return base
    taken = sorted(s for spans in base.values() for s in spans)
    out = {kind: list(spans) for kind, spans in base.items()}
    for kind, start, end in model.spans(text):
        body = text[start:end]
        n = len(digits_of(body))
        fits = {"email": "@" in body and "." in body, "ip": 4 <= n <= 12 and len(re.findall("[0-9]+", body)) == 4,
                "card": is_card(body), "phone": is_phone(body)}[KINDS[kind]]
        if fits and not any(a < end and start < b for a, b in taken):
            out[KINDS[kind]].append((start, end))
    return out


# How people write the four kinds when they don't keep to the rules.
LOOSE = {
    "email": (lambda s: s.replace("@", " @ "), lambda s: s.replace("@", "(@)"), lambda s: " . ".join(s.replace("@", " @ ").rsplit(".", 1))),
    "ip": (lambda s: s.replace(".", " . "), lambda s: s.replace(".", ". "), lambda s: s.replace(".", " .")),
    "card": (lambda s: ".".join(re.findall("..?.?.?", digits_of(s))), lambda s: " - ".join(re.findall("..?.?.?", digits_of(s)))),
    "phone": (lambda s: s[1:], lambda s: "00" + s[1:], lambda s: "+ " + s[1:]),
}


def loosened(window: str, marks: np.ndarray, rng: random.Random) -> tuple[str, np.ndarray]:
    """A labelled window with its spans in loose forms and the marks moved along, cut to a window's width."""
    text, moved, last = [], [], 0
    for kind, start, end in tagger.tag_runs(marks.tolist()):
        body = rng.choice(LOOSE[KINDS[kind]])(window[start:end])
        text += [window[last:start], body]
        moved += [*marks[last:start].tolist(), *([1 + 2 * kind] + [2 + 2 * kind] * (len(body) - 1))[:len(body)]]
        last = end
    text.append(window[last:])
    moved += marks[last:].tolist()
    return "".join(text)[:tagger.WIDTH], np.array(moved[:tagger.WIDTH], np.int8)


def train(docs: DataFrame, text_col: str = "text", max_windows: int = 1500) -> tagger.Tagger | None:
    """A tagger from at most ``max_windows`` different windows with digits or ``@``, half of them with a span of the patterns.

    Those with the smallest hashes are taken.  Each task keeps no more than
    that of its own, and one task picks among them, so the driver gets the
    sample alone.
    """
    most = max_windows // 2

    def windows(batches):
        kept = {True: {}, False: {}}
        for batch in batches:
            for text in (t.as_py() or "" for t in batch.column(0)):
                spans = [(k, *s) for k, kind in enumerate(base_spans(text).values()) for s in kind]
                for window, marks in tagger.labelled_windows(text, spans):
                    kept[bool(marks.any())][xxhash.xxh3_64_intdigest(window.encode()) >> 1, window] = marks.tobytes()
                for found, rows in kept.items():
                    if len(rows) > 8 * most:
                        kept[found] = {k: rows[k] for k in nsmallest(most, rows)}
        rows = [(*k, rows[k], found) for found, rows in kept.items() for k in nsmallest(most, rows)]
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    schema = pa.schema([("place", pa.int64()), ("window", pa.string()), ("marks", pa.binary()), ("found", pa.bool_())])
    made = stage(docs.select(text_col).mapInArrow(windows, "place long, window string, marks binary, found boolean"), "tagger-windows")
    made = made.groupBy("found", "place", "window").agg(F.min("marks").alias("marks"))
    rows = []
    for wanted in (True, False):
        rows += stage(made.where(F.col("found") == wanted).orderBy("place", "window").limit(most), "tagger-sample").collect()
    if not any(r.found for r in rows):
        return None
    rows.sort(key=lambda r: (not r.found, r.place, r.window))
    rng = random.Random(0)
    examples = [(r.window, np.frombuffer(r.marks, np.int8)) for r in rows]
    found = [e for e, r in zip(examples, rows) if r.found]
    return tagger.train(examples + [loosened(*found[k % len(found)], rng) for k in range(most)], len(KINDS))


def find_personal_data(docs: DataFrame, model: tagger.Tagger | None, text_col: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``), ``base`` and ``spans`` (lists of kind:start:end), ``counts`` of base spans by kind."""
    row = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    schema = T.StructType([row.schema["row"], T.StructField("base", T.StringType()), T.StructField("spans", T.StringType()),
                           T.StructField("counts", T.ArrayType(T.LongType()))])

    def run(batches):
        for batch in batches:
            base, spans, counts = [], [], []
            for text in (t.as_py() or "" for t in batch.column(1)):
                own = base_spans(text)
                base.append(listed(own))
                spans.append(listed(with_added(text, own, model)))
                counts.append([len(own[kind]) for kind in KINDS])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(base, pa.string()), pa.array(spans, pa.string()),
                                              pa.array(counts, pa.list_(pa.int64()))], schema.names)

    return row.mapInArrow(run, schema)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of the spans that fixed patterns find, their digest, and all spans with those the tagger adds."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(docs, train(docs))
    return found.select(F.col("row.doc_id").alias("doc_id"), *[F.col("counts")[k].alias(f"n_{kind}") for k, kind in enumerate(KINDS)],
                        F.sha2("base", 256).alias("base_sha256"), "spans")
