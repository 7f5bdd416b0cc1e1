r"""Secrets in texts: assigned passwords and keys, access keys, long hexadecimal keys, tokens with a checksum.

An Aho-Corasick automaton reads each text once and finds the words that every
secret of a kind starts with.  Only there is the kind's regular expression
tried, anchored at the word.  Hexadecimal keys have no word of their own, so
all groups of four hexadecimal digits stand in for it.  Tokens of some code
and package hosts end in a checksum of their other characters; they count only
if it is right, so random text of the same form isn't reported.

Defined results: a null text is an empty one and has no secrets; rows that
repeat get the same spans; extra columns pass through, whatever their names.
"""

from __future__ import annotations

import itertools
import re
import zlib
from collections.abc import Callable
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carenet.llm.storage import read_table

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                                  T.StructField("end", T.LongType())]))


class Rule(NamedTuple):
    """``words`` are lower-case; ``form`` is matched where one of them starts; ``fits`` decides on the match."""

    kind: str
    words: tuple[str, ...]
    form: re.Pattern[str]
    fits: Callable[[re.Match[str]], bool]


def has_checksum(token: re.Match[str]) -> bool:
    """The last six characters are the CRC-32 of those between prefix and checksum, in base 62."""
    rest = zlib.crc32(token[1].encode())
    for digit in reversed(token[2]):
        rest, k = divmod(rest, 62)
        if BASE62[k] != digit:
            return False
    return True


PATTERNS = (
    Rule("assign", ("password", "passwd", "secret", "token", "api_key", "apikey"),
         re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE),
         lambda found: len(found[1]) >= 8),
    Rule("access", ("akia",), re.compile("AKIA[A-Z0-9]+"), lambda found: len(found[0]) >= 16),
    Rule("hex", tuple(map("".join, itertools.product("0123456789abcdef", repeat=4))), re.compile("[0-9a-f]+"),
         lambda found: len(found[0]) >= 32),
)
CHECKED = Rule("checked", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
               re.compile("(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"), has_checksum)
RULES = (*PATTERNS, CHECKED)


def word_automaton(rules: tuple[Rule, ...] = RULES) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for k, rule in enumerate(rules):
        for word in rule.words:
            automaton.add_word(word, (k, len(word)))
    automaton.make_automaton()
    return automaton


def secrets(text: str, automaton: ahocorasick.Automaton, rules: tuple[Rule, ...] = RULES) -> list[tuple[int, int, int]]:
    """(start, rule, end) of every secret in order; those of one rule never overlap."""
    starts: list[list[int]] = [[] for _ in rules]
    # Only A-Z may change: other letters can change their length.
    for last, (k, length) in automaton.iter(text.lower() if text.isascii() else text.encode().lower().decode()):
        starts[k].append(last + 1 - length)
    found = []
    for k, rule in enumerate(rules):
        end = 0
        for start in sorted(starts[k]):
            if start >= end and (match := rule.form.match(text, start)):
                end = match.end()
                if rule.fits(match):
                    found.append((start, k, end))
    return sorted(found)


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``) and ``spans``: kind, start and end (exclusive, in code points) of each secret."""
    rows = docs.select(F.struct("*").alias("row"))
    schema = T.StructType([*rows.schema.fields, T.StructField("spans", SPANS)])

    def run(batches):
        automaton = word_automaton()
        for batch in batches:
            spans = [[{"kind": RULES[k].kind, "start": start, "end": end} for start, k, end in secrets(text.as_py() or "", automaton)]
                     for text in batch.column(0).field(text_col)]
            kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(kind))], schema.names)

    return rows.mapInArrow(run, schema)


def of_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def listed(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of the secrets that fixed patterns find, their digest, and all spans with the checked tokens."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    kinds = [rule.kind for rule in PATTERNS]
    return found.select(F.col("row.doc_id").alias("doc_id"), *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
                        F.sha2(listed(of_kind(*kinds)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
