"""Corpus operations against plain Python on small rows.

All texts, names, addresses and numbers here are made up for the tests.
"""

import hashlib
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from carenet.llm import automaton, decontaminate, exact, language, lines, mixing, passages, pii, simhash, substrings, suffixes, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, size long, spans string"
WORDS = "red green blue house tree river stone cloud bird fish road lamp door wind rain".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages and lines, nulls, an empty and a long text."""
    rng = random.Random(3)
    passage, line = prose(rng, 60), "Read More here"
    texts = [prose(rng, rng.randint(0, 120)) for _ in range(40)]
    texts += [texts[5]] * 6 + [texts[6] + " end"] + [f"{prose(rng, 20)} {passage} {prose(rng, 9)}" for _ in range(5)]
    texts += [f"{prose(rng, 5)}\n {line.upper()}\t\n{prose(rng, 3)}" for _ in range(12)]
    texts += [None, "", " \n\t", "É ÀB\ncd", passage + " " + passage, prose(rng, 4000)]
    return [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", i, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_exact_duplicates(docs, rows):
    groups = {}
    for i, t, *_ in rows:
        groups.setdefault(t or "", []).append(i)
    for keep, pick in (("smallest", min), ("largest", max)):
        got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact.duplicate_groups(docs, keep=keep).collect()}
        assert got == {i: (pick(g), len(g), i == pick(g)) for g in groups.values() for i in g}
        assert sorted(map(tuple, exact.distinct_documents(docs, keep=keep).collect())) == sorted(r for r in rows if r[0] == pick(groups[r[1] or ""]))


def test_shared_lines(docs, rows):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    split = {i: (t or "").split("\n") for i, t, *_ in rows}
    seen = Counter(k for x in split.values() for k in {key(y) for y in x} if k)
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in lines.drop_shared_lines(docs, min_docs=10, batches=5).collect()}
    left = {i: [y for y in x if seen[key(y)] < 10] for i, x in split.items()}
    assert got == {i: ("\n".join(left[i]), len(x), len(x) - len(left[i])) for i, x in split.items()}
    assert any(n for *_, n in got.values())


def test_lines_known_to_be_shared_are_counted_no_more(spark):
    runs = lines.LineRuns(spark, min_docs=3, fanout=3)
    batches = [[1, 1, 1, 2, 4], [1, 1, 2, 3], [1, 2, 3, 4], [1, 2, 5, 5, 5], [5, 4]]
    written = []
    for batch in batches:
        before = set(runs.runs)
        runs.add(spark.createDataFrame([(h, -h) for h in batch], "h1 long, h2 long"))
        written.append({r.h1: r.docs for _, path in set(runs.runs) - before for r in spark.read.parquet(path).collect()})
    assert written == [{1: 3, 2: 1, 4: 1}, {2: 1, 3: 1}, {1: 3, 2: 3, 3: 2, 4: 2}, {5: 3}, {4: 1}]
    assert {r.h1 for r in runs.shared().collect()} == {1, 2, 4, 5}


def test_texts_of_very_many_shared_lines(spark):
    text = "\n".join(f"Line {i % 60_000}" for i in range(100_000))
    docs = spark.createDataFrame([(i, text + f"\nown {i}") for i in range(10)], "doc_id long, text string")
    start = time.monotonic()
    got = lines.drop_shared_lines(docs).collect()
    assert time.monotonic() - start < 60
    assert {(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got} == {(i, f"own {i}", 100_001, 100_000) for i in range(10)}


def plain_targets(sizes, share, most):
    """Targets by clamping the sources that exceed their cap and sharing the rest anew, one round after the other."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(names)}
    total, full = share * sum(sizes.values()), set()
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        free = sum(weight[s] for s in names if s not in full)
        over = {s for s in names if s not in full and rest * weight[s] / free > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in full else rest * weight[s] / free for s in names}
        full |= over


def test_mix_meets_targets(docs, rows):
    plan = mixing.plan_mix(docs).collect()
    words = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    taken, size = Counter(), Counter()
    for r in plan:
        assert r.words == words[r.row.doc_id] and r.copies in (0, 1, 2)
        taken[r.row.source] += r.copies * r.words
        size[r.row.source] += r.words
    wanted = plain_targets(size, 1.5, 2)
    for r in plan:
        assert r.target == pytest.approx(wanted[r.row.source]) and r.source_size == size[r.row.source]
    for s, target in wanted.items():
        # Near means: no document that may still be taken would bring the source nearer.
        left = [r.words for r in plan if r.row.source == s and r.copies < 2 and r.words]
        assert abs(taken[s] - target) <= max(min(left, default=0), 0.01 * target) + 1
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    written = mixed.collect()
    assert {tuple(r) for r in written} <= set(rows)
    assert sum(len((r.text or "").split()) for r in written) == sum(taken.values())


def test_mix_goes_on_after_a_document_that_is_too_long(spark):
    texts = [("big", "w " * 100_000)] + [("big", "w " * 10)] * 2000 + [("other", "w " * 100)] * 470
    docs = spark.createDataFrame([(i, t, s, "kept") for i, (s, t) in enumerate(texts)], "doc_id long, text string, source string, words string")
    for seed in (0, 1, 2):
        got = (mixing.plan_mix(docs, share=0.2, seed=seed).groupBy("row.source")
               .agg(F.sum(F.expr("copies * words")).alias("taken"), F.first("target").alias("target")).collect())
        assert all(abs(r.taken - r.target) <= 0.01 * r.target + 5 for r in got if r.source == "big"), (seed, got)
    assert {r.words for r in mixing.mixed_documents(docs, share=0.2).select("words").distinct().collect()} == {"kept"}


def test_mix_keeps_or_leaves_whole_documents(spark):
    texts = {"short": "one two\n\nthree  four", "long": "five six\n" * 50}
    docs = spark.createDataFrame([(i, t, s) for i, (s, t) in enumerate(texts.items())], "doc_id long, text string, source string")
    for share in (0.3, 0.8, 1.2, 1.7):
        assert {r.text for r in mixing.mixed_documents(docs, share=share).collect()} <= set(texts.values())


def test_fingerprints_and_groups(docs, rows):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        grams = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    fps = {i: plain(t) for i, t, *_ in rows if t is None or t.isascii()}
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert all(got[i].fp % 2 ** 64 == fp for i, fp in fps.items())
    all_fps = {i: r.fp % 2 ** 64 for i, r in got.items()}
    root = {i: i for i in all_fps}
    for _ in all_fps:
        root = {i: min(root[j] for j in all_fps if (all_fps[i] ^ all_fps[j]).bit_count() <= 3) for i in all_fps}
    assert {i: r.component_id for i, r in got.items()} == root


def test_links_connect_all_close_fingerprints(spark):
    rng = np.random.default_rng(0)
    centre = rng.integers(0, 2 ** 63, 8)
    near = [int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in centre for a, b in rng.integers(0, 63, (30, 2))]
    fps = sorted(set(near))
    links = simhash.near_links(spark.createDataFrame([(f,) for f in fps], "fp long"), chunk=16).collect()
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    root = {f: f for f in fps}
    find = lambda x: x if root[x] == x else find(root[x])
    for a, b in links:
        root[find(a)] = find(b)
    assert all(find(a) == find(b) for a in fps for b in fps if (a ^ b).bit_count() <= 3)


def test_automaton_finds_every_window():
    rng = random.Random(1)
    for _ in range(400):
        letters = [b"a", b"b", b"c"][:rng.randint(1, 3)]
        items = [(str(k), [rng.choice(letters) for _ in range(rng.randint(0, 12))]) for k in range(rng.randint(0, 5))]
        window, words = rng.randint(2, 5), [rng.choice([*letters, b"z"]) for _ in range(rng.randint(0, 30))]
        hit, found = set(), set()
        for name, item in items:
            k = min(window, len(item))
            runs = {tuple(item[i:i + k]) for i in range(len(item) - k + 1)} if k else set()
            for i in range(len(words) - k + 1):
                if tuple(words[i:i + k]) in runs:
                    hit |= set(range(i, i + k))
                    found.add(name)
        n, spans, ids = decontaminate.search(automaton.SuffixAutomaton(items, window), b" ".join(words).decode(), rng.choice([1, 5, 99]))
        assert (n, ids) == (len(words), found) and {i for a, b in zip(spans[::2], spans[1::2]) for i in range(a, b)} == hit


def test_benchmark_passages_are_cut(spark, docs, rows):
    item = " ".join(rows[3][1].split()[5:30])
    bench = spark.createDataFrame([(7, item.upper()), (8, None), (9, "...")], "item_id long, text string")
    kept = {r.doc_id: r.text for r in decontaminate.remove_passages(docs, bench, max_share=1.0).collect()}
    assert item not in kept[3] and all(kept[i] == t for i, t, *_ in rows if item not in (t or ""))
    for blocks in (3, 100_000):
        found = decontaminate.find_passages(docs, bench, block_words=blocks).where("size(items) > 0").collect()
        assert [(r.row.doc_id, r["items"]) for r in found] == [(3, ["7"])]


def test_benchmark_items_without_id_are_cut(spark, docs, rows):
    item = " ".join(rows[3][1].split()[5:30])
    bench = spark.createDataFrame([(None, item), (9, "...")], "item_id long, text string")
    found = {r.row.doc_id: r for r in decontaminate.find_passages(docs, bench).collect()}
    assert found[3].spans == [5, 30] and found[3]["items"] == []
    kept = {r.doc_id: r.text for r in decontaminate.remove_passages(docs, bench, max_share=1.0).collect()}
    assert item not in kept[3]


def test_repeated_passages(docs, rows):
    words = {i: (t or "").encode().split() for i, t, *_ in rows}
    seen = Counter(tuple(w[k:k + 35]) for w in words.values() for k in range(len(w) - 34))
    got = {r.row.doc_id: r for r in passages.remove_repeats(docs).collect()}
    assert len(got) == len(rows)
    for i, w in words.items():
        gone = {j for k in range(len(w) - 34) if seen[tuple(w[k:k + 35])] > 1 for j in range(k, k + 35)}
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert got[i].kept.encode() == b" ".join(x for k, x in enumerate(w) if k not in gone)


def test_repeated_strings(docs, rows):
    seen, got = {}, {r.row.doc_id: r for r in substrings.remove_earlier_strings(docs).collect()}
    for i, t, *_ in rows:
        data = (t or "").encode()
        gone = {j for k in range(len(data) - 49) if seen.setdefault(data[k:k + 50], i) < i for j in range(k, k + 50)}
        assert (got[i].n_bytes, got[i].n_removed) == (len(data), len(gone))
        assert bytes(got[i].kept) == bytes(x for k, x in enumerate(data) if k not in gone)


def test_equal_strings_meet_by_their_suffix_order(monkeypatch):
    """Copies apart from each other are only found once the sort has brought them together."""
    first, second = b"a" * 50, b"a" * 49 + b"b"
    bodies = np.frombuffer(first + second + first + second, np.uint8)
    one = np.ones(4, np.int64)

    def found():
        return substrings.later_strings(one.astype(np.uint64), one, 0 * one, np.arange(4), bodies, 50)[0].tolist()

    assert sorted(found()) == [2, 3]
    monkeypatch.setattr(suffixes.Suffixes, "order", lambda self, starts, groups: np.arange(len(starts)))
    assert found() == []


def test_suffix_order():
    rng = np.random.default_rng(0)
    for _ in range(100):
        depth = int(rng.integers(1, 12))
        text = suffixes.Suffixes(rng.integers(97, 99, rng.integers(10, 80)).astype(np.uint8), depth)
        starts = rng.integers(0, len(text.buffer) - depth - 1, rng.integers(1, 50))
        groups, raw = np.sort(rng.integers(0, 5, len(starts))), text.buffer.tobytes()
        assert text.order(starts, groups).tolist() == sorted(range(len(starts)), key=lambda i: (groups[i], raw[starts[i]:starts[i] + depth]))


def test_fixed_patterns_equal_plain_regular_expressions():
    email, ip = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    card, phone, rng = re.compile(r"[0-9]([\x20-]?[0-9])+"), re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choice(rng.choice(["ab@.-1", "12.", "4 -2", "+1 ().", "@@a.b"])) for _ in range(rng.randint(0, 40)))
        assert pii.base_spans(text) == {
            "email": [m.span() for m in email.finditer(text)], "ip": [m.span() for m in ip.finditer(text) if all(int(x) < 256 for x in m[0].split("."))],
            "card": [m.span() for m in card.finditer(text) if pii.is_card(m[0])], "phone": [m.span() for m in phone.finditer(text) if pii.is_phone(m[0])]}


def test_tagger_learns_phone_numbers_and_base_spans_stay(spark):
    rng = random.Random(2)
    texts = [f"{prose(rng, 6)} +1 555 {rng.randint(100, 999)} {rng.randint(1000, 9999)} {prose(rng, 6)} {rng.randint(1, 99)}" for _ in range(150)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, ""])], "doc_id long, text string")
    model = pii.train(docs)
    hits = sum({(3, *s) for s in pii.base_spans(t)["phone"]} <= set(model.spans(t)) for t in texts)
    assert hits > 120
    for r in pii.find_personal_data(docs, model).collect():
        assert set(r.base.split(",")) - {""} <= set(r.spans.split(","))
    assert pii.train(docs.where("text = ''")) is None


def test_tagger_finds_loose_forms_and_leaves_other_numbers(spark):
    rng = random.Random(6)
    name = lambda: rng.choice(["ann", "j.doe", "bob_7", "info"])
    digits = lambda n: str(rng.randint(10 ** (n - 1), 10 ** n - 1))
    strict = {"email": lambda: f"{name()}@site{rng.randint(1, 9)}.{rng.choice(['org', 'com'])}", "phone": lambda: f"+{digits(2)} {digits(3)} {digits(3)} {digits(4)}",
              "ip": lambda: ".".join(str(rng.randint(1, 255)) for _ in range(4))}
    other = lambda: rng.choice([f"in {digits(4)}", f"room {digits(2)}, floor {digits(1)}", f"{digits(1)},{digits(3)}.00 paid", f"pages {digits(3)}-{digits(3)}"])
    texts = [f"{prose(rng, 12)} {make()} {prose(rng, 12)}" for make in [*strict.values(), other] for _ in range(150)]
    model = pii.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    loose = {"email": lambda: strict["email"]().replace("@", " @ "), "phone": lambda: strict["phone"]()[1:], "ip": lambda: strict["ip"]().replace(".", " . ")}
    for kind, make in loose.items():
        hits = 0
        for _ in range(100):
            start, body = prose(rng, 12) + " ", make()
            text = f"{start}{body} {prose(rng, 12)}"
            assert not any(pii.base_spans(text).values())
            hits += any(a < len(start) + len(body) and len(start) < b for a, b in pii.with_added(text, pii.base_spans(text), model)[kind])
        assert hits >= 80, kind
    alarms = sum(any(pii.with_added(t, pii.base_spans(t), model).values()) for t in (f"{prose(rng, 12)} {other()} {prose(rng, 12)}" for _ in range(200)))
    assert alarms <= 4


def test_language_and_toxicity_on_held_out_rows(spark):
    rng = random.Random(4)
    tongues = {"xx": "alba corra minta".split(), "yy": "zuk gruz tevk".split()}
    make = lambda k: " ".join(rng.choice(tongues[k]) + rng.choice("aeiou") for _ in range(12))
    rows = [(i, make(k := "xx" if i % 2 else "yy") + (" you stupid idiot" if i % 5 == 0 else ""), k) for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None, "xx"), (901, "12 34", None)], "doc_id long, text string, lang string")
    told = {r.row.doc_id: r for r in language.identify(docs, language.train(docs.where("doc_id < 200"))).collect()}
    assert sum(told[i].lang_pred == k for i, _, k in rows[200:]) >= 98
    assert told[900].lang_pred == told[901].lang_pred == "und"
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int")
    scores = {r.row.doc_id: r.score for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    assert sum((scores[i] >= 0.5) == (i % 5 == 0) for i in range(200, 300)) >= 97 and 0 <= scores[900] <= 1


def test_rare_languages_are_learnt(spark):
    rng = random.Random(5)
    tongues = {"common": "alba corra minta", "few": "zuk gruz tevk", "one": "hyöp wyöf qyöx"}
    make = lambda k: " ".join(rng.choice(tongues[k].split()) for _ in range(12))
    rows = [(make(k), k) for k in ["common"] * 1500 + ["few"] * 4 + ["one"]]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"), max_rows=100)
    assert model.labels == sorted(tongues)
    assert [model.predict(make(k))[0] for k in tongues] == list(tongues)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    bench = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for out in (exact.duplicate_groups(none), exact.distinct_documents(none), lines.drop_shared_lines(none), mixing.mixed_documents(none),
                simhash.near_duplicates(none), decontaminate.remove_passages(none, bench), passages.remove_repeats(none),
                substrings.remove_earlier_strings(none), pii.find_personal_data(none, pii.train(none)),
                language.identify(none, language.train(none)), toxicity.score(none, toxicity.train(none, labels))):
        assert out.count() == 0
    assert {r.lang_pred for r in language.identify(docs, language.train(none)).collect()} == {"und"}
