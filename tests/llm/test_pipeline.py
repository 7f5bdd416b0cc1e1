"""The corpus pipeline on small tables against a plain version of its stages.

All texts are made up for the test.
"""

import random
import re
from collections import Counter

import corpus_pipeline
from carenet.llm import simhash

TONGUES = {"xx": "alba corra minta".split(), "yy": "zuk gruz tevk".split()}


def test_stages_keep_what_a_plain_version_keeps(spark, tmp_path):
    rng = random.Random(8)
    make = lambda k, n: " ".join(rng.choice(TONGUES[k]) + rng.choice("aeiou") for _ in range(n))
    items = [make("xx", 14) for _ in range(4)]
    texts = [(make(k, rng.randint(25, 60)), k) for k in ("xx", "yy") for _ in range(60)]
    texts += [(texts[3][0], "xx")] * 4 + [(texts[70][0].upper(), "yy")]               # copies; one that differs only in case
    texts += [(f"{make('xx', 30)}\n{items[i]} {make('xx', 20)}", "xx") for i in range(4)] + [(items[0], "xx")]
    texts += [("12 34", None), (None, "xx"), ("", None)]
    rows = [(i, t, k, f"s{i % 3}", len(t or "")) for i, (t, k) in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    left = {i: t for i, t, *_ in rows if re.search("[a-z]", t or "", re.I)}
    same = {t: i for i, t in sorted(left.items())}                                     # the largest id of each text
    prints = {i: simhash.fingerprint(t) for t, i in same.items()}
    root = {i: i for i in prints}
    for _ in range(5):
        root = {i: min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    left = {i: left[i] for i in prints if root[i] == i}
    for i, t in left.items():
        for item in items:
            left[i] = left[i].replace(item, "")
    left = {i: t for i, t in left.items() if t.strip()}

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
    got = {r.doc_id: r for r in docs.collect()}
    assert {i: " ".join(r.text.split()) for i, r in got.items()} == {i: " ".join(t.split()) for i, t in left.items()}
    assert all(r.n_chars == len(r.text) and r.source == f"s{i % 3}" for i, r in got.items())

    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    times = Counter(r.doc_id for r in mixed)
    assert {r.doc_id: r.text for r in mixed}.items() <= {i: r.text for i, r in got.items()}.items() and max(times.values()) == 2
    total = sum(len(t.split()) for t in left.values())
    assert abs(sum(len(r.text.split()) for r in mixed) - 1.5 * total) < 0.05 * total
