"""Leak search against comparison of every window with every item."""

from __future__ import annotations

import random
from collections import Counter

from quayline.llm.decontaminate import benchmark_leaks, leaks


def _grams(words):
    return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def _similarity(a, b):
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_same_as_all_windows(spark):
    rng = random.Random(5)
    words = [f"v{i}" for i in range(300)]  # made-up words
    items = [(i, rng.choices(words, k=rng.randrange(8, 40))) for i in range(12)]
    documents = []
    for i in range(200):
        text = rng.choices(words, k=rng.randrange(0, 120))
        if i % 2:
            leak = list(rng.choice(items)[1])
            for _ in range(i % 5):
                place = rng.randrange(len(leak))
                leak[place:place + rng.randrange(2)] = rng.choices(words, k=rng.randrange(3))
            if i % 7 == 0:  # its halves change places
                leak = leak[len(leak) // 2:] + leak[:len(leak) // 2]
            at = rng.randrange(len(text) + 1)
            text[at:at] = leak
        documents.append((i, text))
    expected = {}
    for i, text in documents:
        for j, item in items:
            best = max((_similarity(_grams(text[s:s + len(item)]), _grams(item))
                        for s in range(max(1, len(text) - len(item) + 1))), default=0)
            if best >= 0.8:
                expected[i, j] = best
    table = spark.createDataFrame([(i, "  ".join(t).upper(), 0) for i, t in documents] +
                                  [(990, None, 0), (991, "", 0), (992, "a b", 0), (993, "z " * 100_000, 0)],
                                  "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(j, "\n".join(t), 0) for j, t in items] + [(90, None, 0), (91, "a b", 0)],
                                  "item_id long, text string, doc_id int")
    got = {(r.doc_id, r.item_id): r.similarity for r in leaks(table, bench).collect()}
    assert got.keys() == expected.keys() and len(got) > 20
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in got)
    assert leaks(table.limit(0), bench).collect() == leaks(table, bench.limit(0)).collect() == []


def test_a_window_between_two_alignments(spark):
    """A made-up item with both ends changed and words put into its middle."""
    item = [f"w{i}" for i in range(100)]
    text = ["x"] * 20 + ["a", "b", "c"] + item[3:50] + list("defghi") + item[50:97] + ["j", "k", "l"] + ["y"] * 20
    docs = spark.createDataFrame([(1, " ".join(text)), (1, " ".join(text)), (2, " ".join(item[:60]))],
                                 "doc_id long, text string")
    found = leaks(docs, spark.createDataFrame([(5, " ".join(item))], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(1, 5)] and 0.8 <= found[0].similarity < 0.82


def test_verbatim_items_are_found(spark, mid_dir):
    documents = spark.read.parquet(f"{mid_dir}/documents.parquet").collect()
    items = spark.read.parquet(f"{mid_dir}/benchmark.parquet").collect()
    verbatim = {(d.doc_id, i.item_id) for d in documents for i in items if i.text in (d.text or "")}
    assert verbatim and verbatim <= {(r.doc_id, r.item_id) for r in benchmark_leaks(spark, mid_dir).collect()}
