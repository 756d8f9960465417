"""Packing against exhaustive search, and the promises of batches and shards."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from quayline.llm.packing import best_bounds, packed, packed_documents
from quayline.llm.sharding import byte_shards, sharded


def test_bounds_pad_least():
    rng = np.random.default_rng(3)
    for _ in range(30):
        lengths = np.sort(rng.choice(60, rng.integers(1, 9), replace=False))
        counts = rng.integers(1, 20, len(lengths))
        k = int(rng.integers(1, 5))

        def padding(bounds):
            return sum(c * (min(b for b in bounds if b >= n) - n) for n, c in zip(lengths, counts))

        most = int(lengths[-1])
        options = [(*c, most) for r in range(min(k, len(lengths))) for c in combinations(lengths[:-1].tolist(), r)]
        got = best_bounds(lengths, counts, k)
        assert len(got) <= k and padding(got) == min(map(padding, options))


def test_batches_keep_the_budget(spark, small_dir):
    rows = packed_documents(spark, small_dir).collect()
    assert sorted(r.doc_id for r in rows) == list(range(200))
    batches = defaultdict(list)
    for r in rows:
        assert r.n_tokens <= r.bucket_length
        batches[r.bucket_length, r.batch].append(r.place)
    assert len({b for b, _ in batches}) <= 12
    for (length, _), places in batches.items():
        assert sorted(places) == list(range(len(places)))
        assert len(places) * length <= 65_536 or len(places) == 1


def test_odd_documents_are_packed(spark):
    rows = [(1, None, 0), (2, "", 0), (3, " \n", 0), (4, "a b", 0), (4, "a b", 0), (None, "c", 0), (5, "w " * 9000, 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, bin int")
    got = packed(table, buckets=2, budget=100).collect()
    assert Counter((r.doc_id, r.n_tokens) for r in got) == Counter(
        [(1, 0), (2, 0), (3, 0), (4, 2), (4, 2), (None, 1), (5, 9000)])
    assert packed(table.limit(0)).collect() == []


def test_shards_are_even_whole_and_gapless(spark, mid_dir):
    rows = byte_shards(spark, mid_dir).collect()
    assert sorted(r.doc_id for r in rows) == list(range(1000))
    sizes, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        homes[r.text_crc32, r.size].add(r.shard)
    assert set(sizes) == set(range(8)) and max(sizes.values()) < 1.05 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())


def test_odd_documents_are_sharded(spark):
    rows = [(i, None if i % 3 else f"text {i}", None, "en", 0) for i in range(40)] + [(None, "é", "s", None, 0)] * 2
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, shard int")
    got = sharded(table, target_bytes=60).collect()
    assert len(got) == 42 and {r.size for r in got if r.doc_id is None} == {3}
    assert sharded(table.limit(0), shards=8).collect() == []
