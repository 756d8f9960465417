"""Hard negatives against a brute-force search over all pairs."""

from __future__ import annotations

from collections import defaultdict
from math import floor, isfinite

import numpy as np
from pyspark.sql import functions as F

from quayline.llm.hard_negatives import Queries, embedding_negatives, hard_negatives
from quayline.sources.tables import read_table


def expected(rows: dict[int, tuple[int, list[int]]], anchors, positives, negatives, low, high):
    out = set()
    for a in anchors:
        label, vector = rows[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, own) for i, (own, v) in rows.items() if i != a)
        same = [(i, -s) for s, i, own in scored if own == label][:positives]
        for p, score in same:
            fits = [(i, -s) for s, i, own in scored if own != label and low * score <= -100 * s <= high * score]
            out |= {(a, p, k + 1, i, score, s) for k, (i, s) in enumerate(fits[:negatives])}
    return out


def test_embeddings_match_brute_force(spark, mid_dir):
    rows = {}
    for r in read_table(spark, mid_dir, "embeddings").collect():
        if r.label is not None and r.embedding is not None and all(x is not None and isfinite(x) for x in r.embedding):
            rows[r.vec_id] = ((r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label,
                              [floor(256 * x) for x in r.embedding])
    got = embedding_negatives(spark, mid_dir).collect()
    assert len(got) == len(set(got)) and got
    assert set(map(tuple, got)) == expected(rows, [i for i in rows if i % 100 == 0], 5, 10, 30, 90)


def test_tree_search_of_clustered_vectors_skips_boxes():
    """Vectors made up in clusters, so that whole boxes lie below the best scores."""
    rng = np.random.default_rng(5)
    middles = rng.integers(-200, 200, (20, 6))
    rows = (middles[np.arange(6000) // 300] + rng.integers(-3, 4, (6000, 6))).astype(np.int64)
    ids, labels = rng.permutation(6000), rng.integers(0, 3, 6000)
    anchor = np.arange(0, 6000, 400)
    open_end = np.full(len(anchor), np.inf)
    queries = Queries(ids[anchor], labels[anchor], rows[anchor], np.arange(len(anchor)), -open_end, open_end, True, 5)
    leaves = []
    search_leaf = queries._search_leaf
    queries._search_leaf = lambda which, *leaf: leaves.append(len(which)) or search_leaf(which, *leaf)
    for at in range(0, 6000, 3000):
        queries.search(ids[at:at + 3000], labels[at:at + 3000], rows[at:at + 3000])
    assert sum(leaves) < len(anchor) * 24 / 3
    found = defaultdict(list)
    for query, score, vec_id in queries.found.T.tolist():
        found[query].append((score, vec_id))
    for query, a in enumerate(anchor):
        scores = -(rows @ rows[a])
        best = sorted((s, i) for s, i, own in zip(scores.tolist(), ids.tolist(), labels) if own == labels[a] and i != ids[a])
        assert found[query] == best[:5]


def test_odd_vectors(spark):
    rows = [(0, 1, [3, 4]), (1, 1, [3, 4]), (1, 1, [3, 4]), (2, 1, [6]), (3, 2, [2, 2, 9]), (4, 2, [1, 1]), (5, 2, [1, 1]),
            (6, None, [1, 1]), (7, 2, None), (8, 2, [None, 1]), (None, 1, [1]), (9, 2, []), (10, 2, [-5, -5]),
            (11, 1, [1 << 30, 0]), (12, 3, [1 << 29, 1])]
    table = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>") \
        .withColumns({"tile": F.lit("x"), "rank": F.lit(1), "place": F.lit(None).cast("int")})
    usable = {i: (label, v + [0] * (3 - len(v))) for i, label, v in rows
              if None not in (i, label, v) and None not in (v or [])}
    got = hard_negatives(table, F.col("vec_id").isin(0, 3, 9, 11), positives=3, negatives=2).collect()
    assert sorted(map(tuple, got)) == sorted(expected(usable, [0, 3, 9, 11], 3, 2, 30, 90))
    assert hard_negatives(table.limit(0), F.col("vec_id") >= 0).collect() == []
    assert hard_negatives(table, F.col("vec_id") > 99).collect() == []
