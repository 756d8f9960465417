"""Source mixing: targets against a repeated sharing out, samples against a plain draw."""

from __future__ import annotations

from collections import defaultdict

import pytest

from quayline.llm.mixing import mixed, quality_mix, source_targets

WEIGHTS = (5, 2, 1)


def shared_out(sizes: dict, share=1.0, most=3.0) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: WEIGHTS[i % 3] for i, s in enumerate(order)}
    target, full = dict.fromkeys(sizes, 0.0), set()
    while True:
        left = sum(sizes.values()) * share - sum(most * sizes[s] for s in full)
        rest = [s for s in sizes if s not in full]
        for s in rest:
            target[s] = left * weight[s] / sum(weight[r] for r in rest)
        over = {s for s in rest if target[s] > most * sizes[s]}
        if not over:
            return target
        for s in over:
            target[s] = most * sizes[s]
        full |= over


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 1, "b": 1000, "c": 10, "d": 5, None: 40}, {"a": 7}, {"a": 0, "b": 0},
    {"é": 3, "z": 900, "Z": 2, "": 30, None: 0}])
def test_targets(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    for share in (1.0, 0.4, 2.5, 9.0):
        got = {r.source: r.target for r in source_targets(table, WEIGHTS, share, 3.0).collect()}
        wanted = shared_out(sizes, share)
        assert got == {s: pytest.approx(wanted[s]) for s in sizes}


def test_mix_meets_targets_and_repeats(spark, small_dir):
    rows = quality_mix(spark, small_dir).collect()
    assert sorted(r.doc_id for r in rows) == list(range(200))
    assert sorted(map(tuple, rows)) == sorted(map(tuple, quality_mix(spark, small_dir).collect()))
    taken = defaultdict(int)
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size and (not r.size or r.taken % r.size == 0)
        taken[r.source_size, r.target] += r.taken
    for (_, target), words in taken.items():
        assert abs(words - target) <= max(r.size for r in rows if r.target == target) / 2 + 1e-6


def test_good_documents_come_first(spark):
    """A made-up source in which every second document has four times the weight."""
    table = spark.range(20_000).selectExpr("id doc_id", "'w w w' text", "if(id < 10000, 'a', 'b') source")
    weights = table.selectExpr("doc_id", "if(doc_id % 2 = 0, 4.0D, 1.0D) weight")
    rows = mixed(table, weights, weights=(1, 3)).where("source = 'a'").collect()
    assert sum(r.taken for r in rows) == pytest.approx(15_000, abs=3)
    good = sum(r.taken for r in rows if r.doc_id % 2 == 0) / sum(r.taken for r in rows)
    # Drawn until half of the rows are taken: shares 1 - x**4 and 1 - x with x**4 + x = 1.
    assert good == pytest.approx(0.7245, abs=0.02)


def test_odd_documents(spark):
    rows = [(1, None, None), (2, "", "a"), (3, "a b", "a"), (3, "a b", "a"), (None, "c", None), (5, "w " * 9000, "b"),
            (6, "d e", "a"), (7, " \n", "z")]
    table = spark.createDataFrame([(*r, 0, "k") for r in rows],
                                  "doc_id long, text string, source string, slice int, key string")
    weights = spark.createDataFrame([(3, 2.0), (3, 1.0), (6, 0.0), (5, float("nan")), (99, 1.0)],
                                    "doc_id long, weight double")
    got = mixed(table, weights).collect()
    assert sorted((r.doc_id or 0, r.size) for r in got) == [(0, 1), (1, 0), (2, 0), (3, 2), (3, 2), (5, 9000), (6, 2), (7, 0)]
    assert all(r.taken <= 3 * r.size for r in got)
    assert mixed(table.limit(0)).collect() == []
