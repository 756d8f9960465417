"""Connected components against a plain search."""

from __future__ import annotations

import random

import pytest

from quayline.llm import components as cc


def reachable(edges: list[tuple[int, int]]) -> dict[int, int]:
    near: dict[int, set[int]] = {}
    for a, b in edges:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found: dict[int, int] = {}
    for start in sorted(near):
        todo = [start] if start not in found else []
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return found


def graphs() -> dict[str, list[tuple[int, int]]]:
    rng = random.Random(5)
    path = list(range(-40, 260))
    rng.shuffle(path)
    return {
        "empty": [],
        "loops and repeats": [(1, 1), (2, 3), (3, 2), (2, 3)],
        "path": list(zip(path, path[1:])),
        "hub": [(500, n) for n in range(300)],
        "scattered": [(rng.randrange(400), rng.randrange(400)) for _ in range(220)],
    }


@pytest.mark.parametrize("name", graphs())
def test_components(spark, name):
    edges = graphs()[name]
    # Many partitions, so that no task sees a whole component at first.
    table = spark.createDataFrame(edges, "a long, b long").repartition(16)
    rows = cc.components(table).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == reachable(edges)


def test_star_steps_without_folding(spark, monkeypatch):
    monkeypatch.setattr(cc, "_folded", lambda batches: batches)
    edges = graphs()["path"][:60]
    assert dict(cc.components(spark.createDataFrame(edges, "a long, b long")).collect()) == reachable(edges)
