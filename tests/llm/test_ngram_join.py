"""The n-gram join against comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayline.llm.ngram_join import _neighbour_rows, similar_documents


def _grams(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _brute_force(rows, size, threshold):
    sets = {i: _grams(t, size) for i, t in rows}
    label = {i: i for i in sets}
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a]
             and len(sets[a] & sets[b]) * 100 >= round(threshold * 100) * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return sorted((i, len(sets[i]), label[i]) for i in ids)


def _invented_rows(seed):
    """Made-up texts: chains of edited copies, shared passages and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=60))
    texts = [None, "", " \n\t", "one", "ONE", "one two", "One  two\n", "é È", "é È", "x" * 200_000]
    for n in (5, 7, 9, 12, 20, 45, 120, 400):
        for _ in range(3):
            text = rng.choices(words, k=n)
            for _ in range(9):
                text = list(text)
                for _ in range(max(1, n // 60)):
                    text[rng.randrange(len(text))] = rng.choice(words)
                if rng.random() < 0.3:
                    text.insert(rng.randrange(len(text)), rng.choice(words))
                texts.append(" ".join(text) + (f" {passage}" if rng.random() < 0.2 else ""))
    hub = rng.choices(words, k=150)
    for _ in range(60):  # a large group around one text
        text = list(hub)
        for _ in range(rng.randrange(1, 8)):
            text[rng.randrange(len(text))] = rng.choice(words)
        texts.append(" ".join(text))
    rng.shuffle(texts)
    return [(7 * i + 3, t) for i, t in enumerate(texts)]


def test_groups_equal_those_of_all_pairs(spark):
    for seed, size, threshold in ((1, 4, 0.85), (2, 5, 0.8)):
        rows = _invented_rows(seed)
        table = spark.createDataFrame([(i, t, "x", 1) for i, t in rows],
                                      "doc_id long, text string, component_id string, node int")
        got = sorted(map(tuple, similar_documents(table.repartition(5), size, threshold).collect()))
        assert got == _brute_force(rows, size, threshold)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_last_rows_of_a_very_large_block_are_members():
    n = 100_010
    batches = [pa.RecordBatch.from_arrays([pa.array(np.full(size, block)), pa.array(np.arange(size))],
                                          names=["block", "set_key"]) for block, size in ((7, n), (8, 2))]
    for given in (batches[:1], batches):
        rows = pa.Table.from_batches(_neighbour_rows(iter(given)))
        members = rows.filter(pc.equal(rows["block"], 7))["a"].to_pylist()
        assert sorted(members) == list(range(n))
        assert not pc.any(pc.equal(rows["block"], 8)).as_py()


def test_every_row_of_a_large_block_meets_the_first_ones():
    n = 250_000
    keys = np.arange(n)[::-1]
    batches = [pa.RecordBatch.from_arrays([pa.array(np.full(len(part), 7)), pa.array(part)], names=["block", "set_key"])
               for part in np.split(keys, 25)]
    rows = pa.Table.from_batches(_neighbour_rows(iter(batches))).filter(pc.field("block").is_null())
    met = set(zip(rows["a"].to_pylist(), rows["b"].to_pylist()))
    assert all((first, key) in met for first in keys[:2].tolist() for key in keys[2:].tolist())
