"""Removal of repeated passages: made-up texts with planted passages."""

from __future__ import annotations

import random

from quayline.llm.substring_dedup import repeated_stretches, without_stretches


def _prose(rng, n):
    """Invented words with a full stop or comma now and then."""
    return " ".join("".join(rng.choices("aeioulmnrst", k=rng.randrange(2, 9))) + rng.choice(["", "", "", "", ",", "."])
                    for _ in range(n))


def test_planted_passages_are_found_and_cut(spark):
    rng = random.Random(11)
    passage, line = _prose(rng, 60), "Äh. All rights reserved, of course."
    texts = {i: f"{_prose(rng, 80)} é\n{line}\n{_prose(rng, 70)}" for i in range(40)}
    for i in range(5, 20):
        at = texts[i].index(" ", rng.randrange(200))
        texts[i] = f"{texts[i][:at]} {passage}{texts[i][at:]}"
    texts |= {50: None, 51: "", 52: "short", 53: texts[3], 54: "NO!! WAY!! " * 3, 55: "word " * 50_000}
    table = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, start int")
    rows = repeated_stretches(table).collect()
    lines = [r for r in rows if texts[r.doc_id][r.start:r.end] == line]
    assert sorted((r.doc_id, r.n_words, r.kept_doc_id) for r in lines) == [(i, 6, 0) for i in range(1, 40)]
    assert {r.doc_id for r in rows if r not in lines} == {*range(6, 20), 53}
    for r in rows:
        if r in lines:
            continue
        stretch = texts[r.doc_id][r.start:r.end]
        assert len(stretch.split()) == r.n_words
        if r.doc_id == 53:
            assert (stretch, r.kept_doc_id) == (texts[3][:len(stretch)], 3) and r.n_words > 140
        else:
            assert stretch in passage and r.n_words >= 40
            assert 5 <= r.kept_doc_id < r.doc_id  # the first to have the stretch's first clause whole
    cut = {r.doc_id: r for r in without_stretches(table, repeated_stretches(table)).collect()}
    for i, text in texts.items():
        spans = sorted((r.start, r.end) for r in rows if r.doc_id == i)
        assert cut[i].removed == ([tuple(s) for s in spans] or None)
        for a, b in reversed(spans):
            text = text[:a] + text[b:]
        assert cut[i].text == text
    assert repeated_stretches(table.limit(0)).collect() == []


def test_passages_without_punctuation_are_found_whole(spark):
    rng = random.Random(5)

    def plain(n):
        return " ".join("".join(rng.choices("aeioulmnrst", k=rng.randrange(3, 9))) for _ in range(n))

    passage, part = plain(50), plain(30)
    texts = [f"{plain(60)} {passage} {plain(60)}" for _ in range(12)] + [f"{part} {plain(9)}", f"é {plain(9)} {part}"]
    texts += [" ".join(passage.split()[12:30]) + " " + plain(20)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in repeated_stretches(table).collect()}
    assert {i: texts[i][r.start:r.end] for i, r in rows.items()} == {i: passage for i in range(1, 12)} | {13: part}
    assert all(r.n_words == len(texts[i][r.start:r.end].split()) and r.kept_doc_id < i for i, r in rows.items())


def test_short_lines_and_paragraphs_stay_once(spark):
    texts = ["One two\nthree four.\n\nLast  line", "é Own\n one  TWO three four. \n\nother",
             "last line\nnew\nlast line\n", "new two"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted((r.doc_id, texts[r.doc_id][r.start:r.end], r.kept_doc_id) for r in repeated_stretches(table).collect())
    assert rows == [(1, "one  TWO three four.", 0), (2, "last line", 0), (2, "last line", 0)]
