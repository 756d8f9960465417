"""Personal data against plain patterns, and disclosing terms on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

from quayline.llm.personal_data import base_spans, personal_data, personal_data_digest, sanitized


def _plain(text):
    """The patterns as they are stated, without regard to speed."""
    def luhn(digits):
        return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    def number(m):
        return re.sub("[^0-9]", "", m[0])

    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(number(m)) <= 19 and luhn(number(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(number(m)) <= 15)]
    return [(kind, *m.span()) for kind, rule, good in rules for m in re.finditer(rule, text) if good(m)]


def test_patterns():
    rng = random.Random(2)
    parts = ["a", "b.c", "@", "@", ".", "x@y.com", "1", "25", "255", "300", "1.2.3.4", "0001.2.3.4", " ", "-", "+", "+1 (555) 010-9999",
             "4111 1111 1111 1111", "4111111111111112", "é", "%", "\n", "a@b", "@c.d-e", "_"]  # made-up values
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 12)))
        assert base_spans(text) == _plain(text), text
    for long in ("x" * 300_000, "1" * 300_000, "1." * 150_000, "a@" * 150_000, "+1" + " " * 300_000):
        assert isinstance(base_spans(long), list)


def test_digest_of_all_documents(spark, mid_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{mid_dir}/documents.parquet").collect()}
    rows = personal_data_digest(spark, mid_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = _plain(texts[r.doc_id])
        base = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest() and r.spans.startswith(base)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[0] == k for s in spans)
                                                            for k in ("email", "ip", "card", "phone")]


def test_terms_that_disclose_an_entity(spark):
    rng = random.Random(4)

    def word():
        return "".join(rng.choices("abcdefgh", k=4))

    texts = [f"{' '.join(word() for _ in range(9))} the {word()} Zorblat, the a.zorb@example.com {word()} {word()}"
             for _ in range(6)]  # made-up person
    texts += [" ".join(word() for _ in range(20)) + " the end" for _ in range(60)]
    texts += [f"copy qwertz b@example.com {i // 9}" for i in range(9)] + [None, "", "Zorblat"]
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    found = personal_data(table)
    rows = {r.doc_id: [tuple(s) for s in r.spans] for r in found.collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        names = [texts[i][a:b] for k, a, b in rows[i] if k == "term"]
        assert names == (["Zorblat"] if i < 6 else [])
    clean = {r.doc_id: r.text for r in sanitized(table, found).collect()}
    assert "<term>, the <email> " in clean[0] and clean[len(texts) - 3] is None and clean[20] == texts[20]
    assert personal_data(table.limit(0)).collect() == []
