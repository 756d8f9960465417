"""Fill-in-the-middle texts: an exact round trip and a plain computation."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

from quayline.llm.fill_in_middle import PIECE_CHARS, Rates, infilling_digests, round_trips, transformed
from quayline.sources.tables import read_table


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected(doc_id, text, rates=Rates()):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = hashlib.sha256(f"{rates.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(h[i:i + 8], 16) for i in range(0, 32, 8)]
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rates.transformed:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < rates.spm:
        return doc_id, n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return doc_id, n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_all_documents_come_back(spark, small_dir):
    docs = [tuple(r) for r in read_table(spark, small_dir, "documents").select("doc_id", "text").collect()]
    got = infilling_digests(spark, small_dir).collect()
    wanted = [(*expected(*d)[:5], sha(expected(*d)[5]), sha(d[1] or "")) for d in docs]
    assert sorted(map(tuple, got)) == sorted(wanted)
    assert {r.form for r in got} >= {"psm", "spm"}


def test_odd_documents(spark):
    """Texts made up to hold no lines, marks, very long lines and repeated rows."""
    long_lines = "\n".join(str(i) * 30_000 for i in range(1, 9))
    rows = [(1, None), (2, ""), (3, "\n"), (4, "one line"), (5, "a <P> b\nc"), (6, long_lines), (6, long_lines),
            (6, "other\ntext\n"), (None, "x\ny"), (7, "é ü\r\n𝄞\n\n"), (8, "<\nS>\n<S\n>"), (9, "w " * PIECE_CHARS)]
    table = spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id long, text string, piece string, n int")
    for rates in (Rates(), Rates(transformed=50, spm=0, seed=3)):
        assert Counter(map(tuple, transformed(table, rates).collect())) == Counter(expected(*r, rates) for r in rows)
        assert Counter((r.doc_id, r.restored_sha256) for r in round_trips(table, rates).collect()) == \
            Counter((i, sha(t or "")) for i, t in rows)
    assert transformed(table.limit(0)).collect() == [] and round_trips(table.limit(0)).collect() == []
