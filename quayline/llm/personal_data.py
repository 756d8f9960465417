"""Sanitizing of personal data and of the terms that give it away.

Addresses, network addresses, card and phone numbers are found by pattern.  Each
distinct value is a protected entity.  A term beside an entity discloses it when
the corpus shows that the term hardly occurs without it: their pointwise mutual
information comes close to the entity's own information content.  Such terms are
sanitized as well.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.llm.storage import written
from quayline.llm.word_hash import text_words
from quayline.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
TERM = "term"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[^0-9]")
_WORD = re.compile(r"\S+")
_EDGES = ".,;:!?()[]{}<>\"'*#$%&"

# The context of an entity: words on either side, and how far to look for them.
CONTEXT_WORDS, CONTEXT_CHARS = 5, 200
# A term discloses an entity if it was seen beside it in so many different
# contexts, and tells this share of the entity's information.
LEAST_CONTEXTS = 3
DISCLOSURE = 0.8


def _luhn(digits: str) -> bool:
    double = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(double) + sum(map(int, digits[-1::-2]))) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the personal data in a text, by kind and start."""
    found, last = [], 0
    at = text.find("@")
    while at >= 0:
        before = text[last:at]
        size = len(before) - len(before.rstrip(_LOCAL))
        if size and (domain := _DOMAIN.match(text, at)):
            found.append(("email", at - size, domain.end()))
            last = domain.end()
        else:
            last = at if size == len(before) else at - size
        at = text.find("@", max(last, at + 1))
    found += (("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")))
    for m in _CARD.finditer(text):
        digits = _DIGITS.sub("", m[0]) if m.end() - m.start() >= 16 else ""
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += (("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_DIGITS.sub("", m[0])) <= 15)
    return found


def _context(text: str, start: int, end: int) -> list[tuple[str, int, int]]:
    """The terms on either side of a span, with their places."""
    low = max(0, start - CONTEXT_CHARS)
    before = list(_WORD.finditer(text[low:start]))[-CONTEXT_WORDS:]
    after = list(_WORD.finditer(text[end:end + CONTEXT_CHARS]))[:CONTEXT_WORDS]
    terms = []
    for m, shift in [*((m, low) for m in before), *((m, end) for m in after)]:
        word = m[0].rstrip(_EDGES)
        lead = len(word) - len(word.lstrip(_EDGES))
        if len(word) > lead:
            terms.append((word[lead:].lower(), shift + m.start() + lead, shift + m.start() + len(word)))
    return terms


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
_BESIDE = pa.list_(pa.struct([("entity", pa.string()), ("context", pa.string()), ("term", pa.string()),
                              ("start", pa.int64()), ("end", pa.int64())]))


def _span_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, beside = [], []
        for text in batch.column(1):
            text = text.as_py() or ""
            own = base_spans(text)
            spans.append([{"kind": k, "start": a, "end": b} for k, a, b in own])
            terms = []
            for kind, a, b in own:
                entity = text[a:b].lower() if kind in ("email", "ip") else _DIGITS.sub("", text[a:b])
                near = [t for t in _context(text, a, b) if all(t[2] <= s or t[1] >= e for _, s, e in own)]
                context = hashlib.md5(" ".join(t for t, _, _ in near).encode()).hexdigest()
                terms += ({"entity": entity, "context": context, "term": t, "start": s, "end": e} for t, s, e in near)
            beside.append(terms)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, _SPANS), pa.array(beside, _BESIDE)],
                                         names=["doc_id", "spans", "beside"])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word hash, documents with it), added up over a few hundred texts."""
    for batch in batches:
        for _, counts, hashes, _ in text_words(batch.column(0)):
            rows = np.repeat(np.arange(len(counts)), counts)
            order = np.lexsort((rows, hashes))
            hashes, rows = hashes[order], rows[order]
            new = np.ones(len(hashes), dtype=bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
            words, documents = np.unique(hashes[new], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(documents)],
                                             names=["word", "documents"])


def _hashed_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, counts, hashes, _ in text_words(batch.column(1)):
            first = np.cumsum(counts) - counts
            yield pa.RecordBatch.from_arrays(
                [*(c.slice(row, len(counts)) for c in batch.columns), pa.array(hashes.view(np.int64)[first])],
                names=[*batch.schema.names, "word"])


def disclosing_terms(documents: DataFrame, beside: DataFrame) -> DataFrame:
    """(entity, term) of the terms that give an entity away.

    ``beside`` has a row for each ``entity``, ``context`` and ``term``.  Contexts
    that repeat, as in copies of a document, count once.
    """
    seen = beside.select("entity", "context", "term").distinct()
    contexts = seen.groupBy("entity").agg(F.countDistinct("context").alias("of_entity"))
    pairs = written(seen.groupBy("entity", "term").agg(F.count("*").alias("together"))
                    .where(F.col("together") >= LEAST_CONTEXTS).join(contexts, "entity")
                    .select("entity", "term", "together", "of_entity")
                    .mapInArrow(_hashed_terms, "entity string, term string, together long, of_entity long, word long"),
                    "personal_terms")
    total = F.lit(float(max(documents.count(), 1)))
    everywhere = documents.select("text").mapInArrow(_word_counts, "word long, documents long") \
        .join(pairs.select("word").distinct(), "word").groupBy("word").agg(F.sum("documents").alias("of_term"))
    of_term = F.greatest("of_term", "together")
    information = F.log(total / F.col("of_entity"))
    mutual = F.log(total * F.col("together") / (of_term * F.col("of_entity")))
    return pairs.join(everywhere, "word").where(mutual >= DISCLOSURE * information).select("entity", "term")


def personal_data(documents: DataFrame) -> DataFrame:
    """Find personal data and the terms that disclose it in every text.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored and
    null counts as an empty text.  Returns a row per input row: ``doc_id`` and
    ``spans``, an array of (``kind``, ``start``, ``end``) in code points, end
    exclusive, ordered by kind (email, ip, card, phone, term) and start.  Rows
    that repeat a doc_id share their terms.  An empty table gives no rows.
    """
    kind = dict(documents.dtypes)["doc_id"]
    rows = written(documents.select("doc_id", "text").mapInArrow(
        _span_rows, f"doc_id {kind}, spans array<struct<kind: string, start: long, end: long>>, beside array<struct<"
                    "entity: string, context: string, term: string, start: long, end: long>>"), "personal_spans")
    beside = rows.select("doc_id", F.inline("beside"))
    added = beside.join(disclosing_terms(documents, beside), ["entity", "term"]) \
        .groupBy(F.col("doc_id").alias("_id")).agg(F.sort_array(F.collect_set(
            F.struct(F.lit(TERM).alias("kind"), "start", "end"))).alias("terms"))
    return rows.join(added, F.col("doc_id") == F.col("_id"), "left") \
        .select("doc_id", F.when(F.col("terms").isNull(), F.col("spans"))
                .otherwise(F.concat("spans", "terms")).alias("spans"))


def _sanitized_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            pieces, at = [], 0
            for span in sorted(spans or (), key=lambda s: (s["start"], -s["end"])):
                if span["start"] >= at:
                    pieces += [text[at:span["start"]], f"<{span['kind']}>"]
                at = max(at, span["end"])
            texts.append(text if not pieces else "".join([*pieces, text[at:]]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])


def sanitized(documents: DataFrame, found: DataFrame) -> DataFrame:
    """(doc_id, text) with every span replaced by its kind, as ``<email>``."""
    return documents.select("doc_id", "text").join(found.select("doc_id", "spans"), "doc_id", "left") \
        .mapInArrow(_sanitized_rows, f"doc_id {dict(documents.dtypes)['doc_id']}, text string")


def personal_data_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and digests of the personal data in all documents."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != TERM)
    return personal_data(read_table(spark, tables_dir, "documents")) \
        .select("doc_id", *map(count, KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined("spans").alias("spans"))
