"""Fill-in-the-middle training texts by a secondary sort of text pieces.

A text is cut at line ends into a prefix, a middle and a suffix, which change
places.  Each part leaves its task as pieces of bounded size, keyed by document and
place in the output.  A shuffle by document with a sort by place brings them into
order, so a text is put together, or only digested, while its pieces stream by, and
no text is held whole after it was cut.  A second sort of the same partitions
brings the output's pieces back into the order of the original.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
RESTORED = (PREFIX, MIDDLE, SUFFIX)
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
# Most characters of a piece; characters and rows at which an Arrow batch is sent.
PIECE_CHARS, BATCH_CHARS, BATCH_ROWS = 1 << 16, 1 << 22, 10_000


@dataclass(frozen=True)
class Rates:
    """Percent of texts that are transformed, and of these in the order spm."""
    transformed: int = 100
    spm: int = 50
    seed: int = 7


_ABOUT = [("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())]
_OWNER = [("doc_id", pa.int64()), ("text_key", pa.binary())]
PIECES = pa.schema([*_OWNER, ("place", pa.int64()), ("piece", pa.string()), *_ABOUT])
LABELLED = pa.schema([*_OWNER, ("part", pa.int32()), ("place", pa.int64()), ("piece", pa.string()), *_ABOUT,
                      ("output_sha256", pa.string()), ("copies", pa.int64())])
TEXTS = pa.schema([("doc_id", pa.int64()), *_ABOUT, ("output", pa.string())])
DIGESTS = pa.schema([("doc_id", pa.int64()), *_ABOUT, ("output_sha256", pa.string()),
                     ("restored_sha256", pa.string())])
PIECES_DDL = ("doc_id long, text_key binary, place long, piece string, n long, form string, "
              "prefix_chars long, middle_chars long")


def _line_end(text: str, lines: int) -> int:
    """The offset after the first ``lines`` lines."""
    at = 0
    for _ in range(lines):
        at = text.find("\n", at) + 1
        if not at:
            return len(text)
    return at


def cut(doc_id: int | None, text: str, rates: Rates) -> tuple[int, str, dict[str, str]]:
    """A text's number of lines, form, and parts by mark in output order; a plain
    text is one part without a mark."""
    n = text.count("\n") + (not text.endswith("\n") and text != "")
    digest = hashlib.sha256(f"{rates.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, chance, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or any(mark in text for mark in MARKS) or chance % 100 >= rates.transformed:
        return n, "plain", {"": text}
    form = "spm" if order % 100 < rates.spm else "psm"
    first, last = sorted((one % (n + 1), two % (n + 1)))
    start = _line_end(text, first)
    stop = start + _line_end(text[start:], last - first)
    parts = {PREFIX: text[:start], MIDDLE: text[start:stop], SUFFIX: text[stop:]}
    return n, form, {mark: parts[mark] for mark in ORDERS[form]}


def _pieces(rates: Rates):
    """Rows of ``PIECES`` from (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                doc_id, text = doc_id.as_py(), text.as_py() or ""
                n, form, parts = cut(doc_id, text, rates)
                key = hashlib.md5(text.encode()).digest()
                sizes = (None, None) if form == "plain" else (len(parts[PREFIX]), len(parts[MIDDLE]))
                place = 0
                for mark, part in parts.items():
                    part = mark + part
                    for at in range(0, len(part) or 1, PIECE_CHARS):
                        piece = part[at:at + PIECE_CHARS]
                        rows.append((doc_id, key, place, piece, n, form, *sizes))
                        place += 1
                        held += len(piece)
                        if held >= BATCH_CHARS:
                            yield _batch(rows, PIECES)
                            rows, held = [], 0
        if rows:
            yield _batch(rows, PIECES)

    return run


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def output_pieces(documents: DataFrame, rates: Rates = Rates()) -> DataFrame:
    """The transformed texts as pieces, in order within each partition.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    text counts as empty.  Returns ``doc_id``, ``text_key`` (a hash of the original
    text), ``place``, ``piece``, and of the text ``n`` (lines), ``form`` (``psm``,
    ``spm`` or ``plain``), ``prefix_chars`` and ``middle_chars`` (null if plain).
    All pieces of a text lie in one partition, one after the other; rows that repeat
    both id and text repeat each piece.
    """
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .mapInArrow(_pieces(rates), PIECES_DDL) \
        .repartition("doc_id", "text_key").sortWithinPartitions("doc_id", "text_key", "place")


def _by_text(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[tuple]]:
    """The rows of each text of sorted pieces, as they stream by."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return (group for _, group in groupby(rows, itemgetter(0, 1)))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of ``TEXTS`` per text, with its pieces put together."""
    rows, held = [], 0
    for group in _by_text(batches):
        pieces, copies = {}, 0
        for doc_id, _, place, piece, *about in group:
            copies += place == 0
            pieces[place] = piece
        for _ in range(copies):
            rows.append((doc_id, *about, "".join(pieces.values())))
            held += len(rows[-1][-1])
            if held >= BATCH_CHARS or len(rows) >= BATCH_ROWS:
                yield _batch(rows, TEXTS)
                rows, held = [], 0
    yield _batch(rows, TEXTS)


def transformed(documents: DataFrame, rates: Rates = Rates()) -> DataFrame:
    """The training texts: a row per input row with ``doc_id``, ``n``, ``form``,
    ``prefix_chars``, ``middle_chars`` and ``output``, as in :func:`output_pieces`.
    An empty table gives no rows."""
    return output_pieces(documents, rates).mapInArrow(
        _joined, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pieces of the output without marks and with their part's place in the
    original; behind each text a row with its digest and number of copies."""
    rows, held = [], 0
    for group in _by_text(batches):
        digest, copies, last, part = hashlib.sha256(), 0, None, 0
        for doc_id, key, place, piece, *about in group:
            copies += place == 0
            if place == last:
                continue
            last = place
            digest.update(piece.encode())
            if about[1] != "plain" and piece.startswith(MARKS):
                part = RESTORED.index(piece[:3])
                piece = piece[3:]
            rows.append((doc_id, key, part, place, piece, None, None, None, None, None, None))
            held += len(piece)
            if held >= BATCH_CHARS:
                yield _batch(rows, LABELLED)
                rows, held = [], 0
        rows.append((doc_id, key, len(MARKS), 0, "", *about, digest.hexdigest(), copies))
        if len(rows) >= BATCH_ROWS:
            yield _batch(rows, LABELLED)
            rows, held = [], 0
    yield _batch(rows, LABELLED)


def _restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of ``DIGESTS`` per text from its pieces in the original order."""
    rows = []
    for group in _by_text(batches):
        digest = hashlib.sha256()
        for doc_id, _, _, _, piece, *about, output_sha256, copies in group:
            digest.update(piece.encode())
        rows += [(doc_id, *about, output_sha256, digest.hexdigest())] * copies
        if len(rows) >= BATCH_ROWS:
            yield _batch(rows, DIGESTS)
            rows = []
    yield _batch(rows, DIGESTS)


def round_trips(documents: DataFrame, rates: Rates = Rates()) -> DataFrame:
    """Digests of every training text and of the original rebuilt from it.

    The output's pieces are digested in order, stripped of their marks, sorted back
    within their partition by part (prefix, middle, suffix) and digested again.  An
    output has kept its text if ``restored_sha256`` is the text's own digest.

    Returns a row per input row: ``doc_id``, ``n``, ``form``, ``prefix_chars``,
    ``middle_chars``, ``output_sha256`` and ``restored_sha256`` (lower-case hex of
    the UTF-8 bytes).  An empty table gives no rows.
    """
    return output_pieces(documents, rates) \
        .mapInArrow(_labelled, "doc_id long, text_key binary, part int, place long, piece string, n long, "
                               "form string, prefix_chars long, middle_chars long, output_sha256 string, copies long") \
        .sortWithinPartitions("doc_id", "text_key", "part", "place") \
        .mapInArrow(_restored, "doc_id long, n long, form string, prefix_chars long, middle_chars long, "
                               "output_sha256 string, restored_sha256 string")


def infilling_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of all documents as fill-in-the-middle texts, half of them in
    each order."""
    return round_trips(read_table(spark, tables_dir, "documents"))
