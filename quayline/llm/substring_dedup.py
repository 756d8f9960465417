"""Removal of passages that occur more than once in a corpus.

Of every ten neighbouring runs of ten words, the one with the least hash is a
mark.  Equal passages have equal marks wherever they stand and however they are
punctuated, and the marks of a passage leave no gap.  The digests of the marks are
grouped over the whole corpus; only the earliest occurrence, by doc_id and place,
stays.  Adjoining repeated marks make a stretch, whose ends are then moved word by
word as far as the kept copy goes on alike.  Whole lines and paragraphs are grouped
as well, and their later occurrences go whatever their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayline.llm.storage import written
from quayline.llm.word_hash import mix, text_bytes, text_words
from quayline.sources.tables import read_table

# Words of a mark, and the number of neighbouring runs of which one is a mark.
MARK_WORDS = 10
# Least words of a repeated stretch that is removed.
STRETCH_WORDS = 30
# Digests whose rows are matched without moving them.
FREQUENT = 1000

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _marks(words: np.ndarray, sums: np.ndarray, down: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words and digests of the marks of several texts; ``owner`` tells the texts apart."""
    reach = 2 * MARK_WORDS - 1
    if len(words) < reach:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    runs = mix((sums[MARK_WORDS:] - sums[:-MARK_WORDS]) * down[:len(words) - MARK_WORDS + 1])
    least = np.lib.stride_tricks.sliding_window_view(runs, MARK_WORDS).argmin(axis=1) + np.arange(len(words) - reach + 1)
    firsts = np.unique(least[owner[:len(least)] == owner[reach - 1:]])
    return firsts, runs[firsts]


def _lines(sums: np.ndarray, down: np.ndarray, owner: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, ...]:
    """First words, end words and digests of all lines, and of the paragraphs that
    have several; ``breaks`` counts the line breaks before each word."""
    firsts, stops = [], []
    for least in (1, 2):  # a blank line parts paragraphs
        new = np.ones(len(owner), dtype=bool)
        new[1:] = (np.diff(breaks) >= least) | (owner[1:] != owner[:-1])
        firsts.append(np.flatnonzero(new))
        stops.append(np.append(firsts[-1][1:], len(owner))[:len(firsts[-1])])
    several = breaks[stops[1] - 1] > breaks[firsts[1]]
    first, stop = np.concatenate([firsts[0], firsts[1][several]]), np.concatenate([stops[0], stops[1][several]])
    order = np.argsort(first, kind="stable")
    first, stop = first[order], stop[order]
    return first, stop, mix((sums[stop] - sums[first]) * down[first] + (stop - first).astype(np.uint64))


def _mark_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of doc_id, the marks (digests, first words, whether an equal mark before
    it overlaps) and the lines (digests, first and end words, start and end offsets)."""
    up, down = _powers(_FACTOR, 1 << 12), _powers(_INVERSE, 1 << 12)
    for batch in batches:
        data, bounds = text_bytes(batch.column(1))
        for row, counts, words, spans in text_words(batch.column(1)):
            if len(words) >= len(up):
                up, down = _powers(_FACTOR, 2 * len(words)), _powers(_INVERSE, 2 * len(words))
            sums = np.zeros(len(words) + 1, dtype=np.uint64)
            np.cumsum(words * up[:len(words)], out=sums[1:])
            owner = np.repeat(np.arange(len(counts)), counts)
            firsts, digests = _marks(words, sums, down, owner)
            own = owner[firsts]
            over = np.zeros(len(firsts), dtype=bool)
            over[1:] = (digests[1:] == digests[:-1]) & (np.diff(firsts) < MARK_WORDS) & (own[1:] == own[:-1])
            begin = np.cumsum(counts) - counts
            piece, spans = data[bounds[row]:bounds[row + len(counts)]], spans - bounds[row]
            points = np.concatenate(([0], np.cumsum((piece & 0xC0) != 0x80)))  # code points before a byte
            breaks = np.concatenate(([0], np.cumsum(piece == 10)))[spans[:, 0]]
            line, stop, line_digests = _lines(sums, down, owner, breaks)
            of = owner[line]
            shift = points[bounds[row:row + len(counts)] - bounds[row]][of]

            def lists(of: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
                ends = pa.array(np.searchsorted(of, np.arange(len(counts) + 1)), pa.int32())
                return [pa.ListArray.from_arrays(ends, pa.array(c)) for c in columns]

            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(counts)),
                 *lists(own, digests.view(np.int64), (firsts - begin[own]).astype(np.int32), over),
                 *lists(of, line_digests.view(np.int64), (line - begin[of]).astype(np.int32),
                        (stop - begin[of]).astype(np.int32), points[spans[line, 0]] - shift,
                        points[spans[stop - 1, 1]] - shift)],
                names=["doc_id", "digest", "first", "over", "line", "line_first", "line_stop", "line_start", "line_end"])


def _surrounding_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (doc_id, text, places): for each place ``at`` between two words, the
    words before it (side -1) or after it (side 1), nearest first, and the offsets
    at which a stretch begins or ends that takes in none, one, two ... of them."""
    for batch in batches:
        data, bounds = text_bytes(batch.column(1))
        for row, counts, hashes, spans in text_words(batch.column(1)):
            begin = int(bounds[row])
            piece = data[begin:bounds[row + len(counts)]]
            points = np.concatenate(([0], np.cumsum((piece & 0xC0) != 0x80)))  # code points before a byte
            stops, out = np.cumsum(counts), []
            for i, places in enumerate(batch.column(2).slice(row, len(counts)).to_pylist()):
                low, high = int(stops[i] - counts[i]), int(stops[i])
                shift, doc_id = points[bounds[row + i] - begin], batch.column(0)[row + i].as_py()
                for place in places:
                    at = low + place["at"]
                    if place["side"] < 0:
                        least = max(low, at - MARK_WORDS + 1)
                        words, ends = hashes[least:at][::-1], spans[least:at + 1, 0][::-1]
                    else:
                        most = min(high, at + MARK_WORDS - 1)
                        words, ends = hashes[at:most], spans[at - 1:most, 1]
                    out.append((doc_id, place["at"], place["side"], words.view(np.int64), points[ends - begin] - shift))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], kind) for k, kind in enumerate(
                (pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64())))],
                names=["doc_id", "at", "side", "words", "offsets"])


def _joined_up(pieces: DataFrame, *more: Column) -> DataFrame:
    """Make one piece of those that overlap or adjoin; ``more`` are further aggregates."""
    in_order = Window.partitionBy("doc_id").orderBy("first", "stop")
    gap = F.col("first") > F.coalesce(F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    return pieces.withColumn("gap", gap.cast("int")).withColumn("piece", F.sum("gap").over(in_order)) \
        .groupBy("doc_id", "piece").agg(F.min("first").alias("first"), F.max("stop").alias("stop"), *more).drop("piece")


def _grown(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Move the ends of each piece outwards while the next word is the kept copy's
    next word too, and add the offsets in the text.

    The next mark is less than ``MARK_WORDS`` words on, so no end moves further.
    """
    ends = pieces.select("doc_id", F.col("first").alias("piece"), F.inline(F.array(
        F.struct(F.lit(-1).alias("side"), F.col("first").alias("at"), F.col("head.doc_id").alias("kept_doc_id"),
                 F.col("head.first").alias("kept_at")),
        F.struct(F.lit(1).alias("side"), F.col("stop").alias("at"), F.col("tail.doc_id").alias("kept_doc_id"),
                 (F.col("tail.first") + MARK_WORDS).alias("kept_at")))))
    places = ends.select("doc_id", "at", "side").union(ends.select("kept_doc_id", "kept_at", "side")) \
        .groupBy("doc_id").agg(F.collect_set(F.struct("at", "side")).alias("places"))
    around = written(texts.join(places, "doc_id").select("doc_id", "text", "places").mapInArrow(
        _surrounding_rows, "doc_id long, at int, side int, words array<long>, offsets array<long>"), "substring_ends")
    kept = around.select(F.col("doc_id").alias("kept_doc_id"), F.col("at").alias("kept_at"), "side",
                         F.col("words").alias("kept_words"))
    alike = F.zip_with("words", "kept_words", lambda x, y: F.coalesce(x == y, F.lit(False)))
    more = (F.array_position(F.concat(alike, F.array(F.lit(False))), False) - 1).cast("int")
    moved = ends.join(around, ["doc_id", "at", "side"]).join(kept, ["kept_doc_id", "kept_at", "side"]) \
        .withColumn("more", more).withColumn("offset", F.get("offsets", F.col("more"))) \
        .withColumn("at", F.col("at") + F.col("side") * F.col("more"))
    left = F.col("side") < 0
    return moved.groupBy("doc_id", "piece").agg(
        F.min("at").alias("first"), F.max("at").alias("stop"), F.min("offset").alias("start"),
        F.max("offset").alias("end"), F.max(F.when(left, F.col("kept_doc_id"))).alias("kept_doc_id")).drop("piece")


def _later(keys: DataFrame) -> DataFrame:
    """The rows that are not the first with their digest, and the place that is (``kept``).

    The rows of the most frequent digests, such as a line that a third of all
    documents has, are matched where they lie; only the others are shuffled.
    """
    earliest = written(keys.groupBy("digest").agg(F.min(F.struct("doc_id", "first")).alias("kept"), F.count("*").alias("n"))
                       .where("n > 1"), "substring_repeats")
    frequent = written(earliest.orderBy(F.desc("n"), "digest").limit(FREQUENT).select("digest", "kept"), "substring_frequent")
    digests = F.broadcast(frequent.select("digest"))
    rare = earliest.select("digest", "kept").join(digests, "digest", "left_anti")
    return keys.join(F.broadcast(frequent), "digest") \
        .unionByName(keys.join(digests, "digest", "left_anti").join(rare, "digest")) \
        .where("doc_id <> kept.doc_id or first <> kept.first")


def repeated_stretches(documents: DataFrame, least_words: int = STRETCH_WORDS) -> DataFrame:
    """Find the stretches of text that an earlier place in the corpus has too.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  Words
    are runs of anything but ASCII white space, with A-Z as a-z.  A stretch is made
    of adjoining or overlapping passages that are not the first of their kind and
    has at least ``least_words`` words, or is made of whole lines or paragraphs of
    any length.  Within a line, a few words said over and over do not repeat
    themselves.  Null and blank texts have no stretches.  Rows that repeat a doc_id
    are one document: what they have in common is no repeat.

    Returns a row per stretch: ``doc_id``, ``start`` and ``end`` (code points of
    the original text, end exclusive), ``n_words`` and ``kept_doc_id``, a document
    that has the stretch's first words at an earlier place.  An empty table gives no rows.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    marks = written(texts.mapInArrow(
        _mark_rows, "doc_id long, digest array<long>, first array<int>, over array<boolean>, line array<long>, "
                    "line_first array<int>, line_stop array<int>, line_start array<long>, line_end array<long>"),
        "substring_marks")
    again = _later(marks.select("doc_id", F.inline(F.arrays_zip("digest", "first", "over")))) \
        .where("doc_id <> kept.doc_id or not over") \
        .select("doc_id", "first", (F.col("first") + MARK_WORDS).alias("stop"), "kept")
    pieces = written(_joined_up(again, F.min_by("kept", "first").alias("head"), F.max_by("kept", "first").alias("tail")),
                     "substring_pieces")
    lines = _later(marks.select("doc_id", F.inline(F.arrays_zip("line", "line_first", "line_stop", "line_start", "line_end")))
                   .toDF("doc_id", "digest", "first", "stop", "start", "end")) \
        .select("doc_id", "first", "stop", "start", "end", F.col("kept.doc_id").alias("kept_doc_id"))
    whole = [F.min("start").alias("start"), F.max("end").alias("end"),
             F.min(F.struct("first", "kept_doc_id"))["kept_doc_id"].alias("kept_doc_id")]
    stretches = _joined_up(_grown(pieces, texts), *whole).where(F.col("stop") - F.col("first") >= least_words)
    return _joined_up(stretches.unionByName(lines), *whole) \
        .select("doc_id", "start", "end", (F.col("stop") - F.col("first")).alias("n_words"), "kept_doc_id")


def without_stretches(documents: DataFrame, stretches: DataFrame) -> DataFrame:
    """Cut the stretches out of ``text`` and list them in ``removed`` by their
    original offsets; documents without any stay as they are."""
    cuts = stretches.groupBy(F.col("doc_id").alias("_id")) \
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed"))
    ends = F.concat(F.transform("removed", lambda r: r["start"]), F.array(F.length("text").cast("long")))
    begins = F.concat(F.array(F.lit(0).cast("long")), F.transform("removed", lambda r: r["end"]))
    kept = F.array_join(F.transform(F.arrays_zip(begins.alias("a"), ends.alias("b")),
                                    lambda r: F.substring("text", r["a"] + 1, r["b"] - r["a"])), "")
    return documents.join(cuts, F.col("doc_id") == F.col("_id"), "left").drop("_id") \
        .withColumn("text", F.when(F.col("removed").isNull(), F.col("text")).otherwise(kept))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of all documents that repeat an earlier one."""
    return repeated_stretches(read_table(spark, tables_dir, "documents"))
