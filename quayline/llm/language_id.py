"""Language identification with a bit-sliced Bloom filter of character n-grams.

One bit per language is kept in every slot of the filter.  The bitwise "and" of
an n-gram's slots names all languages that contain it.  A text belongs to the
language with the most n-grams, once each count is corrected for the share of
n-grams that the filter would report by chance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayline.llm.word_hash import PIECE_BYTES, text_bytes
from quayline.sources.tables import read_table

UNKNOWN = "und"
SLOT_BITS = 20
# Odd 31-bit factors of the filter's hash functions.
FACTORS = (0x5E3779B1, 0x65EBCA77, 0x42B2AE3D)
# An n-gram belongs to a language if it is at least this share as frequent there
# as in the language where it is most frequent.
SHARE = 0.4


def _letters() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[:128] = 32
    table[97:123] = table[65:91] = np.arange(97, 123)
    return table


_LETTERS = _letters()


def _grams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, four bytes as a number) of all n-grams; letters of the Latin-1
    range count as small ones, ASCII signs and digits as blanks."""
    blank, two, none = (pa.scalar(s, pa.large_string()) for s in (" ", "  ", ""))
    padded = pc.binary_join_element_wise(blank, pc.fill_null(column.cast(pa.large_string()), ""), two, none)
    data, bounds = text_bytes(padded)
    last = (bounds[1:, None] - [1, 2, 3]).ravel()  # their n-grams would reach into the next text
    for at in range(0, len(data), PIECE_BYTES):
        piece = _LETTERS[data[at:at + PIECE_BYTES + 3]]
        capital = (piece[1:] >= 0x80) & (piece[1:] <= 0x9E) & (piece[:-1] == 0xC3)
        piece[1:][capital] += 0x20
        wide = piece.astype(np.uint32)
        codes = wide[:-3] << 24 | wide[1:-2] << 16 | wide[2:-1] << 8 | wide[3:]
        rows = np.repeat(np.arange(len(column)), np.diff(np.clip(bounds - at, 0, len(codes))))
        keep = np.ones(len(codes), dtype=bool)
        keep[last[(last >= at) & (last < at + len(codes))] - at] = False
        yield rows[keep], codes[keep]


def _slots(codes: np.ndarray) -> Iterator[np.ndarray]:
    for factor in FACTORS:
        yield (codes * np.uint32(factor)) >> np.uint32(32 - SLOT_BITS)


@dataclass
class LanguageFilter:
    """``masks`` has a row per eight languages and a column per slot."""

    languages: list[str]
    masks: np.ndarray
    chance: np.ndarray

    def counts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Corrected n-gram counts (rows x languages) and all n-grams of a row."""
        found = np.zeros((len(column), 8 * len(self.masks)))
        total = np.zeros(len(column))
        bits = (np.arange(256)[:, None] >> np.arange(8)) & 1
        for rows, codes in _grams(column):
            slots = list(_slots(codes))
            total += np.bincount(rows, minlength=len(column))
            for k, masks in enumerate(self.masks):
                hit = masks[slots[0]]
                for slot in slots[1:]:
                    hit &= masks[slot]
                table = np.bincount(rows * 256 + hit, minlength=256 * len(column)).reshape(-1, 256)
                found[:, 8 * k:8 * k + 8] += table @ bits
        found = found[:, :len(self.languages)]
        return np.maximum(found - total[:, None] * self.chance, 0) / (1 - self.chance), total

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        languages, scores = [], np.zeros(len(column))
        counts, _ = self.counts(column)
        for i, text in enumerate(column):
            text = text.as_py()
            if not self.languages or not text or not any(map(str.isalpha, text)):
                languages.append(UNKNOWN)
                continue
            best = int(np.argmax(counts[i]))
            scores[i] = counts[i, best] / max(counts[i].sum(), 1)
            languages.append(self.languages[best])
        return languages, scores


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch.column(1).dictionary_encode()
        names, of = languages.dictionary.to_pylist(), languages.indices.to_numpy()
        for rows, codes in _grams(batch.column(0)):
            keys, counts = np.unique(of[rows].astype(np.int64) << 32 | codes, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([names[k] for k in keys >> 32], pa.string()), pa.array(keys & 0xFFFFFFFF), pa.array(counts)],
                names=["lang", "gram", "n"])


def fit(labelled: DataFrame, sample_rows: int = 10_000) -> LanguageFilter:
    """Learn a filter from rows of ``text`` and ``lang``.

    About ``sample_rows`` of the rows with both are read, chosen by the hash of
    the text; their n-grams are counted by language in Spark.  The driver gets
    the languages and at most one row per filter slot and eight languages.
    """
    labelled = labelled.select("text", F.col("lang").cast("string").alias("lang")) \
        .where("text is not null and lang is not null")
    share = sample_rows / max(labelled.count(), 1)
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    counts = sample.mapInArrow(_gram_counts, "lang string, gram long, n long") \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).where("n > 1").persist()
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals)
    masks = np.zeros((max(1, -(-len(languages) // 8)), 1 << SLOT_BITS), dtype=np.uint8)
    if languages:
        known = sample.sparkSession.createDataFrame(
            [(name, i, float(totals[name])) for i, name in enumerate(languages)], "lang string, number int, total double")
        rate = F.col("n") / F.col("total")
        slots = F.array(*(F.shiftright((F.col("gram") * factor).bitwiseAND(0xFFFFFFFF), 32 - SLOT_BITS)
                          for factor in FACTORS))
        rows = counts.join(F.broadcast(known), "lang").withColumn("rate", rate) \
            .withColumn("most", F.max("rate").over(Window.partitionBy("gram"))) \
            .where(F.col("rate") >= SHARE * F.col("most")) \
            .select(F.expr("number div 8").cast("int").alias("part"), F.explode(slots).alias("slot"),
                    F.pow(F.lit(2), F.col("number") % 8).cast("int").alias("bit")) \
            .groupBy("part", "slot").agg(F.bit_or("bit").alias("bits")).toPandas()
        masks[rows["part"], rows["slot"]] = rows["bits"]
    counts.unpersist()
    filled = np.array([np.mean(masks[i // 8] >> (i % 8) & 1) for i in range(len(languages))])
    return LanguageFilter(languages, masks, filled ** len(FACTORS))


def _prediction_rows(model: LanguageFilter) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), 512):
                part = batch.slice(row, 512)
                languages, scores = model.predict(part.column(part.num_columns - 1))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(languages, pa.string()), pa.array(scores)],
                    names=[*part.schema.names[:-1], "lang_pred", "score"])

    return run


def identified(documents: DataFrame, model: LanguageFilter, *keep: Column) -> DataFrame:
    """Predict the language of each ``text``; ``keep`` are the columns to carry.

    Adds ``lang_pred``, one of the learned languages, and ``score``, its share of
    all languages' n-grams (0 to 1).  A null text and one without a letter are
    ``und`` with score 0.
    """
    rows = documents.select(*keep, F.col("text").alias("_text"))
    fields = "".join(f"`{name}` {kind}, " for name, kind in rows.dtypes[:-1])
    return rows.mapInArrow(_prediction_rows(model), f"{fields}lang_pred string, score double")


def languages_held_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.

    Documents whose doc_id has a CRC-32 of remainder 2 by 4 are held out.
    """
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit(documents.where(~held_out))
    return identified(documents, model, F.col("doc_id"), held_out.alias("held_out"))
