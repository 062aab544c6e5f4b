"""Removal of passages that an earlier document, or the same one, already has.

A window is WINDOW consecutive words. A word goes when a window that covers it repeats an earlier
one, by ascending doc_id and then by place in the text. Every window has an anchor, the least hash
of its five-word runs, so equal windows have equal anchors. Anchors are counted over the corpus and
those that occur twice set a bit in a filter of fixed size. Only windows whose anchor passes are
grouped by their hash to find the first place of each; the filter lets a window through too often,
never too rarely.

Defined results: texts of fewer words than a window keep all of them. NULL and empty texts have no
words. Rows without an id come first. Rows that share an id count as one document: equal ones get
equal results, and of different ones each keeps what is first at its place in either.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.words import Words, run_hashes, split_words, text_chunks

WINDOW = 20
ANCHOR = 5
#: Bits of the filter of repeated anchors that every task holds: 32 MB.
FILTER_BITS = 1 << 28


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """pick (minimum or maximum) over every width consecutive values; width is a power of two."""
    step = 1
    while step < width:
        values, step = pick(values[:-step], values[step:]), 2 * step
    return values


def _anchors(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the windows of all texts begin, the anchor of each, and the anchor of every place chosen by one."""
    n, width = len(words.hashes), WINDOW - ANCHOR + 1
    if n < WINDOW:
        return (np.empty(0, np.int64), *[np.empty(0, np.uint64)] * 2)
    at = np.arange(n - ANCHOR + 1)
    runs = run_hashes(words.hashes, at, at + ANCHOR, "word")
    least = _slide(runs, width, np.minimum)
    begin = np.arange(len(least))
    inside = begin + WINDOW <= np.repeat(words.first[1:], words.counts)[: len(least)]
    # a run is chosen when it equals the anchor of some window around it
    around = np.concatenate([np.zeros(width - 1, np.uint64), np.where(inside, least, 0), np.zeros(width - 1, np.uint64)])
    chosen = runs[_slide(around, width, np.maximum) == runs]
    return begin[inside], least[inside], chosen


def _bit(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(FILTER_BITS - 1)).astype(np.int64)


def _passes(bits: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    at = _bit(anchors)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def repeated_anchors(docs: DataFrame) -> np.ndarray:
    """The filter as bytes: a set bit for every anchor that stands in two places of the corpus or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            anchors, n = np.unique(_anchors(split_words(chunk["text"]))[2], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(n)], ["anchor", "n"])

    twice = docs.select("text").mapInArrow(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
    bit = F.col("anchor").bitwiseAND(FILTER_BITS - 1) + 1  # bitmap positions count from 1
    parts = twice.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts.toLocalIterator():  # FILTER_BITS / 32768 rows of 4 KB
        bits[(row.part - 1) * 4096 : row.part * 4096] = np.frombuffer(row.bits, np.uint8)
    return bits


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per row doc_id, its number of words, how many were removed, and the kept words joined by a space."""
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    key = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(repeated_anchors(docs))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            words = split_words(chunk["text"])
            begin, anchors, _ = _anchors(words)
            begin = begin[_passes(shared.value, anchors)]
            if len(begin):
                owner = words.owner[begin]
                hashes = run_hashes(words.hashes, begin, begin + WINDOW, "word").view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(hashes), chunk["doc_id"].take(pa.array(owner)), pa.array((begin - words.first[owner]).astype(np.int32))], ["window", "doc_id", "start"])

    found = docs.mapInArrow(windows, f"window long, doc_id {key}, start int")
    first = found.groupBy("window").agg(F.min(F.struct("doc_id", "start")).alias("first")).select("first.*")
    first = first.groupBy("doc_id").agg(F.collect_list("start").alias("starts"))  # no more than the document's words
    joined = docs.join(first.withColumnRenamed("doc_id", "id"), F.col("doc_id").eqNullSafe(F.col("id")), "left").select("doc_id", "text", "starts")

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            words = split_words(chunk["text"])
            begin, anchors, _ = _anchors(words)
            begin = begin[_passes(shared.value, anchors)]
            lists = chunk["starts"]
            firsts = lists.flatten().to_numpy(zero_copy_only=False) + np.repeat(words.first[:-1], lists.value_lengths().fill_null(0).to_numpy())
            repeats = np.ones(len(words.hashes) + 1, bool)
            repeats[firsts.astype(np.int64)] = False
            begin = begin[repeats[begin]]
            cover = np.zeros(len(words.hashes) + 1, np.int32)
            np.add.at(cover, begin, 1)
            np.add.at(cover, begin + WINDOW, -1)
            kept = np.cumsum(cover)[:-1] == 0
            texts = []
            for i, text in enumerate(chunk["text"]):
                a, b = words.first[i], words.first[i + 1]
                parts = (text.as_py() or "").encode().split()
                texts.append(b" ".join(parts if kept[a:b].all() else compress(parts, kept[a:b])))
            gone = np.concatenate([[0], np.cumsum(~kept)])
            yield pa.RecordBatch.from_arrays(
                [chunk["doc_id"], pa.array(words.counts), pa.array(gone[words.first[1:]] - gone[words.first[:-1]]), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    return joined.mapInArrow(strip, f"doc_id {key}, n_words long, n_removed long, kept string")


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words that no earlier passage of twenty words already covers, as a digest."""
    kept = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
