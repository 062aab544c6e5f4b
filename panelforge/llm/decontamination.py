"""Benchmark decontamination by question templates.

Numbers, names and units become typed placeholders, so a question keeps its template when its
parameters are changed. Windows of template words are hash-joined between documents and benchmark
items. A window only counts when its slots agree in which of them hold equal values: "3 and 3" is
no re-parameterised "4 and 5". An item counts as leaked into a document that holds at least half of
the item's windows. An item without a usable window, being short or mostly numbers, is looked for as a
whole: its template at its own length.

Defined results: NULL and empty texts match nothing. Items of fewer than LEAST_WORDS words stand in too many
texts to tell anything and match nothing; whole items with fewer plain words than that match only word for
word. Repeated documents are each reported; repeated items likewise. Rows
without an id are reported together under NULL.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelforge.llm.staging import staged
from panelforge.llm.words import Words, split_words, text_chunks

WINDOW = 8
MIN_SHARE = 0.5
LEAST_WORDS = 3
#: Bits of the filter of benchmark windows that every task holds, whatever the benchmark's size.
FILTER_BITS = 1 << 20
#: Unit words and signs that count as a slot when they follow a number.
UNITS = "% kg g mg lb lbs oz t km m cm mm mi miles mile feet ft inch inches l ml litres liters h hours hour min minutes minute s seconds second days day weeks week months month years year euros euro dollars dollar cents mph km/h °C °F".split()

_SLOTS = np.array([0, 0x6E756D626572, 0x6E616D65, 0x756E6974], np.uint64)
_NUMBER, _NAME, _UNIT = 1, 2, 3
_unit_hashes: list[np.ndarray] = []


def _is_unit(hashes: np.ndarray) -> np.ndarray:
    if not _unit_hashes:
        forms = [u + end for u in UNITS for end in ("", ".", ",", "?", ";", ":", "!")]
        _unit_hashes.append(split_words(pa.array(forms)).hashes)
    return np.isin(hashes, _unit_hashes[0])


def slots(words: Words) -> np.ndarray:
    """Kind of every word: 0 plain, 1 number, 2 name (a capital inside a sentence), 3 unit after a number."""
    data, starts, ends = words.data, words.starts, words.ends
    kind = np.zeros(len(starts), np.int8)
    if not len(starts):
        return kind
    digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57), dtype=np.int32)])
    number = digits[ends] > digits[starts]
    lead, second = data[starts], data[np.minimum(starts + 1, ends - 1)]
    capital = (lead >= 65) & (lead <= 90) & (second >= 97) | (lead == 0xC3) & (second >= 0x80) & (second <= 0x9E)
    inside = np.zeros(len(starts), bool)
    inside[1:] = ~np.isin(data[ends[:-1] - 1], np.frombuffer(b".!?:|", np.uint8)) & (data[starts[1:] - 1] != 10)
    opening = words.first[:-1][words.counts > 0]
    inside[opening] = False
    kind[capital & inside] = _NAME
    kind[number] = _NUMBER
    after = np.zeros(len(starts), bool)
    after[1:] = number[:-1]
    after[opening] = False
    after = np.flatnonzero(after & ~number)
    kind[after[_is_unit(words.hashes[after])]] = _UNIT
    return kind


FIELDS = "template long, position long, pattern long, wording long, plain long"


def template_windows(words: Words, kind: np.ndarray, size: int = WINDOW, most_slots: int | None = None, keep=None) -> tuple[np.ndarray, dict]:
    """Text number of each template window, and its template, position, slot pattern, wording and plain words.

    kind has the slots of the words. Windows of more than most_slots slots say nothing of the question and are left out. keep sees
    the template hashes and tells which windows to go on with.
    """
    template, at = replace(words, hashes=np.where(kind > 0, _SLOTS[kind], words.hashes)).windows(size)
    filled = np.concatenate([[0], np.cumsum(kind > 0)])
    filled = filled[at + size] - filled[at]
    good = filled <= (size if most_slots is None else most_slots)
    if keep is not None:
        good &= keep(template)
    template, at, filled = template[good], at[good], filled[good]
    # each pair of slots that hold the same value adds its own random number
    pattern, pairs = np.zeros(len(at), np.uint64), np.random.Generator(np.random.PCG64(size))
    wording = np.zeros(len(at), np.uint64)
    for a in range(size):
        value, slot = words.hashes[at + a], kind[at + a] > 0
        wording += value * np.uint64(2 * a + 1)
        codes = pairs.integers(0, 2**64, size, np.uint64)
        for b in range(a + 1, size) if slot.any() else ():
            pattern += np.where(slot & (kind[at + b] > 0) & (value == words.hashes[at + b]), codes[b], np.uint64(0))
    owner = words.owner[at]
    return owner, {
        "template": template.view(np.int64), "position": at - words.first[owner], "pattern": pattern.view(np.int64), "wording": wording.view(np.int64), "plain": size - filled,
    }


def _windows(rows: DataFrame, key: str, sizes: list[int] | None, bits: np.ndarray | None = None) -> DataFrame:
    """(key, size, template, position, pattern, wording, plain) of all windows of some sizes whose bit is set.

    Without sizes, each text is one window as long as itself. It comes twice, as its first word reads as a
    name where the text stands inside a sentence.
    """
    keep = None if bits is None else (lambda h: bits[(h % np.uint64(FILTER_BITS)).astype(np.int64)])
    source = rows.select(F.col(key).alias("key"), F.col("text").cast("string").alias("text"))
    schema = StructType([source.schema["key"], *StructType.fromDDL(f"size int, {FIELDS}").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            pieces = [chunk] if sizes else [chunk.slice(i, 1) for i in range(chunk.num_rows)]
            for piece in pieces:
                words = split_words(piece.column("text"))
                kind = slots(words)
                named = np.append(_NAME, kind[1:]).astype(np.int8)
                for size, kind in [(n, kind) for n in sizes] if sizes else [(len(kind), kind), (len(kind), named)]:
                    if size < LEAST_WORDS:
                        continue
                    owner, found = template_windows(words, kind, size, WINDOW // 2 if sizes and size == WINDOW else None, keep)
                    if len(owner):
                        columns = [piece.column("key").take(pa.array(owner)), pa.array(np.full(len(owner), size, np.int32)), *map(pa.array, found.values())]
                        yield pa.RecordBatch.from_arrays(columns, ["key", "size", *found])

    return source.mapInArrow(run, schema)


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", min_share: float = MIN_SHARE) -> DataFrame:
    """One row per document and benchmark item that it holds: key, item_id, windows, share, verbatim.

    verbatim tells whether every matched window has the item's own wording; otherwise a number,
    name or unit was changed. Only documents' windows that pass the benchmark's filter are shuffled.
    """
    items = staged(_windows(benchmark, "item_id", [WINDOW]), "benchmark_windows")
    rest = benchmark.join(items.select("key").distinct(), benchmark["item_id"].eqNullSafe(F.col("key")), "left_anti")
    items = staged(items.unionByName(_windows(rest, "item_id", None)).withColumn("whole", F.col("size") != WINDOW), "benchmark_templates")
    # 1 where a template's hash falls on the bit: FILTER_BITS values at most reach the driver
    low = F.col("template").bitwiseAND(FILTER_BITS - 1).cast("int").alias("bit")
    bits = np.zeros(FILTER_BITS, bool)
    bits[items.select(low).distinct().toArrow().column("bit").to_numpy()] = True
    # a short list: the lengths of items, not the items
    sizes = sorted({WINDOW, *(r[0] for r in items.select("size").distinct().collect())})
    total = items.groupBy(F.col("key").alias("item_id")).agg(F.countDistinct("position").alias("in_item"))
    loose = (~F.col("whole") | (F.col("plain") >= LEAST_WORDS)).alias("loose")
    items = items.select(F.col("key").alias("item_id"), "size", "template", "pattern", F.col("position").alias("at"), F.col("wording").alias("asked"), loose)
    return (
        _windows(docs, key, sizes, bits)
        .drop("plain")
        .join(items, ["size", "template", "pattern"])
        .where(F.col("loose") | (F.col("wording") == F.col("asked")))
        .groupBy("key", "item_id", "at")
        .agg(F.max(F.col("wording") == F.col("asked")).alias("same"))
        .groupBy("key", "item_id")
        .agg(F.count("*").alias("windows"), F.min("same").alias("verbatim"))
        .join(total, "item_id")
        .withColumn("share", F.col("windows") / F.col("in_item"))
        .where(F.col("share") >= min_share)
        .select(F.col("key").alias(key), "item_id", "windows", "share", "verbatim")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, verbatim or with other numbers, names or units."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: the documents that hold no benchmark item, with all their columns.

    Whether a document leaks depends on its text alone, so rows are told apart by a hash of the
    text: missing or repeated ids change nothing.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    marked = docs.select(F.struct("*").alias("row"), F.xxhash64(text, F.length(text)).alias("key"), text.alias("text"))
    leaks = find_leaks(marked, spark.read.parquet(f"{data_dir}/benchmark.parquet"), "key")
    return marked.join(leaks.select("key").distinct(), "key", "left_anti").select("row.*")
