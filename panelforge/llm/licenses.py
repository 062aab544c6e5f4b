"""License scans: MinHash bands over overlapping windows retrieve notices, exact containment confirms.

A shingle is two neighbouring words, lower-cased and without closing punctuation. Windows hold 4, 8,
16 or 32 shingles and begin at each document's first shingle and every quarter window from there to its
end, where they are cut short. A notice is looked up among the windows of the next size up, a longer one
than those by several windows of its own, so the two share half of their shingles. With BANDS bands of
two MinHash values such a pair meets with a probability of 0.99 or more. A document carries a notice
when one window and the words next to it hold MIN_CONTAINED of all its shingles.

Defined results: NULL and empty texts and texts of one word carry nothing. Repeated rows are each
reported, rows without an id together under NULL. A notice of one word can't be found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelforge.llm.words import byte_codes, mix, run_hashes, split_words, text_chunks

BANDS = 20
SIZES = (4, 8, 16, 32)
MIN_CONTAINED = 0.95
FILTER_BITS = 1 << 20
#: Short public license statements, by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "This project is licensed under the terms of the Apache License 2.0"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3", "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2"],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"],
}
_CLOSING = np.isin(np.arange(256), np.frombuffer(b".,;:!?)\"'", np.uint8))
_FACTORS = np.random.Generator(np.random.PCG64(3)).integers(0, 2**63, (2 * BANDS, 2), np.uint64) | np.uint64(1)


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all two-word shingles in a row, and where those of each text begin."""
    words = split_words(texts, lower=True)
    ends = words.ends
    for _ in range(2 if len(ends) else 0):
        ends = np.where((ends - words.starts > 1) & _CLOSING[words.data[ends - 1]], ends - 1, ends)
    words = replace(words, hashes=run_hashes(byte_codes(words.data), words.starts, ends, "byte"))
    hashes, at = words.windows(2)
    return hashes, np.searchsorted(at, words.first)


def _bands(hashes: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each band the keys of all windows of size shingles, one for each place a window can begin."""
    pair = None
    for k, (times, plus) in enumerate(_FACTORS):
        least, width = (hashes ^ plus) * times, 1
        while width < size:  # the least value of a window twice as wide
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        if k % 2:
            yield mix(pair ^ (least << np.uint64(1)) ^ np.uint64(k * 64 + size))
        pair = least


def _window_rows(rows: DataFrame, names: list[str], bits: np.ndarray | None = None, longest: int = 0) -> DataFrame:
    """Every row's band keys and shingles: of its windows for documents (with bits), else of the whole notice.

    longest is the number of words in the longest notice; windows that may be a part of it bring as many neighbours.
    """
    source = rows.select(*names, F.col("text").cast("string").alias("text"))
    schema = StructType([*(source.schema[n] for n in names), *StructType.fromDDL("band long, shingles array<long>").fields])

    def of_notice(hashes: np.ndarray) -> list[tuple[int, np.ndarray]]:
        size = next((s for s in SIZES if s >= len(hashes)), SIZES[-1])
        # repeating shingles up to the window's size leaves every MinHash value as it is
        parts = [np.resize(hashes, size)] if len(hashes) <= size else [hashes[min(at, len(hashes) - size) :][:size] for at in range(0, len(hashes), size)]
        return [(int(keys[0]), hashes) for part in parts for keys in _bands(part, size)]

    def of_document(hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        lengths = np.diff(first)
        if not len(hashes):
            return
        for size in SIZES:
            step = size // 4
            # the last shingle of each document is repeated, so windows at its end hold nothing of the next one
            times = np.ones(len(hashes), np.int64)
            times[first[1:][lengths > 0] - 1] += size
            windows = -(-lengths // step)
            owner = np.repeat(np.arange(len(lengths)), windows)
            begin = first[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)) * step
            place = begin + size * (np.cumsum(lengths > 0) - 1)[owner]
            near = step if size < SIZES[-1] else max(step, longest if longest > size else 0)
            for keys in _bands(np.repeat(hashes, times), size):
                keys = keys[place]
                for at in np.flatnonzero(bits[(keys & np.uint64(FILTER_BITS - 1)).astype(np.int64)]):
                    yield int(owner[at]), int(keys[at]), max(first[owner[at]], begin[at] - near), min(first[owner[at] + 1], begin[at] + size + near)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            hashes, first = _shingles(chunk["text"])
            if bits is None:
                found = [(i, key, kept) for i in range(chunk.num_rows) if first[i + 1] > first[i] for key, kept in of_notice(hashes[first[i] : first[i + 1]])]
            else:
                found = [(i, key, hashes[a:b]) for i, key, a, b in of_document(hashes, first)]
            if found:
                owner = pa.array([i for i, *_ in found])
                keys = np.array([key for _, key, _ in found], np.uint64).view(np.int64)
                sets = pa.array([np.unique(kept).view(np.int64) for *_, kept in found], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*(chunk[n].take(owner) for n in names), pa.array(keys), sets], [*names, "band", "shingles"])

    return source.mapInArrow(run, schema)


def find_notices(docs: DataFrame, notices: DataFrame, min_contained: float = MIN_CONTAINED) -> DataFrame:
    """One row per document and license whose notice it carries: doc_id, license, contained (0 to 1).

    notices has the columns license and text. Documents' windows are joined to notices on their band
    keys; only those that pass a filter of fixed size leave their task.
    """
    wanted = _window_rows(notices, ["license"]).withColumnRenamed("shingles", "notice")
    bits = np.zeros(FILTER_BITS, bool)
    bits[wanted.select(F.col("band").bitwiseAND(FILTER_BITS - 1).cast("int").alias("bit")).distinct().toArrow()["bit"].to_numpy()] = True
    longest = notices.agg(F.max(F.size(F.split("text", r"\s+")))).first()[0] or 0
    met = _window_rows(docs, ["doc_id"], bits, longest).join(wanted, "band")
    contained = F.size(F.array_intersect("notice", "shingles")) / F.size("notice")
    return met.withColumn("contained", contained).where(F.col("contained") >= min_contained).groupBy("doc_id", "license").agg(F.max("contained").alias("contained"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The public license notices that the documents carry."""
    notices = spark.createDataFrame([(name, text) for name, texts in NOTICES.items() for text in texts], "license string, text string")
    return find_notices(spark.read.parquet(f"{data_dir}/documents.parquet"), notices)
