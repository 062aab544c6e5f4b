"""Document fingerprints by consistent weighted sampling.

The terms of a text are its words, weighted by 1 + ln(count). For every term and sample, gamma and
uniform draws that depend on the term alone give a value, and the least value over all terms is the
sample. Two texts agree in a sample with a probability equal to their generalised Jaccard
similarity, the sum of the smaller weights over the sum of the larger. Draws come from tables by
hash, so every machine computes the same ones. A fingerprint holds one byte for each of SAMPLES samples.

Defined results: NULL and empty texts, and those of white space alone, have the empty fingerprint;
its likeness is 1 to itself and 0 to any other. Equal texts have equal fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.words import CHUNK_BYTES, mix, split_words

SAMPLES = 128
_SALTS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64))


def _gamma_table() -> np.ndarray:
    """65,536 quantiles of the gamma distribution with shape 2: where 1 - (1 + x) exp(-x) is the level."""
    level = (np.arange(65536) + 0.5) / 65536
    low, high = np.zeros(65536), np.full(65536, 40.0)
    for _ in range(60):
        middle = (low + high) / 2
        below = 1 - (1 + middle) * np.exp(-middle) < level
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return np.round(low, 7)


_GAMMA = _gamma_table().astype(np.float32)
_LOG_GAMMA = np.round(np.log(_gamma_table()), 6).astype(np.float32)


def _values(terms: np.ndarray, counts: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Logarithm of each term's value in each sample (samples x terms)."""
    log_weight = np.round(np.log(1 + np.log(counts)), 6).astype(np.float32)
    draws = mix(terms ^ salts[:, None])
    r = _GAMMA[draws & np.uint64(0xFFFF)]
    beta = ((draws >> np.uint64(16)) & np.uint64(0xFFFFFF)).astype(np.float32) / np.float32(1 << 24)
    step = np.floor(log_weight / r + beta)
    return _LOG_GAMMA[draws >> np.uint64(48)] - r * (step - beta + np.float32(1))


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row of SAMPLES bytes per text; a text without words has all zeros, others never a zero."""
    words = split_words(pa.array(texts, pa.string()))
    out = np.zeros((len(texts), SAMPLES), np.uint8)
    if not len(words.hashes):
        return out
    owner = words.owner
    order = np.lexsort((words.hashes, owner))
    owner, hashes = owner[order], words.hashes[order]
    new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])]))
    owner, hashes, counts = owner[new], hashes[new], np.diff(np.append(new, len(hashes)))
    # each (term, count) is drawn for once per chunk, however many texts hold it
    _, one, where = np.unique(mix(hashes) + counts.astype(np.uint64), return_index=True, return_inverse=True)
    begins = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
    terms, weights = hashes[one], counts[one]
    for at in range(0, SAMPLES, 16):  # 16 samples at a time keep the arrays small
        values = np.empty((16, len(one)), np.float32)
        for i in range(0, len(one), 2048):  # blocks that fit the processor's cache
            values[:, i : i + 2048] = _values(terms[i : i + 2048], weights[i : i + 2048], _SALTS[at : at + 16])
        for k, row in enumerate(values, at):
            least = np.minimum.reduceat(row[where], begins)
            out[owner[begins], k] = 1 + (mix(least.view(np.uint32).astype(np.uint64)) % np.uint64(255)).astype(np.uint8)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated generalised Jaccard similarity of fingerprints, row by row, without chance agreement."""
    agree = (a == b).mean(1)
    return np.clip((agree - 1 / 255) / (1 - 1 / 255), 0, 1)


def edited(text: str, following: str) -> str:
    """The text whose last quarter is replaced by as much of the beginning of the following one."""
    cut = len(text) // 4
    return text[: len(text) - cut] + following[:cut]


def with_next(docs: DataFrame, tasks: int) -> DataFrame:
    """Rows in ascending doc_id in each partition, with the row after the partition's last one.

    Columns: bucket, ahead (1 for that extra row), doc_id, text. Ranges of ids are cut at quantiles,
    which are ids of the table, so the document that opens a range is known beforehand and can be
    sent to the range before it too. The first document of all follows the last one. Rows without
    an id have no place in the order; they form ranges of their own with a negative bucket.
    """
    cuts = docs.agg(F.percentile_approx("doc_id", [i / tasks for i in range(tasks)], 10_000), F.min("doc_id")).first()
    heads = sorted({*(cuts[0] or []), *([cuts[1]] if cuts[1] is not None else [])})  # one id per task
    bucket = F.when(F.col("doc_id").isNull(), -1 - F.pmod(F.xxhash64("text"), F.lit(tasks))).otherwise(F.lit(0).cast("long"))
    ids = F.array(*map(F.lit, heads)) if heads else F.array().cast("array<long>")
    inside = F.size(F.filter(ids, lambda head: head <= F.col("doc_id"))).cast("long") - 1
    bucket = F.when(F.col("doc_id").isNull(), bucket).otherwise(inside)
    before = F.pmod(inside - 1, F.lit(max(1, len(heads))))
    places = F.when(F.array_contains(ids, F.col("doc_id")), F.array(F.struct(bucket.alias("bucket"), F.lit(0).alias("ahead")), F.struct(before.alias("bucket"), F.lit(1).alias("ahead")))).otherwise(F.array(F.struct(bucket.alias("bucket"), F.lit(0).alias("ahead"))))
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.explode(places).alias("place"))
    return rows.select("place.*", "doc_id", "text").repartition(tasks, "bucket").sortWithinPartitions("bucket", "ahead", "doc_id", "text")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each text and its edited form; rows come as with_next sorts them."""
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def flush(rows: list[tuple], following: str | None) -> pa.RecordBatch:
        texts = [text for _, text in rows] + ([following] if following is not None else [])
        changed = [edited(text, texts[i + 1] if i + 1 < len(texts) else "") for i, (_, text) in enumerate(rows)]
        prints = fingerprints(texts + changed)
        own, after = prints[: len(rows)], prints[len(texts) :]
        following_prints = prints[1 : len(texts)]
        near = [*likeness(own[: len(following_prints)], following_prints), *[None] * (len(rows) - len(following_prints))]
        hexed = lambda row: row.tobytes().hex() if row.any() else ""
        columns = [
            pa.array([key for key, _ in rows]), pa.array([len(text) for _, text in rows]), pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed]),
            pa.array(map(hexed, own)), pa.array(map(hexed, after)), pa.array(likeness(own, after)), pa.array(near, pa.float64()),
        ]
        return pa.RecordBatch.from_arrays([c.cast(t) for c, t in zip(columns, (pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()), strict=True)], names)

    held: list[tuple] = []
    place, size = None, 0
    for batch in batches:
        for bucket, ahead, key, text in zip(*(batch.column(i) for i in range(4)), strict=True):
            bucket, ahead, key, text = bucket.as_py(), ahead.as_py(), key.as_py(), text.as_py()
            if held and (bucket != place or ahead or size > CHUNK_BYTES):
                follows = bucket == place and bucket >= 0
                yield flush(held, text if follows else None)
                held, size = [], 0
            place = bucket
            if not ahead:
                held.append((key, text))
                size += len(text)
    if held:
        yield flush(held, None)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are.

    The edited text has its last quarter replaced by the beginning of the next document. near_next
    is the likeness to that document; it and the replacement are missing for rows without an id.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next(docs, tasks).mapInArrow(_compare, schema)
