"""Words of whole Arrow batches at once: boundaries and 64-bit hashes with NumPy, no loop per word.

A word is a run of bytes other than the six ASCII white-space characters. Its hash depends on its
bytes alone, so it is the same in every task. Texts are handled in chunks of a few megabytes, so
memory stays bounded whatever the batch holds; a single longer text is a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_CODES = np.random.Generator(np.random.PCG64(11)).integers(0, 2**64, 256, np.uint64)
_BASES = {"byte": 0x9E3779B97F4A7C1B, "word": 0xC2B2AE3D27D4EB4B}
_powers: dict[str, tuple[np.ndarray, np.ndarray]] = {}


def byte_codes(data: np.ndarray) -> np.ndarray:
    """A random 64-bit value for each byte."""
    return _BYTE_CODES[data]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(kind: str, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base and of its inverse, modulo 2**64."""
    if kind not in _powers or len(_powers[kind][0]) < n:
        size = max(n, CHUNK_BYTES + 1 if kind == "byte" else 1 << 19)
        pair = []
        for base in (_BASES[kind], pow(_BASES[kind], -1, 2**64)):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            pair.append(np.multiply.accumulate(p))
        if size > 1 << 23:  # one very long text; not worth keeping
            return pair[0], pair[1]
        _powers[kind] = (pair[0], pair[1])
    return _powers[kind]


def run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, kind: str) -> np.ndarray:
    """Hash of codes[start:end] for every run, from one prefix sum over all codes."""
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = powers(kind, len(codes) + 1)
    total = np.empty(len(codes) + 1, np.uint64)
    total[0] = 0
    np.cumsum(codes * up[: len(codes)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


@dataclass
class Words:
    """Words of a chunk of texts. first[i]:first[i+1] are the words of text i."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """Text number of every word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def windows(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all k consecutive words of one text, and the word each window starts at."""
        at = np.arange(len(self.hashes))
        at = at[at + k <= np.repeat(self.first[1:], self.counts)]
        return run_hashes(self.hashes, at, at + k, "word"), at


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins; NULL counts as empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find and hash the words of all texts; lower folds the letters A-Z first."""
    data, offsets = utf8(texts)
    if lower:
        data = LOWER[data]
    n = len(data)
    inside = np.zeros(n + 2, bool)
    np.logical_not(SPACE[data], out=inside[1:-1])
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    first = np.searchsorted(starts, offsets)
    return Words(data, offsets, starts, ends, first, run_hashes(_BYTE_CODES[data], starts, ends, "byte"))


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in record batches whose texts take about `limit` bytes, one row at least."""
    for batch in batches:
        _, offsets = utf8(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end
