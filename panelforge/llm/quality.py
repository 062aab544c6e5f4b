"""Quality classifier: gradient-boosted trees over statistics of a document's text.

Each text gives a row of numbers: shares of letters, digits, capitals and marks, word lengths, how
often words and lines repeat, and the worst figures of any WINDOW words, so that a bad passage in a
long good text shows. Trees are grown on histograms: every statistic is cut into BINS ranges at its
quantiles, and a split looks only at the sums per range. All trees have the same depth and lie in
flat arrays, so numpy sends a whole batch of texts down a tree at once.

Defined results: NULL and empty texts have all statistics 0 and get the score the trees give those.
Equal texts get equal scores. Rows without a label are never learned from. With labels of one kind
only, every text scores as that kind; with none, 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.frames import annotate, remainder
from panelforge.llm.words import split_words

#: Labelled documents that the trees are grown on, at most; those whose ids hash lowest.
TRAINING_ROWS = 20_000
WINDOW = 40
BINS = 64

_KINDS = np.zeros((5, 256), bool)  # letters, capitals, digits, marks, line ends
_KINDS[0, [*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_KINDS[1, 65:91] = True
_KINDS[2, 48:58] = True
_KINDS[3, [b for b in range(33, 127) if not chr(b).isalnum()]] = True
_KINDS[4, 10] = True


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of values[first[i]:first[i+1]] for every i."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return (total[first[1:]] - total[first[:-1]]).astype(float)


def _worst(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text, the largest number of flagged words among WINDOW consecutive ones."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    at = np.arange(len(flags))
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    end = np.minimum(at + WINDOW, first[1:][owner])
    out = np.zeros(len(first) - 1)
    np.maximum.at(out, owner, (total[end] - total[at]).astype(float))
    return out


def _distinct(hashes: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its number of different hashes, and how often the commonest occurs."""
    if not len(hashes):
        return np.zeros(n), np.zeros(n)
    order = np.lexsort((hashes, owner))
    h, o = hashes[order], owner[order]
    start = np.flatnonzero(np.concatenate([[True], (h[1:] != h[:-1]) | (o[1:] != o[:-1])]))
    often = np.zeros(n)
    np.maximum.at(often, o[start], np.diff(np.append(start, len(h))).astype(float))
    return np.bincount(o[start], minlength=n).astype(float), often


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text; a NULL or empty one gives zeros."""
    w = split_words(texts)
    n = len(w.first) - 1
    size = np.diff(w.offsets).astype(float)
    words = w.counts.astype(float)
    per_byte, per_word = 1 / np.maximum(size, 1), 1 / np.maximum(words, 1)
    letters, capitals, digits, marks, lines = (_sums(kind[w.data], w.offsets) for kind in _KINDS)

    length = w.ends - w.starts
    marked = np.concatenate([[0], np.cumsum(_KINDS[3][w.data])])
    lettered = np.concatenate([[0], np.cumsum(_KINDS[0][w.data])])
    n_marks, n_letters = marked[w.ends] - marked[w.starts], lettered[w.ends] - lettered[w.starts]
    same = np.zeros(len(length), bool)
    same[1:] = w.hashes[1:] == w.hashes[:-1]
    same[w.first[:-1][words > 0]] = False
    flags = [n_letters == 0, n_marks >= 2, same, length > 25]
    pairs, at = w.windows(2)
    kinds, commonest = _distinct(w.hashes, w.owner, n)
    pair_kinds, commonest_pair = _distinct(pairs, w.owner[at], n)
    columns = [
        np.log1p(size), np.log1p(words), letters * per_byte, capitals * per_byte, digits * per_byte, marks * per_byte,
        lines * per_word, _sums(length, w.first) * per_word, np.sqrt(_sums(length**2, w.first) * per_word),
        *(_sums(flag, w.first) * per_word for flag in flags), *(_worst(flag, w.first) for flag in flags),
        kinds * per_word, commonest * per_word, pair_kinds * per_word, commonest_pair * per_word,
    ]
    return np.column_stack(columns).reshape(n, len(columns))


@dataclass
class Trees:
    """Trees of one depth. Node k of a tree has children 2k+1 and 2k+2; leaves follow the inner nodes."""

    feature: np.ndarray  # trees x inner nodes
    cut: np.ndarray  # trees x inner nodes: values above it go to the second child
    value: np.ndarray  # trees x leaves
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of statistics."""
        total = np.full(len(x), self.base)
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        for feature, cut, value in zip(self.feature, self.cut, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:  # all rows are on one level
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def grow(x: np.ndarray, y: np.ndarray, trees: int = 150, depth: int = 4, rate: float = 0.1, ridge: float = 5.0) -> Trees:
    """Boost trees for the logistic loss, each fitted to the slopes that the earlier ones leave."""
    inner, features = 2**depth - 1, x.shape[1]
    made = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), 0.0)
    if not len(y) or y.min() == y.max():
        made.base = 0.0 if not len(y) else 10.0 * (2 * y[0] - 1)
        return made
    made.base = float(np.log(y.mean() / (1 - y.mean())))
    edges = np.quantile(x, np.arange(1, BINS) / BINS, axis=0, method="lower")  # BINS - 1 cuts per statistic
    binned = np.column_stack([np.searchsorted(edges[:, f], x[:, f], "left") for f in range(features)])
    cell = binned + np.arange(features) * BINS
    total = np.full(len(y), made.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            start, width = 2**level - 1, 2**level
            where = ((node - start)[:, None] * features * BINS + cell).ravel()
            shape = (width, features, BINS)
            g = np.bincount(where, np.repeat(slope, features), width * features * BINS).reshape(shape).cumsum(2)
            h = np.bincount(where, np.repeat(bend, features), width * features * BINS).reshape(shape).cumsum(2)
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
            best = gain[:, :, :-1].reshape(width, -1).argmax(1)
            feature, cut = np.divmod(best, BINS - 1)
            made.feature[t, start : start + width] = feature
            made.cut[t, start : start + width] = edges[cut, feature]
            node = 2 * node + 1 + (binned[np.arange(len(y)), feature[node - start]] > cut[node - start])
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + ridge)
        made.value[t] = value
        total += value[leaf]
    return made


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", fold: tuple[int, int] = (3, 1)) -> Trees:
    """Grow trees on labelled documents, TRAINING_ROWS at most, none of them of the held-out fold.

    `fold` is a divisor and the remainder of the ids' hashes that is held out. Ids are drawn before
    any text is read, and only the statistics of the drawn texts reach the driver.
    """
    known = labels.where(F.col(label).isNotNull() & (remainder("doc_id", fold[0]) != fold[1]))
    known = known.groupBy(F.col("doc_id").alias("id")).agg(F.max(label).cast("double").alias("y"))
    drawn = F.broadcast(known.orderBy(F.xxhash64("id"), "id").limit(TRAINING_ROWS))  # TRAINING_ROWS ids at most
    met = docs.select("doc_id", "text").join(drawn, F.col("doc_id") == F.col("id")).groupBy("id", "y").agg(F.min("text").alias("text"))
    rows = annotate(met, "x array<double>", lambda texts: {"x": list(statistics(texts))}).select("row.id", "row.y", "x").collect()
    rows.sort(key=lambda r: r.id)
    return grow(np.array([r.x for r in rows]).reshape(len(rows), -1), np.array([r.y for r in rows]))


def score_quality(docs: DataFrame, trees: Trees, text: str = "text") -> DataFrame:
    """Every row as `row`, with its quality `score` (0 to 1) and `predicted` (1 from 0.5 up)."""

    def compute(texts: pa.Array) -> dict:
        score = trees.score(statistics(texts))
        return {"score": score, "predicted": (score >= 0.5).astype(np.int32)}

    return annotate(docs, "score double, predicted int", compute, text)


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones outside the held-out third."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = score_quality(docs, fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return scored.select(F.col("row.doc_id").alias("doc_id"), "score", "predicted").select(
        "doc_id", F.coalesce(remainder("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score", "predicted"
    )
