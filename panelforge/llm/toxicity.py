"""Toxicity by compression distance: which of two zstandard dictionaries packs a text tighter.

Both dictionaries end in the commonest words of ordinary text. The toxic one also holds the word
beginnings that mark toxic documents, so a window of text compresses to fewer bytes with it only
where such words stand. The bytes saved in the best windows give a probability by a logistic fit,
moved so that 0.5 is the threshold with the best F1 on the training rows.

Defined results: NULL and empty texts save nothing and get the score of a text without any sign of
toxicity. Equal texts get equal scores. Rows without a label are never learned from.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.frames import annotate, remainder

WINDOW_WORDS = 32
#: Labelled documents of each kind that the dictionaries and thresholds are learned from.
TOXIC_SAMPLE, ORDINARY_SAMPLE = 1500, 3000
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_LOWER).split()


@dataclass
class ToxicityModel:
    """The two dictionaries and the weights of the logistic fit."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray = field(default_factory=lambda: np.zeros(5))

    def compressors(self) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
        setting = zstandard.ZstdCompressionParameters(
            window_log=17, hash_log=14, chain_log=14, search_log=4, min_match=5,
            strategy=zstandard.STRATEGY_GREEDY, target_length=0, write_content_size=0, write_dict_id=0,
        )
        made = []
        for content in (self.toxic, self.ordinary):
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(compression_params=setting)
            made.append(zstandard.ZstdCompressor(dict_data=words, compression_params=setting))
        return made[0], made[1]

    def features(self, texts: list[str | None]) -> np.ndarray:
        """Per text: 1, bytes saved in the best and the second window, in all, and the text's length."""
        toxic, ordinary = self.compressors()
        out = np.zeros((len(texts), 5))
        for row, text in zip(out, texts, strict=True):
            words = _words(text)
            saved = [0, 0]
            for at in range(0, len(words), WINDOW_WORDS):
                window = b" " + b" ".join(words[at : at + WINDOW_WORDS])
                saved.append(len(ordinary.compress(window)) - len(toxic.compress(window)))
            saved.sort()
            row[:] = 1, saved[-1], saved[-2], np.log1p(sum(x for x in saved if x > 1)), np.log1p(len(saved) - 2)
        return out

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))


def toxic_beginnings(toxic: list[str], ordinary: list[str], z: float = 8.0) -> list[bytes]:
    """Word beginnings in far more toxic than ordinary documents, the least telling first."""
    found = []
    for texts in (toxic, ordinary):
        docs: Counter[bytes] = Counter()
        for text in texts:
            docs.update({b" " + w[:n] for w in set(_words(text)) for n in range(4, 11)})
        found.append(docs)
    a, b, n, m = *found, max(1, len(toxic)), max(1, len(ordinary))
    telling = {}
    for start, c in a.items():
        pooled = (c + b[start]) / (n + m)
        spread = (pooled * (1 - pooled) * (1 / n + 1 / m)) ** 0.5
        if spread and c / n - b[start] / m > z * spread:
            telling[start] = c
    # of a word's beginnings, the longest that still stands in nearly as many documents as the shortest
    best = {}
    for start in sorted(telling, key=len):
        root = next((start[:k] for k in range(5, len(start)) if start[:k] in best), start)
        if root == start or telling[start] >= 0.9 * telling[root]:
            best[root] = start
    return sorted(set(best.values()), key=lambda s: (telling[s], s))


def train(texts: list[str | None], toxic: list[int]) -> ToxicityModel:
    """Learn dictionaries and thresholds. With labels of one kind only, every text scores as that kind."""
    labels = np.asarray(toxic, float)
    bad = [t for t, y in zip(texts, toxic, strict=True) if y]
    good = [t for t, y in zip(texts, toxic, strict=True) if not y]
    common = Counter(w for t in good for w in _words(t)).most_common(300)
    ordinary = b"".join(b" " + w for w, _ in reversed(common)) or b" " * 8
    model = ToxicityModel(b"".join(s + b"\0" for s in toxic_beginnings(bad, good)) + ordinary, ordinary)
    if not bad or not good:
        model.weights = np.array([5.0 if bad else -5.0, 0, 0, 0, 0])
        return model
    x = model.features(texts)
    w = np.zeros(x.shape[1])
    ridge = np.diag([1e-6, 1e-2, 1e-2, 1e-2, 1e-2])
    for _ in range(50):  # Newton steps of the penalised logistic fit
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ w)
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    margin = x @ w
    order = np.argsort(-margin, kind="stable")
    hits, taken = np.cumsum(labels[order]), np.arange(1, len(order) + 1)
    last = np.append(margin[order][1:] < margin[order][:-1], True)  # a cut can't part equal margins
    cut = int(np.argmax(np.where(last, 2 * hits / (taken + labels.sum()), -1)))
    below = margin[order][cut + 1] if cut + 1 < len(order) else margin[order][cut] - 1
    w[0] -= (margin[order][cut] + below) / 2
    model.weights = w
    return model


def fit(docs: DataFrame, labels: DataFrame, held_out: int = 5) -> ToxicityModel:
    """Learn from labelled documents outside the held-out fifth.

    The dictionaries see TOXIC_SAMPLE and ORDINARY_SAMPLE documents at most, those whose ids hash
    lowest; every other figure of the model follows from them. Ids are drawn before any text is read.
    """
    known = labels.where(F.col("toxic").isNotNull() & (remainder("doc_id", held_out) != 0)).select("doc_id", "toxic")
    drawn = [
        known.where(known.toxic == kind).dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
        for kind, size in ((1, TOXIC_SAMPLE), (0, ORDINARY_SAMPLE))
    ]
    ids = F.broadcast(drawn[0].union(drawn[1]))  # TOXIC_SAMPLE + ORDINARY_SAMPLE ids at most
    rows = docs.select("doc_id", "text").join(ids, "doc_id").dropDuplicates(["doc_id", "text"]).collect()
    rows.sort(key=lambda r: (r.doc_id, r.text or ""))
    return train([r.text for r in rows], [r.toxic for r in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Every row as `row`, with its toxicity `score` (0 to 1) and `predicted` (1 from 0.5 up)."""

    def compute(texts: pa.Array) -> dict:
        score = model.score(model.features(texts.to_pylist()))
        return {"score": score, "predicted": (score >= 0.5).astype(np.int32)}

    return annotate(docs, "score double, predicted int", compute, text)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones outside the held-out fifth."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = score_toxicity(docs, model)
    return scored.select(F.col("row.doc_id").alias("doc_id"), "score", "predicted").select(
        "doc_id", F.coalesce(remainder("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score", "predicted"
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: the documents that don't score as toxic, with all their columns."""
    source = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit(source, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(docs, model).where("predicted = 0").select("row.*")
