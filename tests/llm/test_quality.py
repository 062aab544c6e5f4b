"""The quality classifier on made-up texts: accuracy on rows it never saw, odd rows, and tree arithmetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from panelforge.llm import quality

ODD = [None, "", " \n ", "x" * 300_000, "word " * 60_000, "é"]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    draw = random.Random(7)
    words = ["".join(draw.choices("abcdefghilmnorstu", k=draw.randint(2, 9))) for _ in range(500)]
    docs, labels = [], []
    for i in range(600):
        text = draw.choices(words, k=draw.randint(20, 200))
        if i % 4 == 0:  # junk passages: one word over and over, or marks in place of words
            at = draw.randrange(len(text))
            text[at:at] = [text[0]] * 25 if i % 8 else ["|", "##"] * 12
        docs.append((i, " ".join(text), "score"))
        labels.append((i, int(i % 4 != 0) if i % 50 else None))
    docs += [(1000 + i, text, None) for i, text in enumerate(ODD)]
    folder = str(tmp_path_factory.mktemp("quality"))
    spark.createDataFrame(docs, "doc_id long, text string, score string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_held_out_documents_are_told_apart(spark, data_dir):
    rows = quality.quality(spark, data_dir).collect()
    assert len(rows) == 600 + len(ODD) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    unseen = [r for r in rows if r.held_out and r.doc_id < 600]
    assert len(unseen) > 150 and np.mean([r.predicted == (r.doc_id % 4 != 0) for r in unseen]) > 0.95
    odd = {r.doc_id: r.score for r in rows if r.doc_id >= 1000}
    assert odd[1000] == odd[1001]


def test_statistics_do_not_depend_on_the_batch():
    texts = ["one two two", None, "A | b\nc", "", "ééé 12"]
    together = quality.statistics(pa.array(texts, pa.string()))
    alone = np.vstack([quality.statistics(pa.array([t], pa.string())) for t in texts])
    assert np.array_equal(together, alone)
    assert not together[1].any() and not together[3].any()


def test_flat_trees_score_like_nested_ones():
    draw = np.random.default_rng(3)
    x = draw.normal(size=(500, 4))
    trees = quality.grow(x, ((x[:, 0] > 0) ^ (x[:, 2] > 0.5)).astype(float), trees=20, depth=3)

    def walk(row: np.ndarray) -> float:
        total = trees.base
        for feature, cut, value in zip(trees.feature, trees.cut, trees.value, strict=True):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > cut[node] else 1)
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))

    assert np.allclose(trees.score(x), [walk(row) for row in x])


@pytest.mark.parametrize("labels,score", [([], 0.5), ([1.0, 1.0], 1.0), ([0.0, 0.0], 0.0)])
def test_labels_of_one_kind(labels, score):
    trees = quality.grow(np.zeros((len(labels), 3)), np.array(labels))
    assert trees.score(np.zeros((2, 3))) == pytest.approx([score, score], abs=1e-3)
