"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) as a distributed Spark job.

1. Sampling: a seeded hash of the row id picks one sample of the table, big enough for all
   trees. Each tree draws up to ``sample_size`` of its rows without replacement, those with the
   smallest seeded hash of (tree, row id).
2. Fitting: trees are grown in parallel, one ``applyInPandas`` group per tree, each returning
   its nodes as rows. The forest has at most ``trees * (2 * sample_size - 1)`` nodes, a bound
   fixed by the parameters, so it is the one thing collected and shipped to every executor.
3. Scoring: ``mapInPandas`` walks every batch of rows down all trees with NumPy; the score is
   ``2 ** (-mean path length / c(sample_size))``, a leaf of size m adding ``c(m)``.
4. Labels: rows at or above the score of rank ``ceil(contamination * n)`` are outliers. That
   cut is found exactly by counting scores per value range.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.operators.ranks import values_at_ranks
from panelforge.operators.scans import spread
from panelforge.session import job_dir

_EULER = 0.5772156649015329
_NODE_SCHEMA = "tree int, node int, feature int, threshold double, left int, right int, size int"


def average_path(n: int) -> float:
    """c(n): the mean path length of an unsuccessful search in a binary search tree of n items."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + _EULER) - 2.0 * (n - 1.0) / n


def _grow(points: np.ndarray, rng: np.random.Generator, height_limit: int) -> list[tuple]:
    """Nodes of one isolation tree as (node, feature, threshold, left, right, size)."""
    nodes: list[list] = []
    stack = [(np.arange(points.shape[0]), 0, -1, False)]
    while stack:
        idx, depth, parent, is_right = stack.pop()
        node_id = len(nodes)
        nodes.append([node_id, -1, 0.0, -1, -1, int(idx.size)])
        if parent >= 0:
            nodes[parent][4 if is_right else 3] = node_id
        if depth >= height_limit or idx.size <= 1:
            continue
        sub = points[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        splittable = np.flatnonzero(hi > lo)
        if splittable.size == 0:
            continue
        feature = int(rng.choice(splittable))
        threshold = float(rng.uniform(lo[feature], hi[feature]))
        go_left = sub[:, feature] < threshold
        nodes[node_id][1] = feature
        nodes[node_id][2] = threshold
        stack.append((idx[~go_left], depth + 1, node_id, True))
        stack.append((idx[go_left], depth + 1, node_id, False))
    return [tuple(n) for n in nodes]


def _unit_hash(seed: int, *cols) -> "F.Column":
    """A seeded hash of the columns as a uniform number in [0, 1)."""
    h = F.xxhash64(F.lit(seed).cast("long"), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def fit_forest(
    df: DataFrame,
    features: list[str],
    row_id: str,
    n_rows: int,
    n_trees: int = 100,
    sample_size: int = 256,
    seed: int = 42,
) -> DataFrame:
    """Grow the forest on Spark; one row per node (tree, node, feature, threshold, left, right, size)."""
    psi = max(1, min(sample_size, n_rows))
    height_limit = max(1, math.ceil(math.log2(psi))) if psi > 1 else 1
    # one sample of the table serves all trees; the margins make a shortage practically impossible
    pool_share = min(1.0, (2.0 * n_trees * psi + 1000.0) / max(n_rows, 1))
    tree_share = min(1.0, (3.0 * psi + 50.0) / max(pool_share * n_rows, 1.0))
    pool = df.filter(_unit_hash(seed, F.col(row_id)) < F.lit(pool_share)).select(row_id, *features)
    dealt = pool.select(F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))).alias("tree"), row_id, *features)
    candidates = dealt.withColumn("__u", _unit_hash(seed, F.col("tree"), F.col(row_id))).filter(F.col("__u") < F.lit(tree_share))
    w = Window.partitionBy("tree").orderBy("__u", row_id)
    drawn = candidates.withColumn("__rank", F.row_number().over(w)).filter(F.col("__rank") <= psi).select("tree", *features)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng([seed, tree])
        nodes = _grow(pdf[features].to_numpy(dtype="float64"), rng, height_limit)
        out = pd.DataFrame(nodes, columns=["node", "feature", "threshold", "left", "right", "size"])
        out.insert(0, "tree", tree)
        return out

    return drawn.groupBy("tree").applyInPandas(grow, _NODE_SCHEMA)


def score_rows(df: DataFrame, forest_nodes: list, features: list[str], row_id: str, psi: int) -> DataFrame:
    """Anomaly score of every row of ``df`` against a collected forest (shipped in the closure).

    All trees are packed into flat node arrays with per-tree offsets, and every batch of rows
    walks all trees at once: one NumPy step per tree level, not per tree.
    """
    rows = sorted(forest_nodes, key=lambda r: (r["tree"], r["node"]))
    trees = sorted({r["tree"] for r in rows})
    offset = {}
    for i, r in enumerate(rows):
        offset.setdefault(r["tree"], i)
    roots = np.array([offset[t] for t in trees], dtype=np.int64)
    feat = np.array([r["feature"] for r in rows], dtype=np.int64)
    thr = np.array([r["threshold"] for r in rows], dtype=np.float64)
    left = np.array([offset[r["tree"]] + r["left"] if r["left"] >= 0 else -1 for r in rows], dtype=np.int64)
    right = np.array([offset[r["tree"]] + r["right"] if r["right"] >= 0 else -1 for r in rows], dtype=np.int64)
    leaf_adj = np.array([average_path(r["size"]) for r in rows], dtype=np.float64)
    norm = average_path(psi) or 1.0
    n_trees = max(len(trees), 1)

    def score(batches):
        for pdf in batches:
            x = pdf[features].to_numpy(dtype="float64")
            node = np.broadcast_to(roots, (len(pdf), len(roots))).copy()
            depth = np.zeros(node.shape)
            rows_idx = np.arange(len(pdf))[:, None]
            active = feat[node] >= 0
            while active.any():
                f = np.where(active, feat[node], 0)
                go_left = x[rows_idx, f] < thr[node]
                nxt = np.where(go_left, left[node], right[node])
                node = np.where(active, nxt, node)
                depth += active
                active = feat[node] >= 0
            mean_path = (depth + leaf_adj[node]).sum(axis=1) / n_trees
            yield pd.DataFrame({row_id: pdf[row_id].to_numpy(), "anomaly_score": np.power(2.0, -mean_path / norm)})

    return df.select(row_id, *features).mapInPandas(score, f"{row_id} long, anomaly_score double")


def kth_largest(df: DataFrame, column: str, k: int, n: int) -> float:
    """The exact k-th largest (1-based) of the ``n`` values of ``column``, without sorting them."""
    rank = n - k + 1
    return values_at_ranks(df, {column: [rank]})[column][rank]


def isolation_forest(
    spark: SparkSession,
    df: DataFrame,
    features: list[str],
    row_id: str = "record_id",
    n_trees: int = 100,
    sample_size: int = 256,
    contamination: float = 0.02,
    seed: int = 42,
) -> DataFrame:
    """Rows of ``df`` (complete in ``features``) with ``anomaly_score`` and ``is_outlier``."""
    complete = spread(df.filter(" AND ".join(f"`{c}` IS NOT NULL" for c in features)).select(row_id, *features), row_id)
    n = complete.count()
    if n == 0:
        return complete.select(row_id, F.lit(None).cast("double").alias("anomaly_score"), F.lit(False).alias("is_outlier"))
    psi = min(sample_size, n)
    forest = fit_forest(complete, features, row_id, n, n_trees, sample_size, seed).collect()
    scored = score_rows(complete, forest, features, row_id, psi)
    # the cut needs a few passes over the scores; write them rather than walk the forest again
    path = os.path.join(job_dir(spark, "isolation_forest"), "scores")
    scored.write.parquet(path)
    scored = spark.read.parquet(path)
    k = max(1, math.ceil(contamination * n))
    cut = kth_largest(scored, "anomaly_score", k, n)
    return scored.withColumn("is_outlier", F.col("anomaly_score") >= F.lit(cut))
