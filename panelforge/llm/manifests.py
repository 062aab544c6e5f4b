"""Merkle manifest of a dataset: one root digest for all rows, and a proof for each of them.

Rows are leaves of one tree per group (here the language); the roots of the groups are the leaves of a
last tree, whose root stands for the dataset. A leaf is the SHA-256 of a row's fields. Runs of FANOUT
consecutive nodes are hashed to their parent, level by level, and every node is stored with a link to
its parent and the digests beside it. To audit rows, a recursive query climbs from the leaves to the
root: it appends the digests met on the way, and folds the digest of each row as it reads now into
them. A row is sound if its fold ends in the stored root.

The leaves of one run share their way up, so they climb in one row. A node high up is stored once for
every FANOUT ** (SHARED + 1) leaves below it, so no node is met by more rows than that, however large
its group is.

Defined results: a NULL field counts as `-`, so NULL and empty text differ. Rows without a group form
the first group. Rows with equal keys are ordered by their digests. In a group of one row, that leaf is
the group's root. An empty table has no leaves and no root.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.llm.frames import remainder
from panelforge.llm.staging import staged

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
FANOUT = 8
#: Levels above the runs whose nodes are stored once. Higher ones have a copy for each node of this level.
SHARED = 3


def digest(content: Column) -> Column:
    """SHA-256 of digests that follow one another, read as lowercase hex."""
    return F.unhex(F.sha2(F.lower(F.hex(content)).cast("binary"), 256))


def leaf_digest(fields: list[str], now: dict[str, Column] | None = None) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and its text, or `-` for NULL."""
    parts = []
    for name in fields:
        value = (now or {}).get(name, F.col(name)).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256))


def _in_a_row(digests: Column) -> Column:
    return F.aggregate(digests, F.lit(b""), lambda so_far, d: F.concat(so_far, d))


def _before(run: Column, at: Column) -> Column:
    return F.substring(run, F.lit(1), 32 * at)


def _after(run: Column, at: Column) -> Column:
    return F.substring(run, 32 * at + 33, F.lit(32 * FANOUT))


@dataclass(frozen=True)
class Manifest:
    """A stored tree: `runs` of leaves, the `nodes` above them, and the dataset's `root` (None without rows)."""

    runs: DataFrame
    nodes: DataFrame
    root: bytes | None


def _placed(leaves: DataFrame) -> DataFrame:
    """Leaves with the rank of their group (`tree`), its `size`, and their `place` in it from 0.

    Rows are sorted over ranges, so a large group spreads over many tasks. Places follow from the
    number of rows per range and group, a table no longer than the tasks and groups together.
    """
    order = [F.col(c).asc_nulls_first() for c in ("group", "key", "leaf", "now")]
    ranged = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    kept = staged(ranged.withColumn("line", F.monotonically_increasing_id()), "manifest_leaves")
    kept = kept.withColumn("part", F.shiftright("line", 33))
    counts = kept.groupBy("part", "group").agg(F.min("line").alias("start"), F.count("*").alias("n"))
    group = Window.partitionBy("group")
    earlier = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(
        F.col("part").alias("of_part"),
        F.col("group").alias("of_group"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("start")).alias("shift"),
        F.sum("n").over(group).alias("size"),
        (F.dense_rank().over(Window.orderBy(F.col("group").asc_nulls_first())) - 1).cast("long").alias("tree"),
    )
    met = kept.join(counts, (kept["part"] == counts["of_part"]) & kept["group"].eqNullSafe(counts["of_group"]))
    return met.select("tree", "size", (F.col("line") + F.col("shift")).alias("place"), "key", "leaf", "now")


def _levels(nodes: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """Hash runs of nodes to their parents until the largest tree, of so many nodes, has one left.

    `nodes` has tree, place, size (nodes of that tree's level) and digest. Returns the nodes of every
    level with the digests `before` and `after` them in their run, and each tree's root and height.
    """
    levels = []
    roots = nodes.where("size = 1").select("tree", "digest", F.lit(0).alias("height"))
    while largest > 1:
        runs = nodes.where("size > 1").groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place"))
        runs = runs.agg(F.first("size").alias("size"), F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("of"))
        runs = staged(runs.withColumn("run", _in_a_row(F.col("of.digest"))), "manifest_level")
        child = runs.select("tree", "size", "run", F.posexplode("of").alias("at", "node"))
        levels.append(
            child.select(
                "tree", "node.place", "node.digest", _before(F.col("run"), F.col("at")).alias("before"),
                _after(F.col("run"), F.col("at")).alias("after"), (F.col("size") <= FANOUT).alias("last"),
            )
        )
        nodes = runs.select("tree", "place", F.ceil(F.col("size") / FANOUT).alias("size"), digest(F.col("run")).alias("digest"))
        largest = -(-largest // FANOUT)
        roots = roots.unionByName(nodes.where("size = 1").select("tree", "digest", F.lit(len(levels)).alias("height")))
    return levels, roots


def build(
    rows: DataFrame, key: str = "doc_id", group: str = "lang", fields: list[str] | None = None, now: dict[str, Column] | None = None
) -> Manifest:
    """The manifest of a table. `now` gives the fields that read otherwise today; they are kept for an audit."""
    spark, fields = rows.sparkSession, fields or FIELDS
    leaves = rows.select(
        F.col(group).alias("group"), F.col(key).alias("key"), leaf_digest(fields).alias("leaf"), leaf_digest(fields, now).alias("now")
    )
    runs = _placed(leaves).groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place"))
    runs = runs.agg(F.first("size").alias("rows"), F.sort_array(F.collect_list(F.struct("place", "leaf", "key", "now"))).alias("leaves"))
    run = _in_a_row(F.col("leaves.leaf"))
    runs = staged(
        runs.select(
            "tree", "place", "rows", "leaves", F.ceil(F.col("rows") / FANOUT).alias("size"),
            F.when(F.col("rows") == 1, run).otherwise(digest(run)).alias("digest"),
        ),
        "manifest_runs",
    )
    largest, trees = runs.agg(F.max("size"), F.max("tree") + 1).first()
    inner, subroots = _levels(runs.select("tree", "place", "size", "digest"), largest or 0)
    subroots = staged(subroots, "manifest_subroots")
    outer, top = _levels(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(trees).alias("size"), "digest"), trees or 0)

    # levels count on from a group's tree to the tree of groups; `way` tells the copies of high nodes apart
    width = runs.where("place = 0").select("tree", F.ceil(F.col("size") / FANOUT**SHARED).alias("ways"))
    stored = []
    for level, nodes in enumerate(inner):
        way = F.col("place")
        if level > SHARED:
            under = FANOUT ** (level - SHARED)
            way = F.explode(F.sequence(F.col("place") * under, F.least((F.col("place") + 1) * under, F.col("ways")) - 1))
            nodes = nodes.join(width, "tree")
        last = F.col("last") & F.lit(trees == 1)
        stored.append(nodes.select("tree", F.lit(level).alias("level"), way.alias("way"), "before", "after", last.alias("last"), F.lit(None).cast("binary").alias("subroot")))
    ends = subroots.join(width, "tree").select("tree", "height", "ways", F.col("digest").alias("subroot"))
    for level, nodes in enumerate(outer):
        met = ends.join(nodes.drop("tree", "digest"), F.floor(ends["tree"] / FANOUT**level) == F.col("place"))
        way = F.explode(F.sequence(F.lit(0).cast("long"), F.col("ways") - 1))
        stored.append(met.select("tree", (F.col("height") + level).alias("level"), way.alias("way"), "before", "after", "last", "subroot"))
    if not stored:  # a single run: its digest is the root
        stored = [runs.limit(0).select("tree", F.lit(0).alias("level"), F.col("place").alias("way"), *[F.col("digest").alias(c) for c in ("before", "after")], F.lit(True).alias("last"), F.col("digest").alias("subroot"))]
    nodes = reduce(DataFrame.unionByName, stored)
    nodes = nodes.withColumn("up", F.when(F.col("level") < SHARED, F.floor(F.col("way") / FANOUT)).otherwise(F.col("way")))
    found = top.first()
    return Manifest(runs, staged(nodes, "manifest_nodes"), bytes(found["digest"]) if found else None)


#: From the runs of leaves to the root. `path` gathers the digests beside the way, `folds` the digests of the rows as they read now.
CLIMB = """
WITH RECURSIVE climb (tree, level, way, leaves, folds, path, subroot, done) AS (
  SELECT tree, 0, place, leaves, folds, X'', CAST(NULL AS BINARY), done FROM {runs}
  UNION ALL
  SELECT c.tree, c.level + 1, n.up, c.leaves,
         transform(c.folds, f -> unhex(sha2(CAST(lower(hex(n.before || f || n.after)) AS BINARY), 256))),
         c.path || n.before || n.after, coalesce(c.subroot, n.subroot), n.last
  FROM climb c JOIN {nodes} n ON c.tree = n.tree AND c.level = n.level AND c.way = n.way
)
SELECT leaves, folds, path, subroot FROM climb WHERE done
"""


def audit(manifest: Manifest) -> DataFrame:
    """One row per leaf: its key, digest, proof (the digests beside its way), and whether its fold ends in the root."""
    spark = manifest.runs.sparkSession
    run = _in_a_row(F.col("leaves.leaf"))
    now = F.transform(
        "leaves",
        lambda leaf, i: F.when(F.col("rows") == 1, leaf["now"]).otherwise(digest(F.concat(_before(run, i), leaf["now"], _after(run, i)))),
    )
    runs = manifest.runs.select("tree", "place", "leaves", now.alias("folds"), (F.col("digest") == F.lit(manifest.root)).alias("done"))
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit, None)
    spark.conf.set(limit, "-1")  # the climb has as many rows as the table has runs and levels
    try:
        ended = staged(spark.sql(CLIMB, runs=runs, nodes=manifest.nodes), "manifest_climb")
    finally:
        spark.conf.unset(limit) if before is None else spark.conf.set(limit, before)
    leaf = ended.select("path", "subroot", run.alias("run"), F.posexplode(F.arrays_zip("leaves", "folds")).alias("at", "own"))
    root = F.lit(manifest.root).cast("binary")
    return leaf.select(
        F.col("own.leaves.key").alias("key"), F.col("own.leaves.leaf").alias("leaf"), F.coalesce("subroot", root).alias("subroot"), root.alias("root"),
        F.concat(_before(F.col("run"), F.col("at")), _after(F.col("run"), F.col("at")), F.col("path")).alias("proof"),
        F.col("own.folds").alias("folded_root"), (F.col("own.folds") == root).alias("verified"),
    )


def audited_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proof of every document, and which ones an audit finds changed after a third of them lost their capitals."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.when(remainder("doc_id", 3) == 0, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    found = audit(build(docs, now={"text": lowered}))

    def text(name: str) -> Column:
        return F.lower(F.hex(name)).alias(name)

    proof = F.sha2(F.lower(F.hex("proof")).cast("binary"), 256).alias("proof_sha256")
    return found.select(F.col("key").alias("doc_id"), text("leaf"), text("subroot"), text("root"), proof, text("folded_root"), "verified")
