"""Near-duplicate documents: a MinHash LSH forest over five-word shingles, then exact verification.

Each text has one label of DEPTH MinHash values per tree. Texts with equal labels in some tree are
candidates; a pair at the wanted similarity meets with the target recall. Under a label of few texts
all pairs are listed and verified. Labels of more texts are hot: the texts that they connect form a
family, cut into blocks, and every two blocks are compared as a whole. That verifies each pair of the
family once and returns counts and a few links per text, so no list of pairs grows with its square.

Defined results: equal texts are copies whatever their length. A text of one to four words is one
shingle. Texts without words have no near duplicates but copies. NULL counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.components import connected_components
from panelforge.llm.staging import staged
from panelforge.llm.words import Words, mix, split_words, text_chunks

SHINGLE = 5
SIMILARITY = 0.8
TREES = 16
RECALL = 0.995
#: The longest labels with which a pair at SIMILARITY still meets in some tree with the recall.
DEPTH = max(d for d in range(1, 9) if 1 - (1 - SIMILARITY**d) ** TREES >= RECALL)
#: Texts under one label whose pairs are listed; more make a family that is compared by blocks.
ALL_PAIRS = 12
#: Texts in a block of a family, on average.
BLOCK = 128
#: Cells of the tables of texts and shingles that a comparison holds at a time.
CELLS = 1 << 23
#: Bits of the filter that tells tasks which texts have candidates, whatever the corpus's size.
FILTER_BITS = 1 << 23
_FACTORS = np.random.Generator(np.random.PCG64(5)).integers(0, 2**63, (TREES * DEPTH, 2), np.uint64) | np.uint64(1)


def text_key(text: Column) -> Column:
    """64-bit identity of a text; NULL counts as empty."""
    return F.xxhash64(F.coalesce(text.cast("string"), F.lit("")))


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts in a row, and where those of each text begin."""
    hashes, at = words.windows(SHINGLE)
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    if len(short):
        whole = np.array([mix(np.array([sum(int(h) * 3**i for i, h in enumerate(words.hashes[words.first[t] : words.first[t + 1]])) % 2**64], np.uint64))[0] for t in short], np.uint64)
        order = np.argsort(np.concatenate([at, words.first[short]]), kind="stable")
        hashes, at = np.concatenate([hashes, whole])[order], np.concatenate([at, words.first[short]])[order]
    return hashes, np.searchsorted(at, words.first)


def _labels(texts: pa.Array) -> list[bytes | None]:
    """Two bytes for each MinHash value, tree by tree; None for texts without words."""
    hashes, first = shingles(split_words(texts))
    some = np.flatnonzero(np.diff(first))
    label = np.zeros((len(some), TREES * DEPTH), np.uint16)
    for k, (times, plus) in enumerate(_FACTORS):
        if len(some):
            least = np.minimum.reduceat((hashes ^ plus) * times, first[some])
            label[:, k] = mix(least) >> np.uint64(48)
    out: list[bytes | None] = [None] * len(texts)
    for i, row in zip(some, label, strict=True):
        out[i] = row.tobytes()
    return out


def _sign(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            yield pa.RecordBatch.from_arrays([chunk["doc_id"], chunk["key"], pa.array(_labels(chunk["text"]), pa.binary())], ["doc_id", "key", "label"])

    source = docs.select("doc_id", text_key(F.col("text")).alias("key"), F.col("text").cast("string").alias("text"))
    return source.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, key long, label binary")


def candidates(texts: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Pairs (a, b) of text keys, a < b, and families (key, family), None without hot labels.

    Together they hold every pair with an equal label; no pair lies within a family. texts has key
    and label.
    """
    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    own = F.substring("label", F.col("tree") * (2 * DEPTH) + 1, F.lit(2 * DEPTH))
    rows = texts.where("label is not null").select("key", tree, "label").select("key", F.xxhash64("tree", own).alias("node"))
    nodes = rows.groupBy("node").agg(F.count("*").alias("n"), F.min("key").alias("pivot")).where("n > 1")
    rows = staged(rows.join(nodes, "node"), "forest")
    few = rows.where(F.col("n") <= ALL_PAIRS).groupBy("node").agg(F.collect_list("key").alias("keys"))  # ALL_PAIRS at most
    pairs = few.select(F.explode("keys").alias("a"), "keys").select("a", F.explode("keys").alias("b")).where("a < b").distinct()
    hot = rows.where((F.col("n") > ALL_PAIRS) & (F.col("key") != F.col("pivot"))).select("key", "pivot")
    if hot.isEmpty():
        return pairs, None
    families = staged(connected_components(hot).toDF("key", "family"), "families")
    pairs = pairs.join(families.toDF("a", "of_a"), "a", "left").join(families.toDF("b", "of_b"), "b", "left")
    return pairs.where(F.coalesce(F.col("of_a") != F.col("of_b"), F.lit(True))).select("a", "b"), families


def _shingle_sets(docs: DataFrame, bits: np.ndarray) -> DataFrame:
    """(key, shingles) of the texts whose key falls on a set bit, each text once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            keys = chunk["key"].to_numpy()
            _, once = np.unique(keys, return_index=True)
            wanted = np.sort(once[bits[keys[once] & (FILTER_BITS - 1)]])
            if len(wanted):
                hashes, first = shingles(split_words(chunk["text"].take(pa.array(wanted))))
                sets = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(keys[wanted]), pa.array(sets, pa.list_(pa.int64()))], ["key", "shingles"])

    source = docs.select(text_key(F.col("text")).alias("key"), F.col("text").cast("string").alias("text"))
    return source.mapInArrow(run, "key long, shingles array<long>").dropDuplicates(["key"])


def shingles_of(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """(key, shingles) of the texts with these keys."""
    bits = np.zeros(FILTER_BITS, bool)
    bits[keys.select(F.col("key").bitwiseAND(FILTER_BITS - 1).cast("int").alias("bit")).distinct().toArrow()["bit"].to_numpy()] = True
    return staged(_shingle_sets(docs, bits).join(keys.distinct(), "key", "left_semi"), "shingles")


def verified_links(pairs: DataFrame, sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs whose shingle sets have at least that Jaccard similarity."""
    both = pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    both = both.select("a", "b", F.size("of_a").alias("na"), F.size("of_b").alias("nb"), shared.alias("n"))
    return both.where(F.col("n") / (F.col("na") + F.col("nb") - F.col("n")) >= similarity).select("a", "b")


def similar(sets: pa.ChunkedArray, similarity: float) -> np.ndarray:
    """Whether each two of the shingle sets have at least that Jaccard similarity, as a square table."""
    sizes = sets.combine_chunks().value_lengths().to_numpy().astype(np.int64)
    _, column, times = np.unique(sets.combine_chunks().flatten().to_numpy(), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sizes)), sizes)
    met = times[column] > 1  # a shingle of one text alone is shared with none
    column, row = np.unique(column[met], return_inverse=True)[1], row[met]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    shared, width = np.zeros((len(sizes), len(sizes))), max(1, CELLS // len(sizes))
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [at, at + width]))
        holds = np.zeros((len(sizes), min(width, int(column[-1]) + 1 - at)), np.float32)
        holds[row[part], column[part] - at] = 1
        shared += holds @ holds.T
    return shared / (sizes[:, None] + sizes - shared) >= similarity


def family_links(families: DataFrame, sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(key, top, n) per text and pair of blocks: how many texts it is similar to, and one it is connected with."""

    def compare(table: pa.Table) -> pa.Table:
        keys, block = table["key"].to_numpy(), table["block"].to_numpy()
        links = similar(table["shingles"], similarity)
        np.fill_diagonal(links, False)
        if table["low"][0] != table["high"][0]:
            links &= block[:, None] != block  # pairs within a block are compared where it meets itself
        n, top, before = links.sum(1), keys, None
        while before is None or (top != before).any():
            before, top = top, np.minimum(top, np.where(links, top, np.iinfo(np.int64).max).min(1))
        some = n > 0
        return pa.table({"key": keys[some], "top": top[some], "n": n[some].astype(np.int64)})

    blocks = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    rows = families.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("key"), "blocks").cast("int"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).join(sets, "key")
    rows = rows.select("family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "key", "shingles")
    return rows.groupBy("family", "low", "high").applyInArrow(compare, "key long, top long, n long")


def group_texts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(doc_id, key) of every row, and (key, class, n_links) of the texts with a near duplicate."""
    signed = staged(_sign(docs), "labels")
    pairs, families = candidates(signed.groupBy("key").agg(F.first("label").alias("label")))
    pairs = staged(pairs, "pairs")
    keys = pairs.select(F.explode(F.array("a", "b")).alias("key"))
    sets = shingles_of(docs, keys if families is None else keys.union(families.select("key")))
    links = verified_links(pairs, sets).select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l")).select("l.a", "l.b", F.lit(1).cast("long").alias("n"))
    if families is not None:
        links = links.union(family_links(families, sets))
    links = staged(links, "links")
    degree = links.groupBy("a").agg(F.sum("n").alias("n_links"))
    classes = connected_components(links.select("a", "b")).join(degree, F.col("node") == F.col("a")).select(F.col("node").alias("key"), F.col("component").alias("class"), "n_links")
    return signed.select("doc_id", "key"), classes


def _grouped(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with their text key, and per text its class's least doc_id, links and copies."""
    ids, classes = group_texts(docs)
    texts = ids.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies")).join(classes, "key", "left")
    texts = staged(texts.withColumn("class", F.coalesce("class", "key")), "texts")
    least = texts.groupBy("class").agg(F.min("first_id").alias("class_id"))
    return ids, texts.join(least, "class").select("key", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies", (F.col("first_id").eqNullSafe(F.col("class_id"))).alias("leads"), "class")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near duplicates.

    class_id is the least doc_id of the class; n_links counts the other texts that were verified as
    similar to this one, n_copies the documents with this very text.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    ids, texts = _grouped(docs)
    return ids.join(texts, "key").select("doc_id", "class_id", "n_links", "n_copies")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: of each class the document with the least id, with all its columns.

    Rows without an id only stay where no row of the class has one. Of rows alike in id and text
    one stays.
    """
    _, texts = _grouped(docs)
    leader = texts.where("leads").groupBy("class").agg(F.min("key").alias("key"), F.first("class_id").alias("doc_id"))
    kept = leader.select(F.xxhash64("doc_id", "key").alias("row_key"))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", text_key(F.col("text"))).alias("row_key"))
    return rows.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")
