"""Mixing documents to target weights by iterative proportional fitting.

Token weights of the cells (source, language, topic) are raked until each margin has its target
share. No cell gets more tokens than it holds, so the whole mixture is made smaller until its scarcest
category suffices; the reached shares are returned beside the targets. Each document is then kept with its cell's
probability, decided by a hash of the document, so a rerun keeps the same ones.

Defined results: a NULL category is one of its own. NULL and empty texts have no tokens and are
never drawn. Equal rows share one fate. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.llm.staging import staged

#: Topic of a document: the first of these whose words it holds, else prose.
TOPICS = {
    "legal": r"(?i)licen[sc]e|copyright|warranty",
    "contact": r"@|\+[0-9]",
    "table": r" \| ",
    "numbers": r"[0-9]{3}",
}
MARGINS = ("source", "lang", "topic")


def topic(text: Column) -> Column:
    """The name of the first topic whose pattern the text matches."""
    chosen = F.lit("prose")
    for name, pattern in reversed(TOPICS.items()):
        chosen = F.when(text.rlike(pattern), name).otherwise(chosen)
    return chosen


def tempered(cells: DataFrame, margin: str, power: float = 0.5) -> DataFrame:
    """Target shares (margin, target) between the corpus's own (power 1) and equal ones (power 0)."""
    share = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("size"))
    return share.select(margin, (F.col("size") / F.sum("size").over(Window.partitionBy(F.lit(0)))).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], budget: float, rounds: int = 12, tolerance: float = 0.02) -> DataFrame:
    """Fit `weight`, the tokens to take of each cell, to the target shares of every margin.

    cells has one row per combination of the margins with its tokens. The weights add up to budget
    times all tokens, or to less: a category that can't fill its target even so lowers the sum for all.
    Returns `target_` and `reached_` shares for each margin. The small table is checkpointed in every
    round to keep plans short.
    """
    for margin, target in targets.items():
        wanted = target.select(F.col(margin).alias("m"), F.col("target").alias(f"target_{margin}"))
        cells = cells.join(wanted, cells[margin].eqNullSafe(wanted.m)).drop("m")
    per = {m: Window.partitionBy(m) for m in targets}
    # what the scarcest category allows, were it alone
    room = F.array_min(F.array(*[F.try_divide(F.sum("tokens").over(per[m]), f"target_{m}") for m in targets]))
    limits = cells.withColumn("room", room).agg(F.sum("tokens"), F.min(F.when(F.col("tokens") > 0, F.col("room")))).first()
    size = min((limits[0] or 0) * budget, limits[1] or 0.0)
    fitted = cells.withColumn("weight", F.col("tokens") * (size / max(1, limits[0] or 0)))
    for _ in range(rounds):
        for margin in [*targets, *targets]:
            factor = F.try_divide(F.col(f"target_{margin}") * size, F.sum("weight").over(per[margin]))
            fitted = fitted.withColumn("weight", F.least("tokens", F.col("weight") * F.coalesce(factor, F.lit(0.0))))
        fitted = fitted.checkpoint()
        reached = [F.try_divide(F.sum("weight").over(per[m]), F.col(f"target_{m}") * size) for m in targets]
        ends = fitted.where("tokens > 0").select(F.array(*reached).alias("r")).agg(F.min(F.array_min("r")), F.max(F.array_max("r"))).first()
        if ends[0] is None or (ends[0] >= 1 - tolerance and ends[1] <= 1 + tolerance):
            break
        size *= max(0.5, min(1.0, ends[0] + tolerance / 2))
    total = F.sum("weight").over(Window.partitionBy(F.lit(0)))
    shares = [F.try_divide(F.sum("weight").over(per[m]), total).alias(f"reached_{m}") for m in targets]
    return fitted.select(*targets, "tokens", "weight", *[f"target_{m}" for m in targets], *shares)


def mix(docs: DataFrame, targets=tempered, budget: float = 0.5, seed: int = 7) -> DataFrame:
    """The drawn rows as `row`, with topic, n_tokens, the probability each was drawn with, and `shares`.

    targets(cells, margin) gives the wanted shares; budget is the share of all tokens to keep at most.
    shares holds the target and the reached share of the row's source, language and topic. Topics and
    words are found once and written beside the rows.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # runs of white space end a word; counting them needs no array of words
    words = F.when(F.trim(text) == "", 0).otherwise(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")))
    have = {c.lower() for c in docs.columns}
    category = lambda name: F.col(name).cast("string") if name in have else F.lit(None).cast("string")
    marked = docs.select(
        F.struct("*").alias("row"), category("source").alias("source"), category("lang").alias("lang"), topic(text).alias("topic"),
        words.cast("long").alias("n_tokens"), F.xxhash64(F.lit(seed), *(F.col(c) for c in ("doc_id", "text") if c in have)).alias("draw"),
    )
    marked = staged(marked, "mixing_rows")
    cells = staged(marked.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens")), "mixing")
    fitted = rake(cells, {m: targets(cells, m) for m in MARGINS}, budget)
    shares = F.struct(*(F.col(f"{kind}_{m}") for m in MARGINS for kind in ("target", "reached"))).alias("shares")
    fitted = fitted.select(*(F.col(m).alias(f"c_{m}") for m in MARGINS), shares, F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(0.0).alias("probability"))
    same = [marked[m].eqNullSafe(fitted[f"c_{m}"]) for m in MARGINS]
    uniform = F.shiftrightunsigned("draw", 11) / F.lit(float(1 << 53))
    return marked.join(fitted, same).where(uniform < F.col("probability")).select("row", "topic", "n_tokens", "probability", "shares")


def mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents drawn for a mixture that evens out sources, languages and topics."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "lang", "text")
    return mix(docs).select("row.doc_id", "row.source", "row.lang", "topic", "n_tokens", "probability", "shares.*")


def draw_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: the documents drawn for the mixture, with all their columns and `mix_probability`.

    A column of that name that they already have is replaced.
    """
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() != "mix_probability"]
    return mix(docs).select(*kept, F.col("probability").alias("mix_probability"))
