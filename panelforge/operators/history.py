"""Versions over time: which rows changed something, and how long each one held.

A key that is published again and again may hold a large share of all rows. So the scans here split a
key into chunks of its order (months, say), look at neighbours inside a chunk, and pass only one summary
row per chunk on to the next. Nothing depends on how the chunks are cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def changed_rows(df: DataFrame, keys: list[str], order_col: str, compared: list[str], chunk: Column) -> DataFrame:
    """The rows whose compared values differ from those of the row before them; NULL equals NULL.

    The first row of a key always counts. ``chunk`` must grow with ``order_col``, which may not tie
    within a key.
    """
    values = F.struct(*compared)
    base = df.withColumn("__chunk", chunk)
    inside = Window.partitionBy(*keys, "__chunk").orderBy(order_col)
    base = base.withColumns({"__pos": F.row_number().over(inside), "__before": F.lag(values).over(inside)})
    last = base.groupBy(*keys, "__chunk").agg(F.max_by(values, order_col).alias("__last"))
    carried = last.withColumn("__carried", F.lag("__last").over(Window.partitionBy(*keys).orderBy("__chunk"))).drop("__last")
    before = F.when(F.col("__pos") == 1, F.col("__carried")).otherwise(F.col("__before"))
    # a missing row before is a NULL struct, while values that are all NULL are a struct of NULLs
    met = base.join(carried, [*keys, "__chunk"]).where(before.isNull() | ~before.eqNullSafe(values))
    return met.select(*df.columns)


def with_validity(df: DataFrame, keys: list[str], order_col: str, chunk: Column) -> DataFrame:
    """Number the rows of each key from 1 as ``version_no``, with the next row's order value as ``valid_to``."""
    base = df.withColumn("__chunk", chunk)
    inside = Window.partitionBy(*keys, "__chunk").orderBy(order_col)
    base = base.withColumns({"__pos": F.row_number().over(inside), "__next": F.lead(order_col).over(inside)})
    chunks = base.groupBy(*keys, "__chunk").agg(F.count("*").alias("__n"), F.min(order_col).alias("__first"))
    order = Window.partitionBy(*keys).orderBy("__chunk")
    chunks = chunks.select(
        *keys,
        "__chunk",
        F.coalesce(F.sum("__n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__earlier"),
        F.lead("__first").over(order).alias("__later"),
    )
    met = base.join(chunks, [*keys, "__chunk"])
    return met.select(
        *df.columns,
        (F.col("__earlier") + F.col("__pos")).cast("int").alias("version_no"),
        F.coalesce("__next", "__later").alias("valid_to"),
    )


def attribute_versions(df: DataFrame, entity: str, day: str, attributes: list[str]) -> DataFrame:
    """Versions of an entity's attributes: gaps carried forward, a new version on every day that changes one.

    ``df`` has one row per entity and day, so a window over an entity is no longer than the calendar.
    ``valid_to`` is the day before the next version, NULL for the last.
    """
    order = Window.partitionBy(entity).orderBy(day)
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    known = df.select(entity, day, *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in attributes])
    values = F.struct(*attributes)
    before = F.lag(values).over(order)
    starts = known.withColumn("__starts", before.isNull() | ~before.eqNullSafe(values)).where("__starts")
    return starts.select(
        entity,
        F.row_number().over(order).alias("version_no"),
        F.col(day).alias("valid_from"),
        F.date_sub(F.lead(day).over(order), 1).alias("valid_to"),
        *attributes,
    )
