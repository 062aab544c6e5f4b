"""Table profiles: overview, frequencies, histograms, totals, top-k, sorted heads and samples.

These are the numbers behind the usual charts (distribution histograms, daily curves, top
entities, nullity matrices), as DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_overview(df: DataFrame, entity: str, date_col: str, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """One row: rows, columns, distinct non-NULL entities and dates, and the date range.

    With ``approximate`` the two distinct counts come from HyperLogLog++ sketches (relative
    standard deviation ``rsd``), which merge map-side instead of shuffling every value.
    """
    if approximate:
        n_ent = F.approx_count_distinct(entity, rsd)
        n_dates = F.approx_count_distinct(date_col, rsd)
    else:
        n_ent = F.count_distinct(entity)
        n_dates = F.count_distinct(date_col)
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        n_ent.cast("long").alias("n_entities"),
        n_dates.cast("long").alias("n_dates"),
        F.min(date_col).alias("min_date"),
        F.max(date_col).alias("max_date"),
    )


def value_counts(df: DataFrame, column: str, count_name: str = "n_rows") -> DataFrame:
    """Frequency of each non-NULL value, most frequent first, ties by value."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    return counts.orderBy(F.col(count_name).desc(), F.col(column).asc())


def equal_width_histogram(spark: SparkSession, values: DataFrame, column: str, bins: int) -> tuple[DataFrame, dict]:
    """Equal-width bin counts of the non-NULL values of ``column``, empty bins included.

    Bin ``b`` covers ``[lo + (b-1)w, lo + b w)`` with ``w = (hi - lo) / bins``; the maximum
    falls in the last bin; if every value is equal, bin 1 holds them all. The minimum,
    maximum, count and mean come from one aggregate and are returned as well.
    """
    v = F.col(column)
    present = values.filter(v.isNotNull())
    stats = present.agg(
        F.min(v).alias("lo"), F.max(v).alias("hi"), F.count(v).alias("n"), F.avg(v).alias("mean")
    ).first()
    info = stats.asDict()
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if info["n"] == 0:
        empty = spine.select(
            "bin",
            F.lit(None).cast("double").alias("lower"),
            F.lit(None).cast("double").alias("upper"),
            F.lit(0).cast("long").alias("n_values"),
        )
        return empty, info
    lo, hi = float(info["lo"]), float(info["hi"])
    width = (hi - lo) / bins
    lo_l, w_l = F.lit(lo), F.lit(width)
    if width == 0.0:
        bin_of = F.lit(1)
    else:
        guess = F.least(F.greatest(F.floor((v - lo_l) / w_l).cast("int") + 1, F.lit(1)), F.lit(bins))
        lower_g = lo_l + (guess - 1).cast("double") * w_l
        upper_g = lo_l + guess.cast("double") * w_l
        # floating-point division can land one bin off the stated edges; step back or forward
        bin_of = (
            F.when((v < lower_g) & (guess > 1), guess - 1)
            .when((v >= upper_g) & (guess < bins), guess + 1)
            .otherwise(guess)
        )
    counts = present.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("n_values"))
    b = F.col("bin").cast("double")
    edges = spine.select(
        "bin",
        (lo_l + (b - 1) * w_l).alias("lower"),
        (lo_l + b * w_l).alias("upper"),
    )
    hist = edges.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values")
    )
    return hist.orderBy("bin"), info


def group_totals(df: DataFrame, group_col: str, measures: list[str]) -> DataFrame:
    """Sum of each measure per group value (NULL groups left out), a sum of only NULLs being 0."""
    return (
        df.filter(F.col(group_col).isNotNull())
        .groupBy(group_col)
        .agg(*[F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in measures])
        .orderBy(group_col)
    )


def top_k_by_max(df: DataFrame, entity: str, measure: str, k: int, value_name: str) -> DataFrame:
    """The ``k`` entities with the largest maximum of ``measure``, ranked 1..k, ties to the lower key.

    Spark plans ``orderBy(...).limit(k)`` as a per-partition top-k followed by one small merge.
    """
    peaks = (
        df.filter(F.col(entity).isNotNull())
        .groupBy(entity)
        .agg(F.max(measure).alias(value_name))
        .filter(F.col(value_name).isNotNull())
    )
    top = peaks.orderBy(F.col(value_name).desc(), F.col(entity).asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(_single_window(F.col(value_name).desc(), F.col(entity).asc())).cast("int")
    )
    return ranked.select("rank", entity, value_name)


def _single_window(*order: Column):
    from pyspark.sql import Window

    return Window.orderBy(*order)


def sort_limit(df: DataFrame, order: list[Column], n: int, columns: list[str]) -> DataFrame:
    """The first ``n`` rows in a multi-key, mixed-direction order, ranked 1..n."""
    head = df.orderBy(*order).limit(n)
    ranked = head.withColumn("rank", F.row_number().over(_single_window(*order)).cast("int"))
    return ranked.select("rank", *columns)


def seeded_sample(df: DataFrame, n: int, seed: int, row_id: str = "record_id") -> DataFrame:
    """Exactly ``min(n, rows)`` rows chosen by a seeded hash of the row id.

    Each row's rank is ``xxhash64(seed, row_id)``, so the choice is uniform, repeatable, and
    independent of partitioning and row order; a different seed ranks rows differently. The
    ``n`` smallest ranks are found with a per-partition top-n and one small merge.
    """
    ranked = df.withColumn("__rank", F.xxhash64(F.lit(seed).cast("long"), F.col(row_id)))
    return ranked.orderBy("__rank", row_id).limit(n).drop("__rank")


def distinct_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct values of a projection; NULL equals NULL."""
    return df.select(*columns).distinct()


HISTOGRAM_SCHEMA = T.StructType(
    [
        T.StructField("bin", T.IntegerType()),
        T.StructField("lower", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
        T.StructField("n_values", T.LongType()),
    ]
)
