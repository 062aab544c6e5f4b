"""Missing-value diagnostics: summaries, profiles, period rates, crosstabs and tests.

The counts are single Spark aggregates. The tests reduce to a handful of numbers computed in
Spark (cell counts, means, variances, or the likelihoods of a distributed logistic fit); only
the final distribution tail is evaluated on that one row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.functions import round_half_even
from panelforge.functions.distributions import chi2_sf, t_two_sided_p


def _unpivot_counts(agg_row: DataFrame, names: list[str], prefix: str, value_name: str) -> DataFrame:
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"{prefix}{c}").alias(value_name)) for c in names]
    return agg_row.select("__n", F.inline(F.array(*pairs)))


def missing_summary(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Missing and present counts and percentages for columns that have NULLs, worst first."""
    columns = columns or df.columns
    agg = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count_if(F.col(c).isNull()).alias(f"m__{c}") for c in columns])
    long = _unpivot_counts(agg, columns, "m__", "missing_count")
    pct = round_half_even(F.lit(100.0) * F.col("missing_count") / F.col("__n"), 2)
    out = long.filter(F.col("missing_count") > 0).select(
        "column_name",
        F.col("missing_count").cast("long").alias("missing_count"),
        pct.alias("missing_pct"),
        (F.col("__n") - F.col("missing_count")).cast("long").alias("present_count"),
        (F.lit(100.0) - pct).alias("present_pct"),
    )
    return out.orderBy(F.col("missing_count").desc(), F.col("column_name").asc())


def null_profile(df: DataFrame, missing: dict[str, Column] | None = None) -> DataFrame:
    """NULL count and completeness percentage for every column.

    ``missing`` overrides what counts as missing for a column (for example NaN, or text that
    does not parse); by default a cell is missing when it is NULL.
    """
    missing = missing or {}
    cond = {c: missing.get(c, F.col(c).isNull()) for c in df.columns}
    agg = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count_if(cond[c]).alias(f"m__{c}") for c in df.columns])
    long = _unpivot_counts(agg, df.columns, "m__", "null_count")
    return long.select(
        "column_name",
        F.col("null_count").cast("long").alias("null_count"),
        round_half_even(F.lit(100.0) * F.try_divide((F.col("__n") - F.col("null_count")).cast("double"), F.col("__n")), 2).alias(
            "completeness_pct"
        ),
    )


def missing_together(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """For every two columns, rows where both or either is NULL, and the correlation of the two indicators.

    Rows are first counted by their pattern of NULLs, so each pair of columns looks at the patterns and
    not at the rows. Columns without a NULL, or with nothing else, are left out.
    """
    names = sorted(columns or df.columns)
    pattern = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in names])
    patterns = df.groupBy(pattern.alias("pattern")).agg(F.count("*").alias("n"))
    pairs = patterns.withColumn("a", F.explode(F.sequence(F.lit(1), F.lit(len(names))))).withColumn("b", F.explode(F.sequence(F.lit(1), F.lit(len(names)))))
    in_a, in_b = (F.substring("pattern", F.col(side), F.lit(1)) == "1" for side in "ab")
    rows = lambda where: F.coalesce(F.sum(F.when(where, F.col("n"))), F.lit(0))
    counts = pairs.where("a < b").groupBy("a", "b").agg(
        rows(in_a & in_b).alias("both_missing"), rows(in_a | in_b).alias("either_missing"), rows(in_a).alias("of_a"), rows(in_b).alias("of_b"), F.sum("n").cast("double").alias("n")
    )
    spread = lambda k: F.col(k) * (F.col("n") - F.col(k))
    name = lambda side: F.element_at(F.array(*map(F.lit, names)), F.col(side))
    correlation = (F.col("n") * F.col("both_missing") - F.col("of_a").cast("double") * F.col("of_b")) / (F.sqrt(spread("of_a")) * F.sqrt(spread("of_b")))
    return counts.where((spread("of_a") > 0) & (spread("of_b") > 0)).select(
        name("a").alias("column_a"), name("b").alias("column_b"), "both_missing", "either_missing", round_half_even(correlation, 4).alias("correlation")
    )


def missing_pct_by_column(df: DataFrame, columns: list[str]) -> DataFrame:
    """Missing percentage (2 decimals) per listed column present in ``df``."""
    present = [c for c in columns if c in df.columns]
    agg = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count_if(F.col(c).isNull()).alias(f"m__{c}") for c in present])
    long = _unpivot_counts(agg, present, "m__", "m")
    return long.select(
        "column_name", round_half_even(F.lit(100.0) * F.try_divide(F.col("m").cast("double"), F.col("__n")), 2).alias("pct")
    )


def missing_by_period(df: DataFrame, period: Column, target: str, period_name: str = "month") -> DataFrame:
    """Row count, missing count and missing/present rates (4 decimals) of ``target`` per period."""
    grouped = (
        df.withColumn(period_name, period)
        .filter(F.col(period_name).isNotNull())
        .groupBy(period_name)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(target).isNull()).alias("n_missing"))
    )
    rate = F.col("n_missing") / F.col("n_rows")
    return grouped.select(
        period_name,
        "n_rows",
        "n_missing",
        round_half_even(rate, 4).alias("missing_rate"),
        round_half_even(F.lit(1.0) - rate, 4).alias("present_rate"),
    ).orderBy(period_name)


def missing_crosstab(df: DataFrame, target: str, group: str) -> DataFrame:
    """Missing and present counts of ``target`` per group value; NULL groups are dropped."""
    return (
        df.filter(F.col(group).isNotNull())
        .groupBy(group)
        .agg(F.count_if(F.col(target).isNull()).alias("n_missing"), F.count_if(F.col(target).isNotNull()).alias("n_present"))
    )


CHI2_SCHEMA = "chi2 double, p_value double, dof int, verdict string"


def chi2_test(spark: SparkSession, crosstab: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Chi-square independence test of missingness against the groups of ``crosstab``.

    The table has one row per group; its marginal totals come from one aggregate and the
    statistic from a second aggregate over the (small) table. ``p`` is the chi-square upper
    tail. With one class only: chi2 0, dof 0, p 1. MAR if p < alpha, else MCAR.
    """
    totals = crosstab.agg(
        F.coalesce(F.sum("n_missing"), F.lit(0)).alias("c_m"),
        F.coalesce(F.sum("n_present"), F.lit(0)).alias("c_p"),
        F.count(F.lit(1)).alias("g"),
    ).first()
    c_m, c_p, g = int(totals["c_m"]), int(totals["c_p"]), int(totals["g"])
    grand = c_m + c_p
    if g == 0 or c_m == 0 or c_p == 0:
        chi2, dof, p = 0.0, 0, 1.0
    else:
        dof = (g - 1) * 1
        corr = 0.5 if dof == 1 else 0.0
        row_total = F.col("n_missing") + F.col("n_present")
        e_m = row_total * F.lit(c_m / grand)
        e_p = row_total * F.lit(c_p / grand)
        term_m = F.pow(F.greatest(F.abs(F.col("n_missing") - e_m) - F.lit(corr), F.lit(0.0)), 2) / e_m
        term_p = F.pow(F.greatest(F.abs(F.col("n_present") - e_p) - F.lit(corr), F.lit(0.0)), 2) / e_p
        chi2 = float(crosstab.agg(F.sum(term_m + term_p).alias("chi2")).first()["chi2"] or 0.0)
        p = chi2_sf(chi2, dof) if dof > 0 else 1.0
    row = (round(chi2, 4), round(p, 6), int(dof), "MAR" if p < alpha else "MCAR")
    return spark.createDataFrame([row], CHI2_SCHEMA)


def logistic_missingness(
    spark: SparkSession, df: DataFrame, target: str, predictors: list[str], threshold: float = 0.05
) -> DataFrame:
    """Unpenalised logistic fit of ``target IS NULL`` on an intercept and ``predictors``.

    Rows with a NULL predictor are dropped. The fit is Spark ML's distributed iteratively
    reweighted least squares; ``pseudo_r2 = 1 - deviance / null deviance`` (McFadden's, since
    the saturated model of 0/1 data has log-likelihood 0) and ``aic = 2k - 2 LL``.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GeneralizedLinearRegression

    schema = "n_rows long, pseudo_r2 double, aic double, verdict string, error string"
    data = df.filter(" AND ".join(f"`{p}` IS NOT NULL" for p in predictors) or "TRUE").select(
        F.col(target).isNull().cast("double").alias("y"), *[F.col(p).cast("double") for p in predictors]
    )
    counts = data.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("y"), F.lit(0.0)).alias("k")).first()
    n, k = int(counts["n"]), float(counts["k"])
    if n == 0 or k == 0.0:
        return spark.createDataFrame([(n, 0.0, None, "not MAR", None)], schema)
    if k == float(n):
        return spark.createDataFrame([(n, None, None, None, "every row is missing: no contrast to fit")], schema)
    try:
        features = VectorAssembler(inputCols=predictors, outputCol="features").transform(data)
        model = GeneralizedLinearRegression(
            family="binomial", link="logit", maxIter=100, regParam=0.0, tol=1e-10, labelCol="y"
        ).fit(features)
        summary = model.summary
        deviance, null_deviance = float(summary.deviance), float(summary.nullDeviance)
        log_lik = -deviance / 2.0
        aic = 2.0 * (len(predictors) + 1) - 2.0 * log_lik
        r2 = 1.0 - deviance / null_deviance if null_deviance > 0 else 0.0
        if not (math.isfinite(r2) and math.isfinite(aic)):
            raise ValueError("fit did not converge to finite likelihood")
        verdict = "MAR" if r2 > threshold else "not MAR"
        return spark.createDataFrame([(n, round(r2, 4), round(aic, 2), verdict, None)], schema)
    except Exception as exc:  # a failed fit is reported as a value, not raised
        return spark.createDataFrame([(n, None, None, None, f"{type(exc).__name__}: {exc}")], schema)


def pooled_t_tests(
    spark: SparkSession, df: DataFrame, target: str, proxies: list[str], min_side: int = 5, alpha: float = 0.05
) -> DataFrame:
    """Per proxy, a pooled-variance two-sample t-test: rows where ``target`` is missing vs present.

    Counts, means and sample variances of both sides for all proxies come from one aggregate;
    ``t = (mean_M - mean_P) / (s * sqrt(1/nM + 1/nP))`` with the pooled variance ``s^2``.
    """
    miss = F.col(target).isNull()
    exprs = []
    for p in proxies:
        on_m = F.when(miss, F.col(p))
        on_p = F.when(~miss, F.col(p))
        exprs += [
            F.count(on_m).alias(f"{p}__nm"),
            F.count(on_p).alias(f"{p}__np"),
            F.avg(on_m).alias(f"{p}__mm"),
            F.avg(on_p).alias(f"{p}__mp"),
            F.var_samp(on_m).alias(f"{p}__vm"),
            F.var_samp(on_p).alias(f"{p}__vp"),
        ]
    stats = df.agg(*exprs).first().asDict()
    rows = []
    for p in proxies:
        nm, np_ = int(stats[f"{p}__nm"]), int(stats[f"{p}__np"])
        if nm < min_side or np_ < min_side:
            rows.append((p, nm, np_, None, None, "insufficient"))
            continue
        dof = nm + np_ - 2
        pooled = ((nm - 1) * stats[f"{p}__vm"] + (np_ - 1) * stats[f"{p}__vp"]) / dof
        se = math.sqrt(pooled) * math.sqrt(1.0 / nm + 1.0 / np_)
        diff = stats[f"{p}__mm"] - stats[f"{p}__mp"]
        if se == 0.0:
            t = 0.0 if diff == 0.0 else math.copysign(math.inf, diff)
        else:
            t = diff / se
        pv = t_two_sided_p(t, dof) if not (t == 0.0 and se == 0.0) else 1.0
        verdict = "MNAR suspected" if pv < alpha else "no evidence"
        t_out = round(t, 4) if math.isfinite(t) else None
        rows.append((p, nm, np_, t_out, round(pv, 6), verdict))
    schema = T.StructType(
        [
            T.StructField("proxy", T.StringType()),
            T.StructField("n_missing_side", T.LongType()),
            T.StructField("n_present_side", T.LongType()),
            T.StructField("t", T.DoubleType()),
            T.StructField("p_value", T.DoubleType()),
            T.StructField("verdict", T.StringType()),
        ]
    )
    return spark.createDataFrame(rows, schema)
