"""Data-quality scores: completeness, uniqueness, validity, consistency and timeliness.

A scorecard is computed from one aggregate pass over the table plus one grouping on the key
(uniqueness): Catalyst does not merge separate actions, so every count is an expression of a
single ``agg``. Scores are ``1 - issues / N`` rounded half-even to 4 decimals, NULL on an
empty table. Bands: on target from 0.95, warning from 0.80, otherwise failing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.functions import round_half_even

ON_TARGET = 0.95
WARNING = 0.80


def score_of(issues: Column, n: Column) -> Column:
    """``1 - issues / n`` to 4 decimals (half-even); NULL when ``n`` is 0."""
    return round_half_even(F.lit(1.0) - F.try_divide(issues.cast("double"), n.cast("double")), 4)


def band_of(score: Column) -> Column:
    return (
        F.when(score >= ON_TARGET, F.lit("on_target"))
        .when(score >= WARNING, F.lit("warning"))
        .when(score.isNotNull(), F.lit("failing"))
    )


def fails(rule: Column, null_passes: bool) -> Column:
    """A rule's failure: a NULL verdict passes for row rules and fails for column rules."""
    return ~F.coalesce(rule, F.lit(null_passes))


def _any(cols: list[Column]) -> Column:
    if not cols:
        return F.lit(False)
    out = cols[0]
    for c in cols[1:]:
        out = out | c
    return out


def stale_and_future(date_col: str, as_of: dt.date, max_age_days: int) -> tuple[Column, Column]:
    """Rows older than ``max_age_days`` whole days, and rows after ``as_of``; NULL dates are neither."""
    age = F.datediff(F.lit(as_of), F.col(date_col))
    return F.coalesce(age > max_age_days, F.lit(False)), F.coalesce(F.col(date_col) > F.lit(as_of), F.lit(False))


def row_flags(
    df: DataFrame,
    columns: list[str],
    keys: list[str],
    validity: Mapping[str, Column],
    consistency: Mapping[str, Column],
    date_col: str | None = None,
    as_of: dt.date | None = None,
    max_age_days: int = 1825,
    row_id: str = "record_id",
) -> DataFrame:
    """One problem flag per row and dimension.

    The uniqueness flag counts rows per key in an aggregate and joins the counts back on the
    key (NULL equal to NULL); unlike a window over the key, the join can be split by adaptive
    execution when one key holds very many rows.
    """
    key_counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__key_rows"))
    cond = None
    for k in keys:
        part = df[k].eqNullSafe(key_counts[k])
        cond = part if cond is None else cond & part
    joined = df.join(key_counts, cond, "left").select(df["*"], key_counts["__key_rows"])
    flags = {
        "completeness_flag": _any([F.col(c).isNull() for c in columns]),
        "uniqueness_flag": F.col("__key_rows") > 1,
        "validity_flag": _any([fails(r, False) for r in validity.values()]),
        "consistency_flag": _any([fails(r, True) for r in consistency.values()]),
    }
    if date_col is not None:
        stale, future = stale_and_future(date_col, as_of, max_age_days)
        flags["timeliness_flag"] = stale | future
    return joined.select(row_id, *[v.alias(k) for k, v in flags.items()])


def scorecard(
    df: DataFrame,
    table_name: str,
    columns: list[str],
    keys: list[str],
    validity: Mapping[str, Column],
    consistency: Mapping[str, Column],
    date_col: str | None = None,
    as_of: dt.date | None = None,
    max_age_days: int = 1825,
) -> DataFrame:
    """Scorecard rows (table_name, dimension, score, issues, band, details), plus ``Overall``.

    Completeness issues are NULL cells over ``columns``; uniqueness issues are rows in repeated
    key groups (every member, the first too); validity and consistency issues are rows failing
    any rule (a NULL verdict fails a column rule and passes a row rule); timeliness issues are
    stale or future rows. ``Overall`` is the mean of the rounded scores (0.0 if none ran).
    """
    counts = metrics(df, columns, keys, validity, consistency, date_col, as_of, max_age_days)
    return scorecard_from_metrics(counts, table_name, columns, list(validity), date_col is not None)


def metrics(
    df: DataFrame,
    columns: list[str],
    keys: list[str],
    validity: Mapping[str, Column],
    consistency: Mapping[str, Column],
    date_col: str | None = None,
    as_of: dt.date | None = None,
    max_age_days: int = 1825,
    by: str | None = None,
) -> DataFrame:
    """All counts behind a scorecard, as one row: one pass over ``df`` and one key grouping.

    With ``by`` there is one row per value of that column, each counted as a table of its own.
    """
    parts = [by] if by else []
    exprs = [F.count(F.lit(1)).alias("n_rows")]
    nulls = [F.col(c).isNull() for c in columns]
    exprs += [F.count_if(F.col(c).isNull()).alias(f"null__{c}") for c in columns]
    exprs.append(F.count_if(_any(nulls)).alias("flagged_rows"))
    exprs += [F.count_if(fails(r, False)).alias(f"fail__{name}") for name, r in validity.items()]
    exprs.append(F.count_if(_any([fails(r, False) for r in validity.values()])).alias("validity_issues"))
    exprs += [F.count_if(fails(r, True)).alias(f"rowfail__{name}") for name, r in consistency.items()]
    exprs.append(F.count_if(_any([fails(r, True) for r in consistency.values()])).alias("consistency_issues"))
    if date_col is not None:
        stale, future = stale_and_future(date_col, as_of, max_age_days)
        exprs += [
            F.count_if(stale).alias("stale_rows"),
            F.count_if(future).alias("future_rows"),
            F.count_if(stale | future).alias("timeliness_issues"),
        ]
    one_pass = df.groupBy(*parts).agg(*exprs)
    repeated = (
        df.groupBy(*parts, *keys)
        .agg(F.count(F.lit(1)).alias("__n"))
        .groupBy(*parts)
        .agg(
            F.coalesce(F.sum(F.when(F.col("__n") > 1, F.col("__n"))), F.lit(0)).cast("long").alias("dup_rows"),
            F.count(F.lit(1)).alias("distinct_keys"),
        )
    )
    # Two results side by side: stack them and take each column's non-NULL value.
    stacked = one_pass.unionByName(repeated, allowMissingColumns=True)
    return stacked.groupBy(*parts).agg(*[F.max(c).alias(c) for c in stacked.columns if c != by])


def scorecard_from_metrics(
    m: DataFrame, table_name: str, columns: list[str], rule_names: list[str], timeliness: bool
) -> DataFrame:
    n = F.col("n_rows")
    null_cells = sum((F.col(f"null__{c}") for c in columns), F.lit(0)).cast("long")
    cells = (n * F.lit(len(columns))).cast("long")
    rows = [
        (
            "Completeness",
            score_of(null_cells, cells),
            null_cells,
            F.concat_ws(
                "; ",
                F.format_string("%d NULL cells in %d rows", null_cells, F.col("flagged_rows")),
                *[F.format_string(f"{c}: %d", F.col(f"null__{c}")) for c in columns],
            ),
        ),
        (
            "Uniqueness",
            score_of(F.col("dup_rows"), n),
            F.col("dup_rows"),
            F.format_string("%d rows in repeated key groups", F.col("dup_rows")),
        ),
        (
            "Validity",
            score_of(F.col("validity_issues"), n),
            F.col("validity_issues"),
            F.concat_ws("; ", *[F.format_string(f"{r}: %d", F.col(f"fail__{r}")) for r in rule_names]),
        ),
        (
            "Consistency",
            score_of(F.col("consistency_issues"), n),
            F.col("consistency_issues"),
            F.format_string("%d rows fail a row rule", F.col("consistency_issues")),
        ),
    ]
    if timeliness:
        rows.append(
            (
                "Timeliness",
                score_of(F.col("timeliness_issues"), n),
                F.col("timeliness_issues"),
                F.format_string("%d stale, %d future", F.col("stale_rows"), F.col("future_rows")),
            )
        )
    structs = [
        F.struct(
            F.lit(dim).alias("dimension"),
            score.alias("score"),
            issues.cast("long").alias("issues"),
            details.alias("details"),
        )
        for dim, score, issues, details in rows
    ]
    scores = [s for _, s, _, _ in rows]
    present = sum((F.when(s.isNotNull(), 1).otherwise(0) for s in scores), F.lit(0))
    total = sum((F.coalesce(s, F.lit(0.0)) for s in scores), F.lit(0.0))
    overall = F.when(present > 0, round_half_even(total / present, 4)).otherwise(F.lit(0.0))
    structs.append(
        F.struct(
            F.lit("Overall").alias("dimension"),
            overall.alias("score"),
            F.lit(None).cast("long").alias("issues"),
            F.format_string("mean of %d scores", present).alias("details"),
        )
    )
    card = m.select(F.inline(F.array(*structs)))
    return card.select(
        F.lit(table_name).alias("table_name"),
        "dimension",
        "score",
        "issues",
        band_of(F.col("score")).alias("band"),
        "details",
    )


def quick_scores(df: DataFrame, keys: list[str], flow_columns: list[str]) -> DataFrame:
    """Quick before/after scores as one row (completeness, uniqueness, validity).

    Completeness: share of non-NULL cells over all columns (0 with no cells). Uniqueness counts
    only surplus rows beyond one per key (1 with no key). Validity is 1 minus the mean share of
    negative values over the flow columns, floored at 0 (1 with no flow column).
    """
    cols = df.columns
    n = F.count(F.lit(1))
    null_cells = sum((F.count_if(F.col(c).isNull()) for c in cols), F.lit(0))
    exprs = [
        n.alias("n"),
        null_cells.alias("null_cells"),
        *[F.count_if(F.col(c) < 0).alias(f"neg__{c}") for c in flow_columns],
    ]
    one_pass = df.agg(*exprs)
    if keys:
        distinct = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).agg(F.count(F.lit(1)).alias("distinct_keys"))
        one_pass = one_pass.unionByName(distinct, allowMissingColumns=True)
        one_pass = one_pass.agg(*[F.max(c).alias(c) for c in one_pass.columns])
    n_col = F.col("n").cast("double")
    n_cells = n_col * F.lit(float(len(cols)))
    completeness = F.when(n_cells > 0, F.lit(1.0) - F.col("null_cells") / n_cells).otherwise(F.lit(0.0))
    if keys:
        uniqueness = F.coalesce(F.lit(1.0) - F.try_divide(n_col - F.col("distinct_keys"), n_col), F.lit(1.0))
    else:
        uniqueness = F.lit(1.0)
    if flow_columns:
        shares = [F.coalesce(F.try_divide(F.col(f"neg__{c}").cast("double"), n_col), F.lit(0.0)) for c in flow_columns]
        mean_neg = sum(shares, F.lit(0.0)) / F.lit(float(len(flow_columns)))
        validity = F.greatest(F.lit(0.0), F.lit(1.0) - mean_neg)
    else:
        validity = F.lit(1.0)
    return one_pass.select(
        round_half_even(completeness, 4).alias("completeness"),
        round_half_even(uniqueness, 4).alias("uniqueness"),
        round_half_even(validity, 4).alias("validity"),
    )


def duplicate_census(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows in repeated key groups, surplus rows, and rows left after deduplication (one row)."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    return per_key.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("__n") > 1, F.col("__n"))), F.lit(0)).cast("long").alias("rows_in_duplicate_groups"),
        F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("long").alias("surplus_rows"),
        F.count(F.lit(1)).alias("rows_after_dedup"),
    )


def compare_tables(cards: DataFrame, tables: list[str], names: list[str]) -> DataFrame:
    """Dimension-by-table matrix of scores; a dimension a table did not score is NULL."""
    pivoted = cards.groupBy("dimension").pivot("table_name", tables).agg(F.first("score"))
    return pivoted.select("dimension", *[F.col(t).alias(n) for t, n in zip(tables, names)])
