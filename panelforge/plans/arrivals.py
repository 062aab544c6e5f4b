"""Arrival jobs: how rows reach the panel late, re-sent or revised.

The raw export mixes first releases with identical re-sent lines and later revisions of the
same (code, day), and rows arrive up to months after their day. These jobs measure both, to
choose the deduplication policy, the streaming watermarks and how far back reruns must reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions import month_label, parse_iso_date, round_half_even
from panelforge.plans import panels
from panelforge.plans.sql import NOT_AGGREGATE, PARSED_DATE
from panelforge.sources.raw import RAW_SCHEMA, read_daily_records

CONTENT_COLUMNS = [f.name for f in RAW_SCHEMA.fields if f.name != "record_id"]


def revision_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code: rows, distinct days, repeated days, identical re-sent lines and revisions.

    Rows are grouped by (code, parsed day). A line is re-sent when an earlier line of the same
    key has the same content in every column but the row id; it is a revision when its content
    differs. Content is compared through a 64-bit hash of the row rendered as JSON (field names
    kept, so a NULL cannot shift between columns). Both groupings combine map-side, so a code
    with very many rows never meets in one task.
    """
    raw = read_daily_records(spark, data_dir)
    content = F.xxhash64(F.to_json(F.struct(*[F.col(c) for c in CONTENT_COLUMNS])))
    keyed = raw.select("iso_code", parse_iso_date("date").alias("day"), content.alias("__content"))
    versions = keyed.groupBy("iso_code", "day", "__content").agg(F.count(F.lit(1)).alias("__copies"))
    per_key = versions.groupBy("iso_code", "day").agg(F.sum("__copies").alias("__rows"), F.count(F.lit(1)).alias("__versions"))
    per_code = per_key.groupBy("iso_code").agg(
        F.sum("__rows").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(F.col("__rows") > 1).alias("repeated_days"),
        F.sum(F.col("__rows") - F.col("__versions")).cast("long").alias("resent_rows"),
        F.sum(F.col("__versions") - 1).cast("long").alias("revision_rows"),
    )
    total = raw.count()
    share = round_half_even(F.lit(100.0) * F.col("n_rows") / F.lit(float(max(total, 1))), 2)
    return per_code.select("iso_code", "n_rows", "n_days", "repeated_days", "resent_rows", "revision_rows", share.alias("pct_of_rows"))


_CONTENT_SQL = ", ".join(CONTENT_COLUMNS)

REVISION_CENSUS_SQL = f"""
WITH v AS (SELECT iso_code, {PARSED_DATE} AS day, count(*) AS copies FROM daily_records GROUP BY {_CONTENT_SQL}, 2),
k AS (SELECT iso_code, day, sum(copies) AS n, count(*) AS versions FROM v GROUP BY iso_code, day)
SELECT iso_code, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_days,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_days, CAST(sum(n - versions) AS BIGINT) AS resent_rows,
       CAST(sum(versions - 1) AS BIGINT) AS revision_rows,
       round_even(100.0 * sum(n) / (SELECT count(*) FROM daily_records) * 100, 0) / 100 AS pct_of_rows
FROM k GROUP BY iso_code
"""


def arrival_lag_profile(spark: SparkSession, data_dir: str, late_after_days: int = 1) -> DataFrame:
    """Per month of the reported day: rows, rows later than ``late_after_days``, lag quartiles and maximum.

    The lag is whole days from the reported day to the arrival date. Aggregates and rows whose
    day does not parse are left out. Lags are small integers, so the exact median and 90th
    percentile (interpolated) keep one counter per distinct lag.
    """
    rows = panels.parsed(panels.without_aggregates(read_daily_records(spark, data_dir))).filter(F.col("date").isNotNull())
    lag = F.datediff(F.to_date(F.col("reported_at")), F.col("date"))
    with_lag = rows.select(month_label("date").alias("month"), lag.alias("lag"))
    return (
        with_lag.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("lag") > late_after_days).alias("late_rows"),
            F.percentile(F.col("lag").cast("double"), 0.5).alias("median_lag_days"),
            F.percentile(F.col("lag").cast("double"), 0.9).alias("p90_lag_days"),
            F.max("lag").alias("max_lag_days"),
        )
        .orderBy("month")
    )


ARRIVAL_LAG_PROFILE_SQL = f"""
SELECT strftime(d, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE lag > 1) AS BIGINT) AS late_rows,
       quantile_cont(lag, 0.5) AS median_lag_days, quantile_cont(lag, 0.9) AS p90_lag_days, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM (SELECT {PARSED_DATE} AS d, CAST(reported_at AS DATE) - {PARSED_DATE} AS lag FROM daily_records WHERE {NOT_AGGREGATE}) t
WHERE d IS NOT NULL GROUP BY 1 ORDER BY 1
"""
