"""Profiling jobs over the raw panel: overview, frequencies, histograms, totals, rankings, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions import parse_iso_date
from panelforge.operators import profile
from panelforge.plans import panels
from panelforge.plans.sql import CLEAN_EPIDEMIC, NOT_AGGREGATE, PARSED_DATE, nn
from panelforge.sources.raw import read_daily_records

SAMPLE_SIZE = 1000
SAMPLE_SEED = 42


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, distinct entities and parsed dates, and the date range of the raw panel."""
    raw = read_daily_records(spark, data_dir)
    return profile.table_overview(raw.withColumn("date", parse_iso_date("date")), "iso_code", "date")


TABLE_OVERVIEW_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'daily_records') AS INTEGER) AS n_columns,
       CAST(count(DISTINCT iso_code) AS BIGINT) AS n_entities,
       CAST(count(DISTINCT d) AS BIGINT) AS n_dates, min(d) AS min_date, max(d) AS max_date
FROM (SELECT iso_code, {PARSED_DATE} AS d FROM daily_records) t
"""


def approx_table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The overview with sketched distinct counts (HyperLogLog++), exact rows and date range."""
    raw = read_daily_records(spark, data_dir)
    return profile.table_overview(raw.withColumn("date", parse_iso_date("date")), "iso_code", "date", approximate=True)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per continent label exactly as stored, most frequent first."""
    return profile.value_counts(read_daily_records(spark, data_dir), "continent")


VALUE_COUNTS_SQL = """
SELECT continent, CAST(count(*) AS BIGINT) AS n_rows FROM daily_records
WHERE continent IS NOT NULL GROUP BY continent ORDER BY n_rows DESC, continent
"""


def _national_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return panels.without_aggregates(panels.raw(spark, data_dir)).select("new_cases")


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width bins of daily new cases (aggregates excluded), with the mean."""
    hist, info = profile.equal_width_histogram(spark, _national_new_cases(spark, data_dir), "new_cases", 30)
    return hist.withColumn("mean", F.lit(info["mean"]).cast("double"))


def _histogram_sql(values: str, bins: int, extra: str) -> str:
    return f"""
WITH v AS ({values}),
s AS (SELECT min(x) AS lo, max(x) AS hi, {extra} FROM v),
b AS (SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * ((hi - lo) / {bins}) AS lower,
             lo + i * ((hi - lo) / {bins}) AS upper, s.* FROM s, range(1, {bins + 1}) t(i))
SELECT bin, lower, upper,
       CAST((SELECT count(*) FROM v WHERE (b.lo = b.hi AND b.bin = 1)
             OR (b.lo < b.hi AND ((v.x >= b.lower AND v.x < b.upper) OR (b.bin = {bins} AND v.x = b.hi)))) AS BIGINT) AS n_values,
       * EXCLUDE (bin, lower, upper, lo, hi)
FROM b ORDER BY bin
"""


HISTOGRAM_SQL = _histogram_sql(
    f"SELECT x FROM (SELECT {nn('new_cases')} AS x FROM daily_records WHERE {NOT_AGGREGATE}) q WHERE x IS NOT NULL",
    30,
    "avg(x) AS mean",
)


def log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins of ln(1 + v) over positive daily new cases, with count and maximum."""
    positive = _national_new_cases(spark, data_dir).filter(F.col("new_cases") > 0)
    logged = positive.select(F.log(F.lit(1.0) + F.col("new_cases")).alias("x"), "new_cases")
    stats = positive.agg(F.count(F.lit(1)).alias("n"), F.max("new_cases").alias("mx")).first()
    hist, _ = profile.equal_width_histogram(spark, logged, "x", 50)
    return hist.withColumns(
        {"n_positive": F.lit(stats["n"]).cast("long"), "max_value": F.lit(stats["mx"]).cast("double")}
    )


LOG_HISTOGRAM_SQL = _histogram_sql(
    f"SELECT ln(1 + v) AS x, v FROM (SELECT {nn('new_cases')} AS v FROM daily_records WHERE {NOT_AGGREGATE}) q WHERE v > 0",
    50,
    "CAST(count(*) AS BIGINT) AS n_positive, max(v) AS max_value",
)


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """New cases and deaths summed over all entities per day of the cleaned panel, in date order."""
    clean = panels.clean_epidemic_frame(panels.raw(spark, data_dir), audited=False).clean()
    return profile.group_totals(clean, "date", ["new_cases", "new_deaths"])


DAILY_TOTALS_SQL = f"""
SELECT date, coalesce(sum(new_cases), 0.0) AS new_cases, coalesce(sum(new_deaths), 0.0) AS new_deaths
FROM ({CLEAN_EPIDEMIC}) ce WHERE date IS NOT NULL GROUP BY date ORDER BY date
"""


def top_k_by_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten codes with the highest peak cumulative case count in the cleaned panel."""
    clean = panels.clean_epidemic_frame(panels.raw(spark, data_dir), audited=False).clean()
    return profile.top_k_by_max(clean, "iso_code", "total_cases", 10, "peak_total_cases")


TOP_K_BY_PEAK_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY peak_total_cases DESC, iso_code) AS INTEGER) AS rank, iso_code, peak_total_cases
FROM (SELECT iso_code, max(total_cases) AS peak_total_cases FROM ({CLEAN_EPIDEMIC}) ce
      WHERE iso_code IS NOT NULL GROUP BY iso_code HAVING max(total_cases) IS NOT NULL) p
ORDER BY peak_total_cases DESC, iso_code LIMIT 10
"""


def sort_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 20 cleaned rows by deaths descending, then date, code and row id, NULLs last."""
    clean = panels.clean_epidemic_frame(panels.raw(spark, data_dir), audited=False).clean()
    order = [
        F.col("total_deaths").desc_nulls_last(),
        F.col("date").asc_nulls_last(),
        F.col("iso_code").asc_nulls_last(),
        F.col("record_id").asc(),
    ]
    return profile.sort_limit(clean, order, 20, ["record_id", "iso_code", "date", "total_deaths"])


SORT_LIMIT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_deaths DESC NULLS LAST, date ASC NULLS LAST,
                                        iso_code ASC NULLS LAST, record_id) AS INTEGER) AS rank,
       record_id, iso_code, date, total_deaths
FROM ({CLEAN_EPIDEMIC}) ce
ORDER BY total_deaths DESC NULLS LAST, date ASC NULLS LAST, iso_code ASC NULLS LAST, record_id LIMIT 20
"""


def distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (code, continent) pairs as stored; NULL is a value."""
    return profile.distinct_rows(read_daily_records(spark, data_dir), ["iso_code", "continent"])


DISTINCT_PAIRS_SQL = "SELECT DISTINCT iso_code, continent FROM daily_records"


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded sample of exactly 1,000 raw rows (all rows when fewer)."""
    raw = read_daily_records(spark, data_dir).select("record_id", "iso_code", "date")
    return profile.seeded_sample(raw, SAMPLE_SIZE, SAMPLE_SEED)


def nullity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present-or-missing indicators of the measures for the seeded sample of rows."""
    measures = ["new_cases", "total_cases", "new_deaths", "total_deaths", "new_tests", "people_vaccinated", "stringency_index"]
    raw = panels.raw(spark, data_dir).select("record_id", *measures)
    chosen = profile.seeded_sample(raw, SAMPLE_SIZE, SAMPLE_SEED)
    return chosen.select("record_id", *[F.col(m).isNotNull().alias(m) for m in measures])
