"""Diagnostics jobs: missing-value summaries and tests, outlier screens, standardisation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions import month_label, parse_iso_date
from panelforge.operators import isolation_forest as iforest
from panelforge.operators import imputation, missing, outliers, scans
from panelforge.plans import panels
from panelforge.plans.sql import CLEAN_EPIDEMIC, NOT_AGGREGATE, PARSED_DATE, nn
from panelforge.session import job_dir
from panelforge.sources import files
from panelforge.sources.raw import RAW_SCHEMA, read_daily_records

EPIDEMIC_PANEL = ["iso_code", "date", "new_cases", "total_cases", "new_deaths", "total_deaths"]
OUTLIER_COLUMNS = ["new_cases", "new_deaths"]


def national_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows without aggregates, NaN as NULL, date parsed."""
    return panels.parsed(panels.without_aggregates(panels.raw(spark, data_dir)))


_NATIONAL_PANEL_SQL = f"""
SELECT record_id, iso_code, {PARSED_DATE} AS date, {nn('new_cases')} AS new_cases, {nn('total_cases')} AS total_cases,
       {nn('new_deaths')} AS new_deaths, {nn('total_deaths')} AS total_deaths, {nn('new_tests')} AS new_tests,
       {nn('people_vaccinated')} AS people_vaccinated, continent
FROM daily_records WHERE {NOT_AGGREGATE}
"""


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing counts and shares of the national epidemic panel's columns that have gaps, worst first."""
    return missing.missing_summary(national_rows(spark, data_dir).select(*EPIDEMIC_PANEL))


MISSING_SUMMARY_SQL = f"""
WITH p AS ({_NATIONAL_PANEL_SQL}),
m AS (SELECT 'iso_code' AS column_name, count(*) - count(iso_code) AS mc, count(*) AS n FROM p
      UNION ALL SELECT 'date', count(*) - count(date), count(*) FROM p
      UNION ALL SELECT 'new_cases', count(*) - count(new_cases), count(*) FROM p
      UNION ALL SELECT 'total_cases', count(*) - count(total_cases), count(*) FROM p
      UNION ALL SELECT 'new_deaths', count(*) - count(new_deaths), count(*) FROM p
      UNION ALL SELECT 'total_deaths', count(*) - count(total_deaths), count(*) FROM p)
SELECT column_name, CAST(mc AS BIGINT) AS missing_count, round_even(100.0 * mc / n * 100, 0) / 100 AS missing_pct,
       CAST(n - mc AS BIGINT) AS present_count, 100 - round_even(100.0 * mc / n * 100, 0) / 100 AS present_pct
FROM m WHERE mc > 0 ORDER BY mc DESC, column_name
"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count and completeness of every raw column; NaN and unparseable dates count as missing."""
    raw = read_daily_records(spark, data_dir)
    doubles = [f.name for f in RAW_SCHEMA.fields if f.dataType.simpleString() == "double"]
    overrides = {c: F.col(c).isNull() | F.isnan(c) for c in doubles}
    overrides["date"] = parse_iso_date("date").isNull()
    return missing.null_profile(raw, overrides)


NULL_PROFILE_SQL = "WITH n AS (SELECT count(*) AS n FROM daily_records) " + " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS null_count, "
    f"round_even((n.n - count(*) FILTER (WHERE {cond})) * 100.0 / n.n * 100, 0) / 100 AS completeness_pct "
    f"FROM daily_records, n GROUP BY n.n"
    for f, cond in [
        (
            f,
            (
                f"{PARSED_DATE} IS NULL"
                if f.name == "date"
                else (f"({f.name} IS NULL OR isnan({f.name}))" if f.dataType.simpleString() == "double" else f"{f.name} IS NULL")
            ),
        )
        for f in RAW_SCHEMA.fields
    ]
)


def missing_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing rate of vaccination counts per calendar month of the national panel."""
    df = national_rows(spark, data_dir)
    return missing.missing_by_period(df, month_label("date"), "people_vaccinated", "month")


MISSING_BY_PERIOD_SQL = f"""
SELECT strftime(date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) - count(people_vaccinated) AS BIGINT) AS n_missing,
       round_even((count(*) - count(people_vaccinated)) / count(*) * 10000, 0) / 10000 AS missing_rate,
       round_even((1 - (count(*) - count(people_vaccinated)) / count(*)) * 10000, 0) / 10000 AS present_rate
FROM ({_NATIONAL_PANEL_SQL}) p WHERE date IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def missing_compare_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing percentage of each measure in the raw and the cleaned national epidemic panel."""
    raw_panel = panels.without_aggregates(panels.raw(spark, data_dir)).select(*EPIDEMIC_PANEL)
    clean = panels.clean_epidemic_frame(panels.raw(spark, data_dir), audited=False).clean()
    measures = ["new_cases", "total_cases", "new_deaths", "total_deaths"]
    a = missing.missing_pct_by_column(raw_panel, measures).withColumnRenamed("pct", "raw_missing_pct")
    b = missing.missing_pct_by_column(clean, measures).withColumnRenamed("pct", "clean_missing_pct")
    joined = a.join(b, "column_name", "full")
    return joined.select(
        "column_name",
        F.coalesce("raw_missing_pct", F.lit(0.0)).alias("raw_missing_pct"),
        F.coalesce("clean_missing_pct", F.lit(0.0)).alias("clean_missing_pct"),
    )


MISSING_COMPARE_TABLES_SQL = f"""
WITH r AS ({_NATIONAL_PANEL_SQL}), c AS ({CLEAN_EPIDEMIC})
SELECT * FROM (
  SELECT 'new_cases' AS column_name, (SELECT round_even((count(*) - count(new_cases)) * 100.0 / count(*) * 100, 0) / 100 FROM r) AS raw_missing_pct,
         (SELECT round_even((count(*) - count(new_cases)) * 100.0 / count(*) * 100, 0) / 100 FROM c) AS clean_missing_pct
  UNION ALL SELECT 'total_cases', (SELECT round_even((count(*) - count(total_cases)) * 100.0 / count(*) * 100, 0) / 100 FROM r),
         (SELECT round_even((count(*) - count(total_cases)) * 100.0 / count(*) * 100, 0) / 100 FROM c)
  UNION ALL SELECT 'new_deaths', (SELECT round_even((count(*) - count(new_deaths)) * 100.0 / count(*) * 100, 0) / 100 FROM r),
         (SELECT round_even((count(*) - count(new_deaths)) * 100.0 / count(*) * 100, 0) / 100 FROM c)
  UNION ALL SELECT 'total_deaths', (SELECT round_even((count(*) - count(total_deaths)) * 100.0 / count(*) * 100, 0) / 100 FROM r),
         (SELECT round_even((count(*) - count(total_deaths)) * 100.0 / count(*) * 100, 0) / 100 FROM c)
) t
"""


def missing_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and present counts of daily new cases per continent label (NULL continents dropped)."""
    return missing.missing_crosstab(national_rows(spark, data_dir), "new_cases", "continent")


MISSING_CROSSTAB_SQL = f"""
SELECT continent, CAST(count(*) - count(new_cases) AS BIGINT) AS n_missing, CAST(count(new_cases) AS BIGINT) AS n_present
FROM ({_NATIONAL_PANEL_SQL}) p WHERE continent IS NOT NULL GROUP BY continent
"""


def mcar_chi2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of whether new-case missingness depends on continent (MAR or MCAR)."""
    return missing.chi2_test(spark, missing_crosstab(spark, data_dir))


def lagged_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """National rows with the previous row's cumulative cases and deaths of the same code."""
    df = panels.without_aggregates(panels.raw(spark, data_dir)).select("record_id", "iso_code", "new_cases", "total_cases", "total_deaths")
    return scans.lag_previous(df, ["total_cases", "total_deaths"], "iso_code", "record_id")


def mar_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic test of new-case missingness on the previous row's cumulative cases and deaths."""
    return missing.logistic_missingness(spark, lagged_totals(spark, data_dir), "new_cases", ["total_cases_lag", "total_deaths_lag"])


def mnar_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled t-tests of new cases and total cases between rows with and without test counts."""
    return missing.pooled_t_tests(spark, national_rows(spark, data_dir), "new_tests", ["new_cases", "total_cases"])


def missingness_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Missing counts and shares of the three split tables, with the chi-square and logistic tests.

    The report and the test results are written as headed CSV (overwriting) under the job's
    folder; the report is returned.
    """
    out_dir = out_dir or job_dir(spark, "missingness_report")
    df = national_rows(spark, data_dir)
    tables = {
        "Locations": panels.locations_table(df).drop("record_id"),
        "Epidemic_Trend": df.select(*EPIDEMIC_PANEL),
        "Prevention_Measures": df.select("iso_code", "date", "people_vaccinated", "new_tests", "stringency_index"),
    }
    parts = [
        missing.missing_summary(t).select(F.lit(name).alias("table_name"), "*") for name, t in tables.items()
    ]
    report = parts[0].unionByName(parts[1]).unionByName(parts[2])
    files.write_csv(report.coalesce(1), os.path.join(out_dir, "missing_summary"))
    files.write_csv(mcar_chi2(spark, data_dir), os.path.join(out_dir, "mcar_chi2"))
    files.write_csv(mar_logistic(spark, data_dir), os.path.join(out_dir, "mar_logistic"))
    return files.read_csv(
        spark,
        os.path.join(out_dir, "missing_summary"),
        "table_name string, column_name string, missing_count bigint, missing_pct double, present_count bigint, present_pct double",
    )


# -- outliers -------------------------------------------------------------------------------


def outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interquartile fence (k = 3) outlier counts of daily new cases and deaths, exact quartiles."""
    df = panels.without_aggregates(panels.raw(spark, data_dir))
    return outliers.iqr_outliers(spark, df, OUTLIER_COLUMNS, 3.0)


def _iqr_sql(col: str) -> str:
    return f"""
SELECT '{col}' AS column_name, q1, q3, round_even((q1 - 3 * (q3 - q1)) * 100, 0) / 100 AS lower_bound,
       round_even((q3 + 3 * (q3 - q1)) * 100, 0) / 100 AS upper_bound,
       CAST((SELECT count(*) FROM p WHERE {col} < q1 - 3 * (q3 - q1) OR {col} > q3 + 3 * (q3 - q1)) AS BIGINT) AS n_outliers,
       round_even((SELECT count(*) FROM p WHERE {col} < q1 - 3 * (q3 - q1) OR {col} > q3 + 3 * (q3 - q1)) * 100.0 / (SELECT count(*) FROM p) * 100, 0) / 100 AS pct
FROM (SELECT quantile_cont({col}, 0.25) AS q1, quantile_cont({col}, 0.75) AS q3 FROM p) q
"""


OUTLIERS_IQR_SQL = f"WITH p AS ({_NATIONAL_PANEL_SQL}) {_iqr_sql('new_cases')} UNION ALL {_iqr_sql('new_deaths')}"


def outliers_iqr_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interquartile fence outlier counts from sketched quartiles, for very large inputs."""
    df = panels.without_aggregates(panels.raw(spark, data_dir))
    return outliers.iqr_outliers(spark, df, OUTLIER_COLUMNS, 3.0, approximate=True)


def outliers_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of daily new cases and deaths whose population z-score exceeds 4."""
    df = panels.without_aggregates(panels.raw(spark, data_dir))
    return outliers.zscore_outliers(spark, df, OUTLIER_COLUMNS, 4.0)


def _z_sql(col: str) -> str:
    return f"""
SELECT '{col}' AS column_name, m AS mean, s AS std_pop,
       CAST((SELECT count(*) FROM p WHERE s > 0 AND abs(({col} - m) / s) > 4) AS BIGINT) AS n_outliers,
       round_even((SELECT count(*) FROM p WHERE s > 0 AND abs(({col} - m) / s) > 4) * 100.0 / (SELECT count(*) FROM p) * 100, 0) / 100 AS pct
FROM (SELECT avg({col}) AS m, stddev_pop({col}) AS s FROM p) q
"""


OUTLIERS_ZSCORE_SQL = f"WITH p AS ({_NATIONAL_PANEL_SQL}) {_z_sql('new_cases')} UNION ALL {_z_sql('new_deaths')}"


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows of daily new cases and deaths scaled to mean 0 and population deviation 1."""
    df = panels.without_aggregates(panels.raw(spark, data_dir))
    return outliers.standardize(df, OUTLIER_COLUMNS)


STANDARDIZE_SQL = f"""
WITH p AS (SELECT * FROM ({_NATIONAL_PANEL_SQL}) x WHERE new_cases IS NOT NULL AND new_deaths IS NOT NULL),
s AS (SELECT avg(new_cases) AS mc, stddev_pop(new_cases) AS sc, avg(new_deaths) AS md, stddev_pop(new_deaths) AS sd FROM p)
SELECT record_id, CASE WHEN sc > 0 THEN (new_cases - mc) / sc ELSE 0.0 END AS new_cases_z,
       CASE WHEN sd > 0 THEN (new_deaths - md) / sd ELSE 0.0 END AS new_deaths_z
FROM p, s
"""


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR and the count beyond, for daily new cases and deaths."""
    df = panels.without_aggregates(panels.raw(spark, data_dir))
    return outliers.boxplot_stats(spark, df, OUTLIER_COLUMNS)


def _box_sql(col: str) -> str:
    return f"""
SELECT '{col}' AS column_name, q1, med AS median, q3,
       (SELECT min({col}) FROM p WHERE {col} >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       (SELECT max({col}) FROM p WHERE {col} <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       CAST((SELECT count(*) FROM p WHERE {col} < q1 - 1.5 * (q3 - q1) OR {col} > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS n_beyond
FROM (SELECT quantile_cont({col}, 0.25) AS q1, quantile_cont({col}, 0.5) AS med, quantile_cont({col}, 0.75) AS q3 FROM p) q
"""


BOXPLOT_STATS_SQL = f"WITH p AS ({_NATIONAL_PANEL_SQL}) {_box_sql('new_cases')} UNION ALL {_box_sql('new_deaths')}"


def nullity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns go missing together: the numbers behind a nullity heatmap. Texts that are no date are missing dates."""
    return missing.missing_together(panels.parsed(panels.without_aggregates(panels.raw(spark, data_dir))))


def _missing_sql(field) -> str:
    column = PARSED_DATE if field.name == "date" else nn(field.name) if field.dataType.simpleString() == "double" else field.name
    return f"({column}) IS NULL"


NULLITY_CORRELATION_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS i, * FROM daily_records WHERE {NOT_AGGREGATE}),
u AS (SELECT i, unnest([{", ".join(f"'{f.name}'" for f in RAW_SCHEMA)}]) AS c, unnest([{", ".join(map(_missing_sql, RAW_SCHEMA))}]) AS m FROM r),
k AS (SELECT * FROM u WHERE c IN (SELECT c FROM u GROUP BY c HAVING bool_or(m) AND NOT bool_and(m)))
SELECT a.c AS column_a, b.c AS column_b, count(*) FILTER (WHERE a.m AND b.m) AS both_missing, count(*) FILTER (WHERE a.m OR b.m) AS either_missing,
       round_even(corr(CAST(a.m AS INTEGER), CAST(b.m AS INTEGER)) * 10000, 0) / 10000 AS correlation
FROM k a JOIN k b ON a.i = b.i AND a.c < b.c GROUP BY a.c, b.c
"""


CONTEXT_ATTRIBUTES = ["population_density", "median_age", "gdp_per_capita", "hospital_beds_per_thousand", "human_development_index"]


def impute_context_attributes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per entity with its context attributes, those it never reported estimated from the others.

    An entity reports the first value that any of its rows holds. ``imputed`` names the estimates.
    """
    rows = panels.without_aggregates(panels.raw(spark, data_dir)).where("iso_code IS NOT NULL")
    first = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("record_id"))).alias(c) for c in CONTEXT_ATTRIBUTES]
    path = os.path.join(out_dir or job_dir(spark, "impute_context_attributes"), "reported")
    rows.groupBy("iso_code").agg(*first).write.mode("overwrite").parquet(path)
    return imputation.impute_chained(spark.read.parquet(path), CONTEXT_ATTRIBUTES)


def outliers_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation-forest anomaly scores and labels (2% contamination) of complete national rows."""
    df = panels.without_aggregates(panels.raw(spark, data_dir))
    return iforest.isolation_forest(spark, df, OUTLIER_COLUMNS, "record_id", 100, 256, 0.02, 42)


def outlier_screen_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fence, z-score and isolation-forest screens over complete rows; rows are only labelled.

    The report and the isolation-forest row labels are written (overwriting) under the job's
    folder; the report is returned.
    """
    out_dir = out_dir or job_dir(spark, "outlier_screen_report")
    df = panels.without_aggregates(panels.raw(spark, data_dir)).filter(
        F.col("new_cases").isNotNull() & F.col("new_deaths").isNotNull()
    )
    iqr = outliers.iqr_outliers(spark, df, OUTLIER_COLUMNS, 3.0).collect()
    z = outliers.zscore_outliers(spark, df, OUTLIER_COLUMNS, 4.0).collect()
    labels = iforest.isolation_forest(spark, df, OUTLIER_COLUMNS, "record_id", 100, 256, 0.02, 42)
    labels.write.mode("overwrite").parquet(os.path.join(out_dir, "isolation_forest_labels"))
    written = spark.read.parquet(os.path.join(out_dir, "isolation_forest_labels"))
    counts = written.agg(F.count(F.lit(1)).alias("n"), F.count_if("is_outlier").alias("k")).first()
    n, k = int(counts["n"]), int(counts["k"])
    rows = []
    for col in OUTLIER_COLUMNS:
        ri = next(r for r in iqr if r["column_name"] == col)
        rz = next(r for r in z if r["column_name"] == col)
        rows.append(("iqr", col, ri["n_outliers"], ri["pct"], ri["lower_bound"], ri["upper_bound"], None))
        rows.append(("zscore", col, rz["n_outliers"], rz["pct"], None, None, 4.0))
    rows.append(("isolation_forest", ",".join(OUTLIER_COLUMNS), k, outliers.share_pct(k, n), None, None, None))
    schema = "method string, column_name string, n_outliers bigint, pct double, lower_bound double, upper_bound double, threshold double"
    report = spark.createDataFrame(rows, schema)
    files.write_csv(report.coalesce(1), os.path.join(out_dir, "report"))
    return files.read_csv(spark, os.path.join(out_dir, "report"), schema)
