"""Quality jobs: rule flags, per-dimension scores, scorecards and before/after comparisons.

The epidemic panel is scored as stored (aggregates included): code, parsed date and the four
measures, NaN read as NULL. The entity table is the first row per code.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelforge.functions import parse_iso_date
from panelforge.operators import quality, rules
from panelforge.operators.runlog import RunLog
from panelforge.plans import panels, warehouse_jobs
from panelforge.plans.sql import NATIONAL_CODE, NOT_AGGREGATE, PARSED_DATE, nn
from panelforge.session import DEFAULT_RUN_TS, job_dir
from panelforge.sources import files

TIMELINESS_AS_OF = dt.date(2024, 6, 30)
REPORT_AS_OF = dt.date(2025, 6, 30)
MAX_AGE_DAYS = 1825
PANEL_COLUMNS = ["iso_code", "date", "new_cases", "total_cases", "new_deaths", "total_deaths"]
PANEL_KEYS = ["iso_code", "date"]


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = panels.raw(spark, data_dir)
    return raw.select("record_id", *PANEL_COLUMNS).withColumn("date", parse_iso_date("date"))


def _panel_rules():
    validity = rules.select_rules(rules.domain_rules(date_parsed=True), rules.EPIDEMIC_VALIDITY)
    consistency = rules.select_rules(rules.cross_column_rules(), rules.EPIDEMIC_CONSISTENCY)
    return validity, consistency


def _panel_metrics(spark: SparkSession, data_dir: str, as_of: dt.date = TIMELINESS_AS_OF) -> DataFrame:
    validity, consistency = _panel_rules()
    return quality.metrics(_panel(spark, data_dir), PANEL_COLUMNS, PANEL_KEYS, validity, consistency, "date", as_of, MAX_AGE_DAYS)


# Panel CTE shared by the reference SQL of this module.
_PANEL_SQL = f"""
SELECT record_id, iso_code, {PARSED_DATE} AS date, {nn('new_cases')} AS new_cases, {nn('total_cases')} AS total_cases,
       {nn('new_deaths')} AS new_deaths, {nn('total_deaths')} AS total_deaths,
       {nn('population')} AS population, {nn('gdp_per_capita')} AS gdp_per_capita,
       {nn('hospital_beds_per_thousand')} AS hospital_beds_per_thousand, continent, location, date AS date_text
FROM daily_records
"""

# Per-row verdicts of the rules, with NULL policies spelled out.
_RULES_SQL = f"""
SELECT record_id,
       coalesce({NATIONAL_CODE} OR starts_with(iso_code, 'AGG_'), false) AS code_ok,
       date IS NOT NULL AS date_ok,
       coalesce(new_cases >= 0, true) AS new_cases_ok, coalesce(total_cases >= 0, true) AS total_cases_ok,
       coalesce(new_deaths >= 0, true) AS new_deaths_ok, coalesce(total_deaths >= 0, true) AS total_deaths_ok,
       coalesce(continent IN ('Africa', 'Asia', 'Europe', 'North America', 'South America', 'Oceania'), false) AS continent_ok,
       coalesce(population > 0, false) AS population_ok, coalesce(gdp_per_capita > 0, true) AS gdp_ok,
       coalesce(hospital_beds_per_thousand BETWEEN 0 AND 30, true) AS beds_ok,
       coalesce(total_cases, 0) >= coalesce(new_cases, 0) AS cases_cover_new,
       coalesce(total_deaths, 0) >= coalesce(new_deaths, 0) AS deaths_cover_new,
       (iso_code IS NULL) = (location IS NULL) AS code_iff_name,
       NOT (coalesce({NATIONAL_CODE}, false) AND continent IS NULL) AS national_has_continent
FROM ({_PANEL_SQL}) p
"""


def _r4(expr: str) -> str:
    return f"round_even(({expr}) * 10000, 0) / 10000"


def domain_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row verdicts of the per-column validity rules."""
    raw = panels.raw(spark, data_dir)
    return raw.select("record_id", *[v.alias(k) for k, v in rules.domain_rules().items()])


DOMAIN_RULE_FLAGS_SQL = f"""
SELECT record_id, code_ok, date_ok, new_cases_ok, total_cases_ok, new_deaths_ok, total_deaths_ok,
       continent_ok, population_ok, gdp_ok, beds_ok FROM ({_RULES_SQL}) r
"""


def cross_column_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-row verdicts of the row-level consistency rules."""
    raw = panels.raw(spark, data_dir)
    return raw.select("record_id", *[v.alias(k) for k, v in rules.cross_column_rules().items()])


CROSS_COLUMN_RULE_FLAGS_SQL = f"""
SELECT record_id, cases_cover_new, deaths_cover_new, code_iff_name, national_has_continent FROM ({_RULES_SQL}) r
"""


def dq_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of non-missing cells of the epidemic panel, missing cells, affected rows, NULLs per column."""
    m = _panel_metrics(spark, data_dir)
    null_cells = sum((F.col(f"null__{c}") for c in PANEL_COLUMNS), F.lit(0)).cast("long")
    return m.select(
        quality.score_of(null_cells, F.col("n_rows") * F.lit(len(PANEL_COLUMNS))).alias("score"),
        null_cells.alias("issues"),
        F.col("flagged_rows").cast("long"),
        *[F.col(f"null__{c}").cast("long").alias(f"{c}_nulls") for c in PANEL_COLUMNS],
    )


DQ_COMPLETENESS_SQL = f"""
SELECT CASE WHEN count(*) > 0 THEN {_r4("1 - (count(*) * 6 - count(iso_code) - count(date) - count(new_cases) - count(total_cases) - count(new_deaths) - count(total_deaths)) / (count(*) * 6.0)")} END AS score,
       CAST(count(*) * 6 - count(iso_code) - count(date) - count(new_cases) - count(total_cases) - count(new_deaths) - count(total_deaths) AS BIGINT) AS issues,
       CAST(count(*) FILTER (WHERE iso_code IS NULL OR date IS NULL OR new_cases IS NULL OR total_cases IS NULL OR new_deaths IS NULL OR total_deaths IS NULL) AS BIGINT) AS flagged_rows,
       CAST(count(*) - count(iso_code) AS BIGINT) AS iso_code_nulls, CAST(count(*) - count(date) AS BIGINT) AS date_nulls,
       CAST(count(*) - count(new_cases) AS BIGINT) AS new_cases_nulls, CAST(count(*) - count(total_cases) AS BIGINT) AS total_cases_nulls,
       CAST(count(*) - count(new_deaths) AS BIGINT) AS new_deaths_nulls, CAST(count(*) - count(total_deaths) AS BIGINT) AS total_deaths_nulls
FROM ({_PANEL_SQL}) p
"""


def dq_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of panel rows outside repeated (code, date) groups; every member of a group counts."""
    m = _panel_metrics(spark, data_dir)
    return m.select(
        F.col("n_rows").cast("long"),
        F.col("dup_rows").cast("long").alias("issues"),
        quality.score_of(F.col("dup_rows"), F.col("n_rows")).alias("score"),
    )


DQ_UNIQUENESS_SQL = f"""
SELECT CAST(sum(n) AS BIGINT) AS n_rows, CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS issues,
       {_r4("1 - coalesce(sum(n) FILTER (WHERE n > 1), 0) / sum(n)")} AS score
FROM (SELECT count(*) AS n FROM ({_PANEL_SQL}) p GROUP BY iso_code, date) g
"""


def dq_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows passing every column rule, with failures per rule."""
    m = _panel_metrics(spark, data_dir)
    short = {"code_ok": "code", "date_ok": "date"}
    return m.select(
        quality.score_of(F.col("validity_issues"), F.col("n_rows")).alias("score"),
        F.col("validity_issues").cast("long").alias("issues"),
        *[
            F.col(f"fail__{r}").cast("long").alias(f"{short.get(r, r[:-3])}_fail")
            for r in rules.EPIDEMIC_VALIDITY
        ],
    )


DQ_VALIDITY_SQL = f"""
SELECT {_r4("1 - count(*) FILTER (WHERE NOT (code_ok AND date_ok AND new_cases_ok AND total_cases_ok AND new_deaths_ok AND total_deaths_ok)) / count(*)")} AS score,
       CAST(count(*) FILTER (WHERE NOT (code_ok AND date_ok AND new_cases_ok AND total_cases_ok AND new_deaths_ok AND total_deaths_ok)) AS BIGINT) AS issues,
       CAST(count(*) FILTER (WHERE NOT code_ok) AS BIGINT) AS code_fail, CAST(count(*) FILTER (WHERE NOT date_ok) AS BIGINT) AS date_fail,
       CAST(count(*) FILTER (WHERE NOT new_cases_ok) AS BIGINT) AS new_cases_fail,
       CAST(count(*) FILTER (WHERE NOT total_cases_ok) AS BIGINT) AS total_cases_fail,
       CAST(count(*) FILTER (WHERE NOT new_deaths_ok) AS BIGINT) AS new_deaths_fail,
       CAST(count(*) FILTER (WHERE NOT total_deaths_ok) AS BIGINT) AS total_deaths_fail
FROM ({_RULES_SQL}) r
"""


def dq_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows whose cumulative totals cover the day's flows."""
    m = _panel_metrics(spark, data_dir)
    return m.select(
        quality.score_of(F.col("consistency_issues"), F.col("n_rows")).alias("score"),
        F.col("consistency_issues").cast("long").alias("issues"),
    )


DQ_CONSISTENCY_SQL = f"""
SELECT {_r4("1 - count(*) FILTER (WHERE NOT (cases_cover_new AND deaths_cover_new)) / count(*)")} AS score,
       CAST(count(*) FILTER (WHERE NOT (cases_cover_new AND deaths_cover_new)) AS BIGINT) AS issues
FROM ({_RULES_SQL}) r
"""


def dq_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows neither older than 1,825 days before 2024-06-30 nor after it."""
    m = _panel_metrics(spark, data_dir)
    return m.select(
        F.col("stale_rows").cast("long"),
        F.col("future_rows").cast("long"),
        F.col("timeliness_issues").cast("long").alias("issues"),
        quality.score_of(F.col("timeliness_issues"), F.col("n_rows")).alias("score"),
    )


DQ_TIMELINESS_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE DATE '2024-06-30' - date > 1825) AS BIGINT) AS stale_rows,
       CAST(count(*) FILTER (WHERE date > DATE '2024-06-30') AS BIGINT) AS future_rows,
       CAST(count(*) FILTER (WHERE DATE '2024-06-30' - date > 1825 OR date > DATE '2024-06-30') AS BIGINT) AS issues,
       {_r4("1 - count(*) FILTER (WHERE DATE '2024-06-30' - date > 1825 OR date > DATE '2024-06-30') / count(*)")} AS score
FROM ({_PANEL_SQL}) p
"""


def dq_row_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One problem flag per row and dimension of the epidemic panel."""
    validity, consistency = _panel_rules()
    return quality.row_flags(
        _panel(spark, data_dir), PANEL_COLUMNS, PANEL_KEYS, validity, consistency, "date", TIMELINESS_AS_OF, MAX_AGE_DAYS
    )


DQ_ROW_FLAGS_SQL = f"""
SELECT p.record_id,
       (p.iso_code IS NULL OR p.date IS NULL OR p.new_cases IS NULL OR p.total_cases IS NULL OR p.new_deaths IS NULL OR p.total_deaths IS NULL) AS completeness_flag,
       count(*) OVER (PARTITION BY p.iso_code, p.date) > 1 AS uniqueness_flag,
       NOT (r.code_ok AND r.date_ok AND r.new_cases_ok AND r.total_cases_ok AND r.new_deaths_ok AND r.total_deaths_ok) AS validity_flag,
       NOT (r.cases_cover_new AND r.deaths_cover_new) AS consistency_flag,
       coalesce(DATE '2024-06-30' - p.date > 1825 OR p.date > DATE '2024-06-30', false) AS timeliness_flag
FROM ({_PANEL_SQL}) p JOIN ({_RULES_SQL}) r ON p.record_id = r.record_id
"""


def dq_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard of the epidemic panel: five dimensions and the overall score, banded."""
    validity, consistency = _panel_rules()
    return quality.scorecard(
        _panel(spark, data_dir), "Epidemic_Trend", PANEL_COLUMNS, PANEL_KEYS, validity, consistency, "date", TIMELINESS_AS_OF, MAX_AGE_DAYS
    )


def duplicate_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in repeated (code, date) groups, surplus rows and rows after deduplication, aggregates excluded."""
    panel = panels.parsed(panels.without_aggregates(panels.raw(spark, data_dir))).select(*PANEL_KEYS)
    return quality.duplicate_census(panel, PANEL_KEYS)


DUPLICATE_CENSUS_SQL = f"""
SELECT CAST(sum(n) AS BIGINT) AS n_rows, CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS rows_in_duplicate_groups,
       CAST(sum(n) - count(*) AS BIGINT) AS surplus_rows, CAST(count(*) AS BIGINT) AS rows_after_dedup
FROM (SELECT count(*) AS n FROM (SELECT iso_code, {PARSED_DATE} AS date FROM daily_records WHERE {NOT_AGGREGATE}) p
      GROUP BY iso_code, date) g
"""


def dq_quick_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quick completeness, surplus uniqueness and negative-share validity of the national epidemic panel."""
    panel = panels.parsed(panels.without_aggregates(panels.raw(spark, data_dir))).select(*PANEL_COLUMNS)
    return quality.quick_scores(panel, PANEL_KEYS, ["new_cases", "new_deaths"])


DQ_QUICK_SCORES_SQL = f"""
WITH p AS (SELECT iso_code, date, new_cases, total_cases, new_deaths, total_deaths FROM ({_PANEL_SQL}) x WHERE {NOT_AGGREGATE}),
a AS (SELECT count(*) AS n,
             count(*) * 6 - count(iso_code) - count(date) - count(new_cases) - count(total_cases) - count(new_deaths) - count(total_deaths) AS nulls,
             count(*) FILTER (WHERE new_cases < 0) AS neg_c, count(*) FILTER (WHERE new_deaths < 0) AS neg_d,
             (SELECT count(*) FROM (SELECT DISTINCT iso_code, date FROM p) d) AS k FROM p)
SELECT {_r4("CASE WHEN n > 0 THEN 1 - nulls / (n * 6.0) ELSE 0 END")} AS completeness,
       {_r4("CASE WHEN n > 0 THEN 1 - (n - k) / n ELSE 1 END")} AS uniqueness,
       {_r4("greatest(0, 1 - (CASE WHEN n > 0 THEN neg_c / n ELSE 0 END + CASE WHEN n > 0 THEN neg_d / n ELSE 0 END) / 2.0)")} AS validity
FROM a
"""


# -- the report job -----------------------------------------------------------------------

SCORECARD_SCHEMA = "table_name string, dimension string, score double, issues bigint, band string"


def _report_inputs(spark: SparkSession, data_dir: str):
    raw = panels.raw(spark, data_dir).withColumn("date", parse_iso_date("date"))
    locations = panels.locations_table(raw).drop("record_id")
    epidemic = raw.select("record_id", *PANEL_COLUMNS)
    return locations, epidemic


def quality_scorecards(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_AS_OF) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Scorecards of the entity table and the epidemic panel, and the row flags of each table."""
    locations, epidemic = _report_inputs(spark, data_dir)
    all_rules = rules.domain_rules(date_parsed=True)
    cross = rules.cross_column_rules()
    loc_validity = rules.select_rules(all_rules, rules.LOCATION_VALIDITY)
    loc_consistency = rules.select_rules(cross, rules.LOCATION_CONSISTENCY)
    loc_card = quality.scorecard(locations, "Locations", locations.columns, ["iso_code"], loc_validity, loc_consistency)
    loc_flags = quality.row_flags(
        panels.locations_table(panels.parsed(panels.raw(spark, data_dir))), locations.columns, ["iso_code"], loc_validity, loc_consistency
    )
    validity, consistency = _panel_rules()
    epi_card = quality.scorecard(epidemic, "Epidemic_Trend", PANEL_COLUMNS, PANEL_KEYS, validity, consistency, "date", as_of, MAX_AGE_DAYS)
    flags = quality.row_flags(epidemic, PANEL_COLUMNS, PANEL_KEYS, validity, consistency, "date", as_of, MAX_AGE_DAYS)
    return loc_card.unionByName(epi_card), {"locations": loc_flags, "epidemic": flags}


def quality_scorecard_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score both tables, band the scores, add the overall score, and write the scorecard and flags.

    The scorecard is written as a headed CSV and the per-row flags as Parquet, both
    overwriting; the scorecard is returned as read back from its file.
    """
    out_dir = out_dir or job_dir(spark, "quality_scorecard_report")
    cards, flags = quality_scorecards(spark, data_dir)
    card_path = os.path.join(out_dir, "scorecard")
    files.write_csv(cards.select("table_name", "dimension", "score", "issues", "band").coalesce(1), card_path)
    for table, rows in flags.items():
        rows.write.mode("overwrite").parquet(os.path.join(out_dir, f"{table}_row_flags"))
    return files.read_csv(spark, card_path, SCORECARD_SCHEMA)


def dq_compare_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension-by-table matrix of the two scorecards; a dimension a table did not score is NULL."""
    cards, _ = quality_scorecards(spark, data_dir)
    return quality.compare_tables(cards, ["Locations", "Epidemic_Trend"], ["locations_score", "epidemic_score"])


_LOCATION_ROWS_SQL = f"""
SELECT iso_code, continent, location, population, population_density, median_age, gdp_per_capita,
       hospital_beds_per_thousand, human_development_index FROM (
  SELECT iso_code, continent, location, {nn('population')} AS population, {nn('population_density')} AS population_density,
         {nn('median_age')} AS median_age, {nn('gdp_per_capita')} AS gdp_per_capita,
         {nn('hospital_beds_per_thousand')} AS hospital_beds_per_thousand,
         {nn('human_development_index')} AS human_development_index,
         row_number() OVER (PARTITION BY iso_code ORDER BY record_id) AS rn FROM daily_records) x WHERE rn = 1
"""

_LOCATION_SCORES_SQL = f"""
SELECT 'Locations' AS table_name, * FROM (
  SELECT 'Completeness' AS dimension, {_r4("1 - nulls / (n * 9.0)")} AS score, CAST(nulls AS BIGINT) AS issues FROM (
    SELECT count(*) AS n, count(*) * 9 - count(iso_code) - count(continent) - count(location) - count(population)
           - count(population_density) - count(median_age) - count(gdp_per_capita) - count(hospital_beds_per_thousand)
           - count(human_development_index) AS nulls FROM l) c
  UNION ALL
  SELECT 'Uniqueness', {_r4("1 - coalesce(sum(k) FILTER (WHERE k > 1), 0) / sum(k)")}, CAST(coalesce(sum(k) FILTER (WHERE k > 1), 0) AS BIGINT)
  FROM (SELECT count(*) AS k FROM l GROUP BY iso_code) u
  UNION ALL
  SELECT 'Validity', {_r4("1 - count(*) FILTER (WHERE NOT ok) / count(*)")}, CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) FROM (
    SELECT coalesce({NATIONAL_CODE} OR starts_with(iso_code, 'AGG_'), false)
           AND coalesce(continent IN ('Africa', 'Asia', 'Europe', 'North America', 'South America', 'Oceania'), false)
           AND coalesce(population > 0, false) AND coalesce(gdp_per_capita > 0, true)
           AND coalesce(hospital_beds_per_thousand BETWEEN 0 AND 30, true) AS ok FROM l) v
  UNION ALL
  SELECT 'Consistency', {_r4("1 - count(*) FILTER (WHERE NOT ok) / count(*)")}, CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) FROM (
    SELECT ((iso_code IS NULL) = (location IS NULL)) AND NOT (coalesce({NATIONAL_CODE}, false) AND continent IS NULL) AS ok FROM l) c2
) s
"""

_EPIDEMIC_REPORT_SCORES_SQL = f"""
SELECT 'Epidemic_Trend' AS table_name, * FROM (
  SELECT 'Completeness' AS dimension, score, issues FROM ({DQ_COMPLETENESS_SQL}) c
  UNION ALL SELECT 'Uniqueness', score, issues FROM ({DQ_UNIQUENESS_SQL}) u
  UNION ALL SELECT 'Validity', score, issues FROM ({DQ_VALIDITY_SQL}) v
  UNION ALL SELECT 'Consistency', score, issues FROM ({DQ_CONSISTENCY_SQL}) c2
  UNION ALL SELECT 'Timeliness', score, issues FROM ({DQ_TIMELINESS_SQL.replace("2024-06-30", "2025-06-30")}) t
) s
"""

_REPORT_CARDS_SQL = f"""
WITH l AS ({_LOCATION_ROWS_SQL}),
cards AS (SELECT * FROM ({_LOCATION_SCORES_SQL}) a UNION ALL SELECT * FROM ({_EPIDEMIC_REPORT_SCORES_SQL}) b),
withall AS (SELECT * FROM cards UNION ALL
            SELECT table_name, 'Overall', {_r4("avg(score)")}, CAST(NULL AS BIGINT) FROM cards GROUP BY table_name)
SELECT table_name, dimension, score, issues,
       CASE WHEN score >= 0.95 THEN 'on_target' WHEN score >= 0.80 THEN 'warning' ELSE 'failing' END AS band
FROM withall
"""

QUALITY_SCORECARD_REPORT_SQL = _REPORT_CARDS_SQL

DQ_COMPARE_TABLES_SQL = f"""
SELECT dimension, max(score) FILTER (WHERE table_name = 'Locations') AS locations_score,
       max(score) FILTER (WHERE table_name = 'Epidemic_Trend') AS epidemic_score
FROM ({_REPORT_CARDS_SQL}) r GROUP BY dimension
"""


# -- two readings of missing values ---------------------------------------------------------

UNIFORM_COMPLETENESS = ["iso_code", "location", "continent", "population", "gdp_per_capita", "hospital_beds_per_thousand"]


def null_uniform_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entity table's scorecard twice: a missing continent counts as invalid, or for completeness only."""
    path = os.path.join(job_dir(spark, "null_uniform_scorecard"), "locations")
    _report_inputs(spark, data_dir)[0].write.parquet(path)
    locations = spark.read.parquet(path)
    strict = rules.select_rules(rules.domain_rules(), rules.LOCATION_VALIDITY)
    uniform = strict | {"continent_ok": rules.nullable(strict["continent_ok"], "continent")}
    consistency = rules.select_rules(rules.cross_column_rules(), rules.LOCATION_CONSISTENCY)
    cards = [
        quality.scorecard(locations, "Locations", UNIFORM_COMPLETENESS, ["iso_code"], validity, consistency).select(
            "dimension", F.col("score").alias(f"{name}_score"), F.col("issues").alias(f"{name}_issues")
        )
        for name, validity in (("strict", strict), ("uniform", uniform))
    ]
    return cards[0].join(cards[1], "dimension").select("dimension", "strict_score", "uniform_score", "strict_issues", "uniform_issues")


def _entity_scores_sql(name: str, null_continent: str) -> str:
    valid = (
        f"coalesce({NATIONAL_CODE} OR starts_with(iso_code, 'AGG_'), false) AND coalesce(continent IN ('Africa', 'Asia', 'Europe', 'North America', "
        f"'South America', 'Oceania'), {null_continent}) AND coalesce(population > 0, false) AND coalesce(gdp_per_capita > 0, true) "
        "AND coalesce(hospital_beds_per_thousand BETWEEN 0 AND 30, true)"
    )
    consistent = f"((iso_code IS NULL) = (location IS NULL)) AND NOT (coalesce({NATIONAL_CODE}, false) AND continent IS NULL)"
    nulls = " + ".join(f"({c} IS NULL)::INT" for c in UNIFORM_COMPLETENESS)
    issues = [("Completeness", f"sum({nulls})", 6), ("Uniqueness", "0", 1), ("Validity", f"count(*) FILTER (WHERE NOT ({valid}))", 1), ("Consistency", f"count(*) FILTER (WHERE NOT ({consistent}))", 1)]
    parts = " UNION ALL ".join(
        f"SELECT '{d}' AS dimension, {_r4(f'1 - ({n}) / (count(*) * {k}.0)')} AS score, CAST({n} AS BIGINT) AS issues FROM l" for d, n, k in issues
    )
    return f"{name} AS (SELECT * FROM ({parts}) p UNION ALL SELECT 'Overall', {_r4('avg(score)')}, NULL FROM ({parts}) q)"


NULL_UNIFORM_SCORECARD_SQL = f"""
WITH l AS ({_LOCATION_ROWS_SQL}), {_entity_scores_sql("a", "false")}, {_entity_scores_sql("b", "continent IS NULL")}
SELECT a.dimension, a.score AS strict_score, b.score AS uniform_score, a.issues AS strict_issues, b.issues AS uniform_issues FROM a JOIN b ON a.dimension = b.dimension
"""


# -- rules that callers bring ----------------------------------------------------------------

#: A suite for the raw panel: rules as SQL text or as functions, each with its policy for NULL verdicts.
RAW_SUITE = {
    "population_positive": rules.SuiteRule(lambda: F.col("population") > 0, null_passes=False),
    "gdp_positive": rules.SuiteRule("gdp_per_capita > 0", null_passes=True),
    "beds_in_range": rules.SuiteRule("hospital_beds_per_thousand BETWEEN 0 AND 30", null_passes=True),
    "cases_cover_new": rules.SuiteRule(lambda: F.col("total_cases") >= F.col("new_cases"), null_passes=True),
    "admissions_valid": rules.SuiteRule("weekly_icu_admissions >= 0", null_passes=True),
}


def rule_suite_report(spark: SparkSession, data_dir: str, suite: Mapping[str, rules.SuiteRule] | None = None, out_dir: str | None = None) -> DataFrame:
    """Score the raw panel with the caller's own rules; rules on columns it lacks are skipped.

    Every row that fails is written to ``out_dir`` with the names of the rules it fails. The counts of the
    report are observed in the same pass.
    """
    out_dir = out_dir or job_dir(spark, "rule_suite_report")
    raw = panels.raw(spark, data_dir)
    suite = rules.applicable(raw, RAW_SUITE if suite is None else suite)
    verdicts = {name: rules.as_column(entry.rule) for name, entry in suite.items()}
    failed = {name: ~F.coalesce(verdict, F.lit(suite[name].null_passes)) for name, verdict in verdicts.items()}
    seen = Observation("rule_suite")
    counts = [F.count_if(v.isNull()).alias(f"null__{n}") for n, v in verdicts.items()] + [F.count_if(f).alias(f"fail__{n}") for n, f in failed.items()]
    names = F.array_compact(F.array(*[F.when(f, F.lit(n)) for n, f in failed.items()])) if failed else F.array().cast("array<string>")
    judged = raw.observe(seen, F.count(F.lit(1)).alias("rows"), *counts).select("record_id", names.alias("failed_rules"))
    judged.where(F.size("failed_rules") > 0).write.mode("overwrite").parquet(os.path.join(out_dir, "failing_rows"))
    found = seen.get
    report = spark.createDataFrame(
        [(n, found[f"null__{n}"], found[f"fail__{n}"], found["rows"]) for n in suite], "rule_name string, null_verdicts bigint, failing_rows bigint, n bigint"
    )
    return report.select("rule_name", "null_verdicts", "failing_rows", quality.score_of(F.col("failing_rows"), F.col("n")).alias("score"))


def _suite_sql(name: str, verdict: str, null_passes: str) -> str:
    failing = f"count(*) FILTER (WHERE NOT coalesce({verdict}, {null_passes}))"
    return f"SELECT '{name}' AS rule_name, count(*) FILTER (WHERE ({verdict}) IS NULL) AS null_verdicts, {failing} AS failing_rows, {_r4(f'1 - {failing} / count(*)')} AS score FROM r"


RULE_SUITE_REPORT_SQL = f"WITH r AS (SELECT {', '.join(f'{nn(c)} AS {c}' for c in ('population', 'gdp_per_capita', 'hospital_beds_per_thousand', 'total_cases', 'new_cases'))} FROM daily_records) " + " UNION ALL ".join(
    _suite_sql(*rule)
    for rule in [
        ("population_positive", "population > 0", "false"),
        ("gdp_positive", "gdp_per_capita > 0", "true"),
        ("beds_in_range", "hospital_beds_per_thousand BETWEEN 0 AND 30", "true"),
        ("cases_cover_new", "total_cases >= new_cases", "true"),
    ]
)


# -- deliveries --------------------------------------------------------------------------------

GATED_DIMENSIONS = {"completeness": "null_cells", "uniqueness": "dup_rows", "validity": "validity_issues", "consistency": "consistency_issues"}


def _delivery_scores(raw: DataFrame) -> DataFrame:
    """Per month of arrival, the rows, the four scores, and the dimensions that fail."""
    validity, consistency = _panel_rules()
    panel = raw.select("record_id", "delivery", *PANEL_COLUMNS).withColumn("date", parse_iso_date("date"))
    counts = quality.metrics(panel, PANEL_COLUMNS, PANEL_KEYS, validity, consistency, by="delivery")
    counts = counts.withColumn("null_cells", sum((F.col(f"null__{c}") for c in PANEL_COLUMNS), F.lit(0)))
    cells = {"completeness": F.col("n_rows") * len(PANEL_COLUMNS)}
    scores = {name: quality.score_of(F.col(issues), cells.get(name, F.col("n_rows"))) for name, issues in GATED_DIMENSIONS.items()}
    failing = F.concat_ws(", ", *[F.when(F.col(name) < quality.WARNING, name) for name in GATED_DIMENSIONS])
    return counts.select("delivery", "n_rows", *[score.alias(name) for name, score in scores.items()]).withColumn("failing", failing)


def quality_gated_load(spark: SparkSession, data_dir: str, out_dir: str | None = None, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Score each month's delivery by itself, hold failing ones back, and load the star from the others.

    A delivery with a score in the failing band goes to quarantine whole, with the names of the failing
    dimensions. Its rows neither enter the star nor decide which of several repeated rows is the first.
    """
    out_dir = out_dir or job_dir(spark, "quality_gated_load")
    raw = panels.raw(spark, data_dir).withColumn("delivery", F.date_format(F.to_date("reported_at"), "yyyy-MM"))
    log = RunLog(run_ts)
    try:
        with log.step("score_deliveries", "check") as info:
            _delivery_scores(raw).write.mode("overwrite").parquet(os.path.join(out_dir, "deliveries"))
            scores = spark.read.parquet(os.path.join(out_dir, "deliveries"))
            info["rows_out"] = scores.count()
        with log.step("quarantine", "load") as info:
            held = Observation("held")
            rows = raw.join(scores.where("failing <> ''").select("delivery", "failing"), "delivery")
            rows.observe(held, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
            info["rows_out"] = int(held.get["rows"])
        accepted = raw.join(scores.where("failing = ''"), "delivery", "left_semi")
        star, _ = warehouse_jobs.load_star(accepted.drop("delivery"), out_dir, run_ts, log)
    finally:
        log.to_dataframe(spark).write.mode("overwrite").parquet(os.path.join(out_dir, "run_log"))
    loaded = star["keyed"].select("record_id").join(raw.select("record_id", "delivery"), "record_id").groupBy("delivery").agg(F.count("*").alias("fact_rows"))
    return scores.join(loaded, "delivery", "left").select(
        "delivery", "n_rows", *GATED_DIMENSIONS, (F.col("failing") == "").alias("accepted"), F.coalesce("fact_rows", F.lit(0)).alias("fact_rows")
    )


QUALITY_GATED_LOAD_SQL = f"""
WITH r AS (SELECT strftime(d.reported_at, '%Y-%m') AS delivery, p.*, f.* EXCLUDE (record_id) FROM daily_records d
           JOIN ({_PANEL_SQL}) p ON d.record_id = p.record_id JOIN ({_RULES_SQL}) f ON d.record_id = f.record_id),
k AS (SELECT delivery, sum(n) FILTER (WHERE n > 1) AS repeated FROM (SELECT delivery, count(*) AS n FROM r GROUP BY delivery, iso_code, date) g GROUP BY delivery),
s AS (SELECT r.delivery, count(*) AS n_rows,
             {_r4("1 - (count(*) * 6 - count(iso_code) - count(date) - count(new_cases) - count(total_cases) - count(new_deaths) - count(total_deaths)) / (count(*) * 6.0)")} AS completeness,
             {_r4("1 - coalesce(any_value(k.repeated), 0) / count(*)")} AS uniqueness,
             {_r4("1 - count(*) FILTER (WHERE NOT (code_ok AND date_ok AND new_cases_ok AND total_cases_ok AND new_deaths_ok AND total_deaths_ok)) / count(*)")} AS validity,
             {_r4("1 - count(*) FILTER (WHERE NOT (cases_cover_new AND deaths_cover_new)) / count(*)")} AS consistency
      FROM r JOIN k ON r.delivery = k.delivery GROUP BY r.delivery),
v AS (SELECT *, least(completeness, uniqueness, validity, consistency) >= {quality.WARNING} AS accepted FROM s),
w AS (SELECT r.delivery FROM r JOIN v ON r.delivery = v.delivery WHERE accepted AND iso_code IS NOT NULL AND date IS NOT NULL AND {NOT_AGGREGATE}
      QUALIFY row_number() OVER (PARTITION BY iso_code, date ORDER BY record_id) = 1)
SELECT v.*, (SELECT count(*) FROM w WHERE w.delivery = v.delivery) AS fact_rows FROM v
"""
