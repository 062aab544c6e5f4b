"""Warehouse jobs: dimensions, facts, key resolution, integrity checks, loads and the OLAP query.

The star is built from the cleaned tables: ``Dim_Time`` (every day between the first and last
cleaned date), ``Dim_Location_Context`` (one row per code, keys in order of first appearance)
and ``Fact_Daily_Trend`` (the enriched fact). Loads write headed CSV or append over JDBC,
always stating the write mode, and keep a run log of every step.
"""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelforge.functions import parse_iso_date, round_half_even
from panelforge.operators import warehouse
from panelforge.operators.runlog import RunLog
from panelforge.plans import panels
from panelforge.plans.sql import CLEAN_EPIDEMIC, CLEAN_PREVENTION, DIM_LOCATION, DIM_TIME, NOT_AGGREGATE, PARSED_DATE, nn
from panelforge.session import DEFAULT_RUN_TS, job_dir, partitions_for
from panelforge.sources import files, jdbc
from panelforge.sources.deliveries import scan_deliveries
from panelforge.sources.raw import nan_as_null, read_hierarchy_levels, read_measure_catalog

LOG = logging.getLogger(__name__)

STAR_TABLES = ["Dim_Time", "Dim_Location_Context", "Fact_Daily_Trend"]

_TS = f"TIMESTAMP '{DEFAULT_RUN_TS:%Y-%m-%d %H:%M:%S}'"


def clean_layer(raw: DataFrame, out_dir: str, measures: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Both cleaned daily panels side by side, and the entity table, written under ``out_dir``.

    Both panels come out of one cleaning pass and are written once; every dimension, fact and check
    reads the written copy instead of repeating the cleaning. ``measures`` limits the columns that
    are read, cleaned and written.
    """
    spark = raw.sparkSession
    panel = panels.clean_panels_frame(raw, audited=False, measures=measures).clean()
    locations = panels.clean_locations_frame(raw, audited=False).clean()
    with partitions_for(spark, raw.count()):
        return _staged(spark, panel, os.path.join(out_dir, "Daily_Panels")), _staged(spark, locations, os.path.join(out_dir, "Locations"))


def clean_inputs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The cleaned epidemic and prevention panels and the entity table: the warehouse's staging layer.

    The epidemic frame also carries the prevention measures of its row.
    """
    both, locations = clean_layer(panels.raw(spark, data_dir), out_dir or job_dir(spark, "clean_layer"))
    return both, both.select(*panels.PREVENTION_COLUMNS), locations


def _staged(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _keyed_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col("iso_code").isNotNull() & F.col("date").isNotNull())


def star_of(raw: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS, numbered: bool = True, measures: list[str] | None = None) -> dict[str, DataFrame]:
    """The star of raw panel rows: dimensions (written) and the enriched fact (lazy), repaired cells counted.

    The key lookup is written once; the fact reads the written rows. ``numbered=False`` leaves out
    ``fact_sk``. ``measures`` names the stored measures to build; derived ones come with what they
    are derived from. ``keyed`` holds the panel row, by its ``record_id``, behind each fact row.
    """
    spark = raw.sparkSession
    out_dir = job_dir(spark, "star")
    panel, locations = clean_layer(raw, os.path.join(out_dir, "clean"), measures)
    day = _staged(spark, warehouse.dim_time(panel, run_ts), os.path.join(out_dir, "Dim_Time"))
    loc = _staged(spark, warehouse.dim_location(locations, run_ts), os.path.join(out_dir, "Dim_Location_Context"))
    looked_up = warehouse.lookup_keys(_keyed_rows(panel), loc, day, {"population": "__pop"})
    keyed = warehouse.orphan_gate(_staged(spark, looked_up, os.path.join(out_dir, "keyed")), ["location_sk", "time_sk"])
    return {"Dim_Time": day, "Dim_Location_Context": loc, "Fact_Daily_Trend": warehouse.fact_enriched(keyed, run_ts, numbered), "keyed": keyed}


def build_star(
    spark: SparkSession, data_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS, numbered: bool = True, measures: list[str] | None = None
) -> dict[str, DataFrame]:
    """The star of the raw panel in ``data_dir``, as ``star_of`` builds it."""
    return star_of(panels.raw(spark, data_dir), run_ts, numbered, measures)


def _cleaned_dates(raw: DataFrame) -> DataFrame:
    """The dates of the cleaned panel, repeated as in the raw rows: deduplication loses no date."""
    return panels.parsed(panels.without_aggregates(raw)).select("date")


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every calendar day between the first and last cleaned date, with calendar attributes."""
    return warehouse.dim_time(_cleaned_dates(panels.raw(spark, data_dir)), DEFAULT_RUN_TS)


DIM_TIME_SQL = f"SELECT *, {_TS} AS etl_loaded_at FROM ({DIM_TIME}) d"


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per code with nine context attributes, keys in order of first appearance."""
    locations = panels.clean_locations_frame(panels.raw(spark, data_dir), audited=False).clean()
    return warehouse.dim_location(locations, DEFAULT_RUN_TS)


DIM_LOCATION_SQL = f"SELECT *, {_TS} AS etl_loaded_at FROM ({DIM_LOCATION}) d"


def lookup_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location and time keys of every cleaned epidemic row; a miss gives NULL."""
    epidemic = panels.clean_epidemic_frame(panels.raw(spark, data_dir), audited=False).clean()
    looked_up = warehouse.lookup_keys(epidemic, dim_location(spark, data_dir), dim_time(spark, data_dir))
    return looked_up.select("record_id", "location_sk", "time_sk")


LOOKUP_SURROGATE_KEYS_SQL = f"""
SELECT e.record_id, l.location_sk, t.time_sk
FROM ({CLEAN_EPIDEMIC}) e LEFT JOIN ({DIM_LOCATION}) l ON e.iso_code = l.iso_code LEFT JOIN ({DIM_TIME}) t ON e.date = t.date
"""


def orphan_gate(spark: SparkSession, data_dir: str, policy: str = "drop") -> DataFrame:
    """Key-resolved cleaned rows with unresolved rows dropped (or the job failed, with ``fail``).

    The passed rows are written and read back; the number of dropped rows is logged.
    """
    dropped = Observation("orphan_gate")
    passed = warehouse.orphan_gate(lookup_surrogate_keys(spark, data_dir), ["location_sk", "time_sk"], policy, dropped=dropped)
    kept = _staged(spark, passed, os.path.join(job_dir(spark, "orphan_gate"), "passed"))
    if policy == "drop":
        LOG.warning("orphan_gate: %d rows with unresolved keys dropped", dropped.get["orphans"])
    return kept


ORPHAN_GATE_SQL = f"SELECT * FROM ({LOOKUP_SURROGATE_KEYS_SQL}) k WHERE location_sk IS NOT NULL AND time_sk IS NOT NULL"


def _write_fact(raw: DataFrame, path: str, log: RunLog, run_ts: dt.datetime) -> dict[str, DataFrame]:
    """The star with its fact written to ``path``; rows in and out and repaired cells go to the log."""
    spark = raw.sparkSession
    with log.step("build_star", "transform", rows_in=raw.count()) as info:
        star = star_of(raw, run_ts)
        seen = Observation("fact_enriched")
        fact = star["Fact_Daily_Trend"].observe(seen, F.count(F.lit(1)).alias("rows"), F.sum("__repairs").alias("repairs"))
        star["Fact_Daily_Trend"] = _staged(spark, fact, path).drop("__repairs")
        info["rows_out"] = int(seen.get["rows"])
        info["note"] = f"{int(seen.get['repairs'] or 0)} cumulative cells repaired"
        LOG.info("fact_enriched: %s", info["note"])
    return star


def fact_enriched(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The main fact: repaired cumulatives, clipped flows and five derived measures.

    The fact and a run log with its rows in and out and repaired cells are written.
    """
    out_dir = out_dir or job_dir(spark, "fact_enriched")
    log = RunLog(DEFAULT_RUN_TS)
    try:
        return _write_fact(panels.raw(spark, data_dir), os.path.join(out_dir, "fact"), log, DEFAULT_RUN_TS)["Fact_Daily_Trend"]
    finally:
        log.to_dataframe(spark).write.mode("overwrite").parquet(os.path.join(out_dir, "run_log"))


_FACT_ENRICHED_SQL_BODY = f"""
WITH e AS (SELECT * FROM ({CLEAN_EPIDEMIC}) x WHERE iso_code IS NOT NULL AND date IS NOT NULL),
p AS (SELECT * FROM ({CLEAN_PREVENTION}) x WHERE iso_code IS NOT NULL AND date IS NOT NULL),
l AS ({DIM_LOCATION}), t AS ({DIM_TIME}),
j AS (SELECT e.record_id, l.location_sk, t.time_sk, e.date, e.new_cases, e.total_cases, e.new_deaths, e.total_deaths,
             p.new_tests, p.stringency_index, p.people_vaccinated, l.population
      FROM e LEFT JOIN p ON e.iso_code = p.iso_code AND e.date = p.date
      JOIN l ON e.iso_code = l.iso_code JOIN t ON e.date = t.date),
r AS (SELECT location_sk, time_sk, date,
             CASE WHEN new_cases < 0 THEN 0.0 ELSE new_cases END AS new_cases,
             CASE WHEN total_cases IS NOT NULL THEN max(total_cases) OVER w END AS total_cases,
             CASE WHEN new_deaths < 0 THEN 0.0 ELSE new_deaths END AS new_deaths,
             CASE WHEN total_deaths IS NOT NULL THEN max(total_deaths) OVER w END AS total_deaths,
             CASE WHEN new_tests < 0 THEN 0.0 ELSE new_tests END AS new_tests, stringency_index,
             CASE WHEN people_vaccinated IS NOT NULL THEN max(people_vaccinated) OVER w END AS people_vaccinated,
             CASE WHEN population <> 0 THEN population END AS pop
      FROM j WINDOW w AS (PARTITION BY location_sk ORDER BY date, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT CAST(row_number() OVER (ORDER BY location_sk, date) AS BIGINT) AS fact_sk, location_sk, time_sk,
       new_cases, total_cases, new_deaths, total_deaths, new_tests, stringency_index, people_vaccinated,
       round_even(total_cases / pop * 1000000 * 100, 0) / 100 AS cases_per_million,
       round_even(total_deaths / pop * 1000000 * 100, 0) / 100 AS deaths_per_million,
       round_even(new_tests / pop * 1000 * 10000, 0) / 10000 AS tests_per_thousand,
       round_even(people_vaccinated / pop * 100 * 100, 0) / 100 AS vaccination_coverage_pct,
       CASE WHEN total_cases >= 100 AND total_deaths IS NOT NULL
            THEN round_even(least(greatest(100 * total_deaths / total_cases, 0), 100) * 1000, 0) / 1000 END AS cfr_pct,
       {_TS} AS etl_loaded_at
FROM r
"""
FACT_ENRICHED_SQL = _FACT_ENRICHED_SQL_BODY


def model_first_fact(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The modelling job's first fact: keys resolved, unresolved rows dropped, measures copied.

    The job also writes its dependency report, the tested hierarchy edges and the star
    specification (levels and measures) for the load job, all overwriting.
    """
    out_dir = out_dir or job_dir(spark, "model_first_fact")
    epidemic, prevention, locations = clean_inputs(spark, data_dir)
    day = warehouse.dim_time(epidemic, None)
    loc = warehouse.dim_location(locations, None)
    discover_fd(spark, data_dir).write.mode("overwrite").parquet(os.path.join(out_dir, "dependencies"))
    validate_hierarchy(spark, data_dir).write.mode("overwrite").parquet(os.path.join(out_dir, "hierarchy_edges"))
    levels = read_hierarchy_levels(spark, data_dir)
    measures = read_measure_catalog(spark, data_dir).filter("in_fact")
    levels.write.mode("overwrite").json(os.path.join(out_dir, "star_spec", "levels"))
    measures.write.mode("overwrite").json(os.path.join(out_dir, "star_spec", "measures"))
    return warehouse.fact_lenient(epidemic, None, loc, day)


MODEL_FIRST_FACT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY e.record_id) AS BIGINT) AS fact_sk, l.location_sk, t.time_sk,
       e.new_cases, e.total_cases, e.new_deaths, e.total_deaths, p.people_vaccinated, p.stringency_index
FROM ({CLEAN_EPIDEMIC}) e LEFT JOIN ({CLEAN_PREVENTION}) p ON e.iso_code = p.iso_code AND e.date = p.date
JOIN ({DIM_LOCATION}) l ON e.iso_code = l.iso_code JOIN ({DIM_TIME}) t ON e.date = t.date
"""


def _loadable_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a code and a real day; a code stands in for a missing name, so that its location isn't dropped."""
    raw = panels.raw(spark, data_dir)
    kept = raw.filter(F.col("iso_code").isNotNull() & parse_iso_date("date").isNotNull())
    return kept.withColumn("location", F.coalesce("location", "iso_code"))


def zero_filled_star(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict[str, DataFrame]:
    """The script's reconciled tables and star: three reconciled tables, two dimensions, the fact.

    Both reconciled panels come out of one pass and are written once (with the entity table)
    under ``out_dir``; the star is built from the written copies.
    """
    out_dir = out_dir or job_dir(spark, "reconciled_layer")
    raw = _loadable_raw(spark, data_dir)
    both = _staged(spark, panels.reconciled_panels(raw), os.path.join(out_dir, "Daily_Panels"))
    locations = _staged(spark, panels.reconciled_locations(raw, keep_record_id=True), os.path.join(out_dir, "Locations"))
    epidemic = both.select("record_id", "iso_code", "date", "new_cases", "total_cases", "new_deaths", "total_deaths")
    prevention = both.select("iso_code", "date", "people_vaccinated", "new_tests", "stringency_index")
    day = warehouse.dim_time(epidemic, None)
    loc = warehouse.dim_location(
        locations.withColumn("population", F.col("population").cast("double")), None, key_type="long"
    ).withColumn("population", F.col("population").cast("long"))
    fact = warehouse.fact_zero_filled(both, None, loc, day.select(F.col("time_sk").cast("long"), "date"))
    dim_day = day.select(
        F.col("time_sk").cast("long"),
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        "month",
        "quarter",
        "year",
        "day_of_week",
        "is_weekend",
        "days_since_start",
    )
    return {
        "Locations": locations.drop("record_id"),
        "Epidemic_Trend": epidemic.drop("record_id"),
        "Prevention_Measures": prevention,
        "Dim_Time": dim_day,
        "Dim_Location_Context": loc,
        "Fact_Daily_Trend": fact,
    }


def fact_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The script's integer fact over reconciled panels, prevention zero-filled; fails on orphans."""
    return zero_filled_star(spark, data_dir)["Fact_Daily_Trend"]


_RECONCILED_PANELS_SQL = f"""
WITH r AS (SELECT record_id, iso_code, {PARSED_DATE} AS date,
                  CASE WHEN coalesce({nn('new_cases')}, 0) < 0 THEN 0.0 ELSE coalesce({nn('new_cases')}, 0.0) END AS nc,
                  CASE WHEN {nn('total_cases')} < 0 THEN 0.0 ELSE {nn('total_cases')} END AS tc,
                  CASE WHEN coalesce({nn('new_deaths')}, 0) < 0 THEN 0.0 ELSE coalesce({nn('new_deaths')}, 0.0) END AS nd,
                  CASE WHEN {nn('total_deaths')} < 0 THEN 0.0 ELSE {nn('total_deaths')} END AS td,
                  coalesce(CASE WHEN {nn('new_tests')} < 0 THEN 0.0 ELSE {nn('new_tests')} END, 0.0) AS nt,
                  {nn('people_vaccinated')} AS pv, {nn('stringency_index')} AS si
           FROM daily_records WHERE {NOT_AGGREGATE} AND iso_code IS NOT NULL AND {PARSED_DATE} IS NOT NULL),
f AS (SELECT record_id, iso_code, date, nc, nd, nt,
             coalesce(coalesce(tc, last_value(tc IGNORE NULLS) OVER w), 0.0) AS tc,
             coalesce(coalesce(td, last_value(td IGNORE NULLS) OVER w), 0.0) AS td,
             coalesce(coalesce(pv, last_value(pv IGNORE NULLS) OVER w), 0.0) AS pv,
             coalesce(coalesce(si, last_value(si IGNORE NULLS) OVER w), 0.0) AS si
      FROM r WINDOW w AS (PARTITION BY iso_code ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
k AS (SELECT *, row_number() OVER (PARTITION BY iso_code, date ORDER BY record_id) AS rn FROM f)
SELECT * FROM k WHERE rn = 1
"""

_RECONCILED_LOCATIONS_SQL = f"""
SELECT record_id, iso_code FROM (
  SELECT record_id, iso_code, coalesce(location, iso_code) AS location, row_number() OVER (PARTITION BY iso_code ORDER BY record_id) AS rn
  FROM daily_records WHERE {NOT_AGGREGATE} AND iso_code IS NOT NULL AND {PARSED_DATE} IS NOT NULL) x
WHERE rn = 1 AND location IS NOT NULL
"""

FACT_ZERO_FILLED_SQL = f"""
WITH p AS ({_RECONCILED_PANELS_SQL}),
l AS (SELECT iso_code, row_number() OVER (ORDER BY record_id) AS location_sk FROM ({_RECONCILED_LOCATIONS_SQL}) x),
b AS (SELECT min(date) AS lo FROM p)
SELECT CAST(row_number() OVER (ORDER BY p.record_id) AS BIGINT) AS fact_sk, CAST(l.location_sk AS BIGINT) AS location_sk,
       CAST(p.date - b.lo + 1 AS BIGINT) AS time_sk,
       CAST(round_even(nc, 0) AS BIGINT) AS new_cases, CAST(round_even(tc, 0) AS BIGINT) AS total_cases,
       CAST(round_even(nd, 0) AS BIGINT) AS new_deaths, CAST(round_even(td, 0) AS BIGINT) AS total_deaths,
       CAST(round_even(nt, 0) AS BIGINT) AS new_tests, round_even(round_even(si * 1000, 0) / 1000 * 1000, 0) / 1000 AS stringency_index,
       CAST(round_even(pv, 0) AS BIGINT) AS people_vaccinated
FROM p JOIN l ON p.iso_code = l.iso_code, b
"""


COMPARED_MEASURES = ["new_cases", "total_cases", "new_deaths", "total_deaths", "new_tests", "stringency_index", "people_vaccinated"]


def compare_fact_builds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Why the two facts of the same raw rows disagree: equal, filled and differing cells of each measure.

    The repaired fact keeps gaps and never lets totals fall; the zero-filled one carries values forward
    as reported. Every differing cell is written under ``out_dir`` with its code, day and both values.
    """
    out_dir = out_dir or job_dir(spark, "compare_fact_builds")
    builds = {"first": build_star(spark, data_dir, numbered=False, measures=COMPARED_MEASURES), "second": zero_filled_star(spark, data_dir, os.path.join(out_dir, "_staging", "reconciled"))}
    sides = []
    for name, star in builds.items():
        rows = warehouse.star_join(star["Fact_Daily_Trend"], star["Dim_Location_Context"], star["Dim_Time"], ["iso_code", "date", *COMPARED_MEASURES])
        values = [round_half_even(F.col(c).cast("double"), 3 if c == "stringency_index" else 0).alias(c) for c in COMPARED_MEASURES]
        sides.append(rows.select("iso_code", F.col("date").cast("date").alias("date"), F.struct(*values).alias(name)))
    pairs = _staged(spark, sides[0].join(sides[1], ["iso_code", "date"]), os.path.join(out_dir, "_staging", "pairs"))
    cell = lambda c: F.struct(F.lit(c).alias("measure"), F.col(f"first.{c}").alias("first"), F.col(f"second.{c}").alias("second"))
    cells = pairs.select("iso_code", "date", F.inline(F.array(*map(cell, COMPARED_MEASURES))))
    cells.where("first <> second").write.mode("overwrite").parquet(os.path.join(out_dir, "differing_cells"))
    return cells.groupBy("measure").agg(
        F.count_if(F.expr("first = second")).alias("n_equal"),
        F.count_if(F.col("first").isNull()).alias("n_filled"),
        F.count_if(F.expr("first <> second")).alias("n_differ"),
        F.coalesce(F.max(F.abs(F.expr("first - second"))), F.lit(0.0)).alias("max_difference"),
    )


def _compared_sql(c: str) -> str:
    digits = 1000 if c == "stringency_index" else 1
    return f"SELECT '{c}' AS measure, round_even(e.{c} * {digits}, 0) / {digits} AS a, CAST(z.{c} AS DOUBLE) AS b FROM e JOIN z ON e.iso_code = z.iso_code AND e.date = z.date"


COMPARE_FACT_BUILDS_SQL = f"""
WITH e AS (SELECT l.iso_code, t.date, f.* EXCLUDE (location_sk, time_sk) FROM ({FACT_ENRICHED_SQL}) f
           JOIN ({DIM_LOCATION}) l ON f.location_sk = l.location_sk JOIN ({DIM_TIME}) t ON f.time_sk = t.time_sk),
zl AS (SELECT iso_code, row_number() OVER (ORDER BY record_id) AS location_sk FROM ({_RECONCILED_LOCATIONS_SQL}) x),
zt AS (SELECT min(date) AS lo FROM ({_RECONCILED_PANELS_SQL}) x),
z AS (SELECT zl.iso_code, zt.lo + CAST(f.time_sk - 1 AS INTEGER) AS date, f.* EXCLUDE (location_sk, time_sk)
      FROM ({FACT_ZERO_FILLED_SQL}) f JOIN zl ON f.location_sk = zl.location_sk, zt),
c AS ({" UNION ALL ".join(map(_compared_sql, COMPARED_MEASURES))})
SELECT measure, count(*) FILTER (WHERE a = b) AS n_equal, count(*) FILTER (WHERE a IS NULL) AS n_filled, count(*) FILTER (WHERE a <> b) AS n_differ,
       coalesce(max(abs(a - b)), 0) AS max_difference
FROM c GROUP BY measure
"""


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows joined to both dimensions: code, continent, date and year with cases."""
    star = build_star(spark, data_dir, measures=["new_cases", "total_cases"])
    return warehouse.star_join(
        star["Fact_Daily_Trend"],
        star["Dim_Location_Context"],
        star["Dim_Time"],
        ["fact_sk", "iso_code", "continent", "date", "year", "new_cases", "total_cases"],
    )


STAR_JOIN_SQL = f"""
SELECT f.fact_sk, l.iso_code, l.continent, t.date, t.year, f.new_cases, f.total_cases
FROM ({FACT_ENRICHED_SQL}) f JOIN ({DIM_LOCATION}) l ON f.location_sk = l.location_sk JOIN ({DIM_TIME}) t ON f.time_sk = t.time_sk
"""


def olap_cases_by_continent_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """New cases by continent and year over the star built from the raw panel; year, then cases."""
    star = build_star(spark, data_dir, numbered=False, measures=["new_cases"])
    rows = warehouse.star_join(
        star["Fact_Daily_Trend"], star["Dim_Location_Context"], star["Dim_Time"], ["continent", "year", "new_cases"]
    ).filter(F.col("continent").isNotNull())
    grouped = rows.groupBy("continent", "year").agg(F.sum("new_cases").alias("new_cases"))
    return grouped.orderBy(F.col("year").asc(), F.col("new_cases").desc(), F.col("continent").asc())


OLAP_CASES_BY_CONTINENT_YEAR_SQL = f"""
SELECT continent, year, sum(new_cases) AS new_cases FROM ({STAR_JOIN_SQL}) s
WHERE continent IS NOT NULL GROUP BY continent, year ORDER BY year, new_cases DESC, continent
"""


def additivity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact measures rolled up to continent and year by their additivity class from the catalog."""
    star = build_star(spark, data_dir, numbered=False)
    rows = warehouse.star_join(
        star["Fact_Daily_Trend"],
        star["Dim_Location_Context"],
        star["Dim_Time"],
        [
            "location_sk",
            "continent",
            "year",
            "new_cases",
            "new_deaths",
            "new_tests",
            "total_cases",
            "total_deaths",
            "people_vaccinated",
            "stringency_index",
        ],
    ).filter(F.col("continent").isNotNull())
    measures = ["new_cases", "new_deaths", "new_tests", "total_cases", "total_deaths", "people_vaccinated", "stringency_index"]
    out = warehouse.additivity_rollup(rows, read_measure_catalog(spark, data_dir), ["continent", "year"], "location_sk", measures)
    return out.select("continent", "year", *measures)


ADDITIVITY_ROLLUP_SQL = f"""
WITH s AS (SELECT f.location_sk, l.continent, t.year, f.new_cases, f.new_deaths, f.new_tests, f.total_cases, f.total_deaths,
                  f.people_vaccinated, f.stringency_index
           FROM ({FACT_ENRICHED_SQL}) f JOIN ({DIM_LOCATION}) l ON f.location_sk = l.location_sk
           JOIN ({DIM_TIME}) t ON f.time_sk = t.time_sk WHERE l.continent IS NOT NULL),
pe AS (SELECT continent, year, location_sk, sum(new_cases) AS nc, sum(new_deaths) AS nd, sum(new_tests) AS nt,
              max(total_cases) AS tc, max(total_deaths) AS td, max(people_vaccinated) AS pv,
              sum(stringency_index) AS si, count(stringency_index) AS sn FROM s GROUP BY ALL)
SELECT continent, year, sum(nc) AS new_cases, sum(nd) AS new_deaths, sum(nt) AS new_tests, sum(tc) AS total_cases,
       sum(td) AS total_deaths, sum(pv) AS people_vaccinated, sum(si) / sum(sn) AS stringency_index
FROM pe GROUP BY continent, year
"""


def rollup_cube_from_spec(spark: SparkSession, data_dir: str, geography: str = "geography", calendar: str = "calendar") -> DataFrame:
    """The warehouse's roll-ups at every pair of levels of two hierarchies, computed in advance.

    The hierarchy table names the levels, the measure catalog says how each measure adds up; both are
    small specifications. Measures outside the fact's catalog come out NULL.
    """
    levels: dict[str, list[str]] = {}
    for r in read_hierarchy_levels(spark, data_dir).orderBy("hierarchy", "level_no").collect():
        levels.setdefault(r["hierarchy"], []).append(r["column_name"])
    catalog = read_measure_catalog(spark, data_dir).where("in_fact").collect()
    star = build_star(spark, data_dir, numbered=False)
    return warehouse.rollup_cube(
        star["Fact_Daily_Trend"], star["Dim_Location_Context"], star["Dim_Time"], levels.get(geography, []), levels.get(calendar, []),
        {r["measure"]: r["additivity"] for r in catalog}, warehouse.FACT_MEASURES,
    )


def _rolled_up_sql(m: str) -> str:
    kind = f"(SELECT any_value(additivity) FROM measure_catalog WHERE measure = '{m}' AND in_fact)"
    return f"CASE {kind} WHEN 'additive' THEN sum(s_{m}) WHEN 'semi_additive' THEN sum(x_{m}) WHEN 'non_additive' THEN sum(s_{m}) / nullif(sum(n_{m}), 0) END AS {m}"


ROLLUP_CUBE_FROM_SPEC_SQL = f"""
WITH s AS MATERIALIZED (SELECT f.*, l.iso_code, l.location, l.continent, t.date, t.month, t.quarter, t.year
           FROM ({FACT_ENRICHED_SQL}) f JOIN ({DIM_LOCATION}) l ON f.location_sk = l.location_sk JOIN ({DIM_TIME}) t ON f.time_sk = t.time_sk),
p AS (SELECT g.column_name AS geo_level, CASE g.column_name WHEN 'iso_code' THEN iso_code WHEN 'location' THEN location ELSE continent END AS geo_member,
             c.column_name AS time_level, CASE c.column_name WHEN 'date' THEN CAST(date AS VARCHAR) WHEN 'month' THEN month WHEN 'quarter' THEN quarter ELSE CAST(year AS VARCHAR) END AS time_member,
             location_sk, {", ".join(f"sum({m}) AS s_{m}, max({m}) AS x_{m}, count({m}) AS n_{m}" for m in warehouse.FACT_MEASURES)}
      FROM s, (SELECT DISTINCT column_name FROM hierarchy_levels WHERE hierarchy = 'geography') g,
           (SELECT DISTINCT column_name FROM hierarchy_levels WHERE hierarchy = 'calendar') c GROUP BY ALL)
SELECT geo_level, geo_member, time_level, time_member, {", ".join(map(_rolled_up_sql, warehouse.FACT_MEASURES))}
FROM p WHERE geo_member IS NOT NULL AND time_member IS NOT NULL GROUP BY geo_level, geo_member, time_level, time_member
"""


def constraint_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the epidemic table's primary key, not-null and foreign-key constraints."""
    raw = panels.raw(spark, data_dir)
    candidates = panels.parsed(panels.without_aggregates(raw))
    locations = panels.reconciled_locations(raw)
    return warehouse.constraint_checks(
        spark, candidates, ["iso_code", "date"], ["iso_code", "date"], ("iso_code", locations, "iso_code")
    )


CONSTRAINT_CHECKS_SQL = f"""
WITH c AS (SELECT iso_code, {PARSED_DATE} AS date FROM daily_records WHERE {NOT_AGGREGATE}),
loc AS (SELECT iso_code FROM (SELECT iso_code, location, row_number() OVER (PARTITION BY iso_code ORDER BY record_id) AS rn
        FROM daily_records WHERE {NOT_AGGREGATE}) x WHERE rn = 1 AND iso_code IS NOT NULL AND location IS NOT NULL)
SELECT 'pk_duplicates' AS constraint_name, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT iso_code, date FROM c) d) AS BIGINT) AS violations FROM c
UNION ALL SELECT 'not_null_iso_code', CAST(count(*) FILTER (WHERE iso_code IS NULL) AS BIGINT) FROM c
UNION ALL SELECT 'not_null_date', CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) FROM c
UNION ALL SELECT 'fk_iso_code', CAST(count(*) FILTER (WHERE iso_code IS NOT NULL AND iso_code NOT IN (SELECT iso_code FROM loc)) AS BIGINT) FROM c
"""

FD_DETERMINANTS = ["iso_code", "location", "continent"]
FD_DEPENDENTS = ["iso_code", "location", "continent", "population", "gdp_per_capita"]


def discover_fd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-column dependencies between entity and attribute columns of the national rows."""
    df = panels.without_aggregates(panels.raw(spark, data_dir))
    return warehouse.discover_fd(df, FD_DETERMINANTS, FD_DEPENDENTS, 2)


def _fd_pair_sql(x: str, y: str) -> str:
    return f"""
SELECT '{x}' AS x, '{y}' AS y, CAST((SELECT count(DISTINCT {x}) FROM r) AS BIGINT) AS card_x,
       CAST((SELECT count(DISTINCT {y}) FROM r) AS BIGINT) AS card_y,
       round_even((SELECT count(DISTINCT {y}) FROM r) / (SELECT count(DISTINCT {x}) FROM r) * 10000, 0) / 10000 AS ratio
WHERE (SELECT count(DISTINCT {x}) FROM r) >= 2
  AND NOT EXISTS (SELECT 1 FROM r WHERE {x} IS NOT NULL AND {y} IS NOT NULL GROUP BY {x} HAVING count(DISTINCT {y}) > 1)
"""


DISCOVER_FD_SQL = (
    f"WITH r AS (SELECT iso_code, location, continent, {nn('population')} AS population, "
    f"{nn('gdp_per_capita')} AS gdp_per_capita FROM daily_records WHERE {NOT_AGGREGATE}) "
    + " UNION ALL ".join(_fd_pair_sql(x, y) for x in FD_DETERMINANTS for y in FD_DEPENDENTS if x != y)
)


def validate_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each declared child-to-parent edge tested against the national rows, violating values counted."""
    df = warehouse.calendar_attributes(panels.parsed(panels.without_aggregates(panels.raw(spark, data_dir))))
    edges = warehouse.hierarchy_edges(read_hierarchy_levels(spark, data_dir))
    return warehouse.validate_hierarchy(df, edges)


def _edge_sql(h: str, child: str, parent: str) -> str:
    return f"""
SELECT '{h}' AS hierarchy, '{child}' AS child_column, '{parent}' AS parent_column,
       CAST(count(*) AS BIGINT) AS child_values, CAST(count(*) FILTER (WHERE np > 1) AS BIGINT) AS violating_values,
       count(*) FILTER (WHERE np > 1) = 0 AS holds
FROM (SELECT CAST({child} AS VARCHAR) AS c, count(DISTINCT CAST({parent} AS VARCHAR)) AS np FROM h
      WHERE {child} IS NOT NULL AND {parent} IS NOT NULL GROUP BY 1) g
"""


VALIDATE_HIERARCHY_SQL = (
    f"WITH h AS (SELECT iso_code, location, continent, d AS date, strftime(d, '%Y-%m') AS month, "
    f"CAST(year(d) AS VARCHAR) || 'Q' || CAST(quarter(d) AS VARCHAR) AS quarter, CAST(year(d) AS INTEGER) AS year "
    f"FROM (SELECT *, {PARSED_DATE} AS d FROM daily_records WHERE {NOT_AGGREGATE}) x) "
    + " UNION ALL ".join(
        _edge_sql(*e)
        for e in [
            ("calendar", "date", "month"),
            ("calendar", "month", "quarter"),
            ("calendar", "quarter", "year"),
            ("geography", "iso_code", "location"),
            ("geography", "location", "continent"),
        ]
    )
)


def star_from_spec(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Materialise a flattened dimension per declared hierarchy and a fact referencing them.

    For each hierarchy the finest level's column is the dimension's natural key; the dimension
    holds every level column and a dense surrogate key. The fact carries the catalog's stored
    measures that belong in the fact, and one key per hierarchy. Tables are written
    (overwriting); the fact is returned as read back.
    """
    out_dir = out_dir or job_dir(spark, "star_from_spec")
    levels = read_hierarchy_levels(spark, data_dir).collect()
    catalog = read_measure_catalog(spark, data_dir).filter(F.col("in_fact") & (F.col("source_table") != "derived"))
    measures = [r["measure"] for r in catalog.select("measure").collect()]
    epidemic, _, locations = clean_inputs(spark, data_dir)
    panel = _keyed_rows(epidemic)
    hierarchies: dict[str, list] = {}
    for r in levels:
        hierarchies.setdefault(r["hierarchy"], []).append(r)
    fact = panel
    for name, lv in sorted(hierarchies.items()):
        lv = sorted(lv, key=lambda r: r["level_no"])
        finest = lv[0]["column_name"]
        cols = [r["column_name"] for r in lv]
        if finest == "date":
            base = warehouse.dim_time(epidemic, None).select("date", F.col("time_sk").alias(f"{name}_sk"))
            dim = warehouse.calendar_attributes(base).select(f"{name}_sk", *cols)
        else:
            source = locations.filter(F.col(finest).isNotNull())
            dim = warehouse.dim_location(source, None).select(F.col("location_sk").alias(f"{name}_sk"), *cols)
        dim.write.mode("overwrite").parquet(os.path.join(out_dir, f"dim_{name}"))
        dim = spark.read.parquet(os.path.join(out_dir, f"dim_{name}"))
        keys = dim.select(F.col(finest).alias("__k"), f"{name}_sk")
        fact = fact.join(keys, fact[finest] == keys["__k"], "inner").drop("__k")
    sk_cols = [f"{name}_sk" for name in sorted(hierarchies)]
    fact = fact.select("record_id", *sk_cols, *[m for m in measures if m in fact.columns])
    fact.write.mode("overwrite").parquet(os.path.join(out_dir, "fact"))
    return spark.read.parquet(os.path.join(out_dir, "fact"))


# -- loads ---------------------------------------------------------------------------------


def write_star(spark: SparkSession, star: dict, out_dir: str, log: RunLog, tables: list[str] | None = None) -> dict[str, int]:
    """Verify the fact's keys against the dimensions, then write the star tables as headed CSV.

    The distinct fact keys missing from each dimension must number zero before anything is
    written. Each table is published whole or not at all, so a rerun after a failure is safe.
    """
    fact = star["Fact_Daily_Trend"]
    with log.step("verify_keys", "check", rows_in=star.get("__rows", {}).get("Fact_Daily_Trend")) as info:
        missing = warehouse.orphan_keys(
            fact, [("location_sk", star["Dim_Location_Context"]), ("time_sk", star["Dim_Time"])]
        )
        warehouse.assert_no_missing_keys(missing)
        info["note"] = "no fact key missing from its dimension"
    written = {}
    for name in tables or STAR_TABLES:
        with log.step(f"write_{name}", "load", rows_in=star.get("__rows", {}).get(name)) as info:
            written[name] = files.write_csv(star[name].drop("__repairs"), os.path.join(out_dir, name))
            info["rows_out"] = written[name]
    return written


def load_star(
    raw: DataFrame, out_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS, log: RunLog | None = None
) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Build the star of raw panel rows, verify keys, write its tables and run log; returns both with their row counts.

    A caller with steps of its own before the load passes their ``log`` on.

    The fact is written to a staging Parquet copy first, so the repaired-cell count for the log
    and the CSV write read the same rows without recomputing the build.
    """
    log = log or RunLog(run_ts)
    try:
        star = _write_fact(raw, os.path.join(out_dir, "_staging", "fact"), log, run_ts)
        star["__rows"] = {name: star[name].count() for name in STAR_TABLES}
        written = write_star(raw.sparkSession, star, out_dir, log)
    finally:
        log.to_dataframe(raw.sparkSession).write.mode("overwrite").parquet(os.path.join(out_dir, "run_log"))
    return star, written


def star_etl_load(spark: SparkSession, data_dir: str, out_dir: str | None = None, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Build the star from the cleaned tables, verify keys, write it and its run log."""
    _, written = load_star(panels.raw(spark, data_dir), out_dir or job_dir(spark, "star_etl_load"), run_ts)
    return spark.createDataFrame([(t, int(written[t])) for t in STAR_TABLES], "table_name string, rows_written bigint")


def star_from_files(spark: SparkSession, folder: str, out_dir: str | None = None, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """The star of a folder of delivered files, text and workbooks side by side; returns the fact with codes and days.

    The files are read once, into a Parquet copy that the build starts from.
    """
    out_dir = out_dir or job_dir(spark, "star_from_files")
    raw = nan_as_null(_staged(spark, scan_deliveries(spark, folder), os.path.join(out_dir, "_staging", "rows")))
    star, _ = load_star(raw, out_dir, run_ts)
    return warehouse.star_join(star["Fact_Daily_Trend"], star["Dim_Location_Context"], star["Dim_Time"], ["iso_code", "date", *warehouse.FACT_MEASURES])


STAR_ETL_LOAD_SQL = f"""
SELECT 'Dim_Time' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM ({DIM_TIME}) t
UNION ALL SELECT 'Dim_Location_Context', CAST(count(*) AS BIGINT) FROM ({DIM_LOCATION}) l
UNION ALL SELECT 'Fact_Daily_Trend', CAST(count(*) AS BIGINT) FROM ({FACT_ENRICHED_SQL}) f
"""


def etl_run_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The star load's run log as written: one record per step with rows in and out and status."""
    out_dir = out_dir or job_dir(spark, "etl_run_log")
    star_etl_load(spark, data_dir, out_dir)
    return spark.read.parquet(os.path.join(out_dir, "run_log"))


def load_databases(
    spark: SparkSession, data_dir: str, reconciled: jdbc.Database, star: jdbc.Database, out_dir: str | None = None
) -> DataFrame:
    """Raw panel to reconciled tables to the integer star, appended to two databases, then checked.

    The reconciled tables go to one database and the star to the other, dimensions before the
    fact. The star's database then counts fact rows whose keys have no dimension row, which are
    reported as a warning. The run log is written under ``out_dir``, also when a step fails.
    """
    out_dir = out_dir or job_dir(spark, "load_databases")
    log = RunLog(DEFAULT_RUN_TS)
    order = [
        (reconciled, "Locations"),
        (reconciled, "Epidemic_Trend"),
        (reconciled, "Prevention_Measures"),
        (star, "Dim_Time"),
        (star, "Dim_Location_Context"),
        (star, "Fact_Daily_Trend"),
    ]
    appended = {}
    try:
        tables = zero_filled_star(spark, data_dir)
        for database, name in order:
            with log.step(f"append_{name}", "load") as info:
                appended[name] = info["rows_out"] = jdbc.append_table(tables[name], database, name)
        for r in post_load_orphans(spark, star).collect():
            if r["orphan_rows"]:
                note = f"{r['orphan_rows']} fact rows with unknown {r['fk_column']}"
                LOG.warning("check_integrity: %s", note)
                log.add("check_integrity", "check", None, None, 0.0, "warning", note)
    finally:
        log.to_dataframe(spark).write.mode("overwrite").parquet(os.path.join(out_dir, "run_log"))
    return spark.createDataFrame([(n, appended[n]) for _, n in order], "table_name string, rows_appended bigint")


#: Rows per table that ``load_databases`` appends.
LOADED_ROW_COUNTS_SQL = f"""
WITH p AS ({_RECONCILED_PANELS_SQL}), l AS ({_RECONCILED_LOCATIONS_SQL})
SELECT 'Locations' AS table_name, CAST(count(*) AS BIGINT) AS rows_appended FROM l
UNION ALL SELECT 'Epidemic_Trend', CAST(count(*) AS BIGINT) FROM p
UNION ALL SELECT 'Prevention_Measures', CAST(count(*) AS BIGINT) FROM p
UNION ALL SELECT 'Dim_Time', CAST(max(date) - min(date) + 1 AS BIGINT) FROM p
UNION ALL SELECT 'Dim_Location_Context', CAST(count(*) AS BIGINT) FROM l
UNION ALL SELECT 'Fact_Daily_Trend', CAST(count(*) AS BIGINT) FROM p
"""


def post_load_orphans(spark: SparkSession, database: jdbc.Database) -> DataFrame:
    """Fact rows per foreign key with no dimension row, counted by the database after loading."""
    parts = []
    for fk, dim in [("location_sk", "Dim_Location_Context"), ("time_sk", "Dim_Time")]:
        query = (
            f'SELECT COUNT(*) AS "orphan_rows" FROM Fact_Daily_Trend f '
            f'WHERE NOT EXISTS (SELECT 1 FROM {dim} d WHERE d."{fk}" = f."{fk}")'
        )
        counted = jdbc.read_query(spark, database, query)
        parts.append(counted.select(F.lit(fk).alias("fk_column"), F.col("orphan_rows").cast("long")))
    return parts[0].unionByName(parts[1])


def load_star_database(spark: SparkSession, data_dir: str, database: jdbc.Database) -> DataFrame:
    """The integer star appended to a database (dimensions first) and the fact read back in key ranges."""
    tables = zero_filled_star(spark, data_dir)
    for name in ["Dim_Location_Context", "Dim_Time", "Fact_Daily_Trend"]:
        jdbc.append_table(tables[name], database, name)
    return jdbc.read_table(spark, database, "Fact_Daily_Trend", "fact_sk")


STAR_KEYS = {"Dim_Time": "time_sk", "Dim_Location_Context": "location_sk", "Fact_Daily_Trend": "fact_sk"}


def publish_star(raw: DataFrame, database: jdbc.Database, out_dir: str | None = None, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Put the star of raw panel rows in the place of the one that a database holds, then check its keys there.

    Dimensions are written before the fact. The database counts rows, distinct keys and fact rows without a
    dimension row, which are logged as a warning. Publishing again leaves the same tables.
    """
    spark = raw.sparkSession
    out_dir = out_dir or job_dir(spark, "publish_star")
    log = RunLog(run_ts)
    try:
        star = _write_fact(raw, os.path.join(out_dir, "fact"), log, run_ts)
        for name in STAR_TABLES:
            with log.step(f"publish_{name}", "load", rows_in=star[name].count()) as info:
                info["rows_out"] = jdbc.replace_table(star[name], database, name)
        orphans = " OR ".join(f'NOT EXISTS (SELECT 1 FROM {dim} d WHERE d."{STAR_KEYS[dim]}" = f."{STAR_KEYS[dim]}")' for dim in STAR_TABLES[:2])
        found = []
        for name, key in STAR_KEYS.items():
            counts = jdbc.read_query(spark, database, f'SELECT COUNT(*) AS "n", COUNT(DISTINCT "{key}") AS "k" FROM {name}').first()
            lost = jdbc.read_query(spark, database, f'SELECT COUNT(*) AS "n" FROM {name} f WHERE {orphans}').first()["n"] if name == "Fact_Daily_Trend" else 0
            found.append((name, int(counts["n"]), int(counts["k"]), int(lost)))
        if found[-1][3]:
            note = f"{found[-1][3]} fact rows without a dimension row"
            LOG.warning("check_keys: %s", note)
            log.add("check_keys", "check", found[-1][1], None, 0.0, "warning", note)
    finally:
        log.to_dataframe(spark).write.mode("overwrite").parquet(os.path.join(out_dir, "run_log"))
    return spark.createDataFrame(found, "table_name string, table_rows bigint, distinct_keys bigint, orphan_rows bigint")


#: Row counts of the published star; keys are as many, and no fact row lacks a dimension row.
PUBLISHED_STAR_SQL = f"SELECT table_name, rows_written AS table_rows, rows_written AS distinct_keys, CAST(0 AS BIGINT) AS orphan_rows FROM ({STAR_ETL_LOAD_SQL}) s"
