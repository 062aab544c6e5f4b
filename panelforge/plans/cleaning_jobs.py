"""Cleaning jobs: audited presets, their audit log and replay check, and the script reconciliation.

Clean tables are written as Parquet and the audit log as Parquet under the job's folder,
always overwriting, and returned as read back, so what a caller sees is what was written.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions import parse_iso_date, round_half_even
from panelforge.operators import cleaning, quality
from panelforge.operators.cleaning import REMOVED_MARKER, AuditedFrame
from panelforge.plans import panels
from panelforge.plans.sql import CLEAN_EPIDEMIC, CLEAN_LOCATIONS, CLEAN_PREVENTION, NOT_AGGREGATE, PARSED_DATE, nn
from panelforge.session import DEFAULT_RUN_TS, job_dir

LOG = logging.getLogger(__name__)

EPIDEMIC_STEPS = ["remove_aggregates", "parse_dates", "clip_negatives", "zero_impute", "deduplicate"]
MEASURES = ["new_cases", "total_cases", "new_deaths", "total_deaths"]


def _write_parquet(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _materialise(spark: SparkSession, frame: AuditedFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the annotated rows once, then derive the clean table and the audit log from that copy.

    The annotated rows are the only full pass over the input; both outputs read the written copy,
    so the lineage is cut and neither output recomputes the cleaning.
    """
    annotated = _write_parquet(spark, frame.df, os.path.join(out_dir, f"_annotated_{frame.table_name}"))
    frozen = AuditedFrame(annotated, frame.table_name, frame.row_id, frame.steps)
    clean = _write_parquet(spark, frozen.clean(), os.path.join(out_dir, frame.table_name))
    audit = _write_parquet(spark, frozen.audit_log(DEFAULT_RUN_TS), os.path.join(out_dir, f"{frame.table_name}_audit"))
    return clean, audit


def audited_rows(spark: SparkSession, frame: AuditedFrame, out_dir: str) -> DataFrame:
    """Write the clean table and the audit log of ``frame``; returns its annotated rows as written."""
    _materialise(spark, frame, out_dir)
    return spark.read.parquet(os.path.join(out_dir, f"_annotated_{frame.table_name}"))


def clean_epidemic(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The audited epidemic preset; the clean table and its audit log are written (overwriting)."""
    out_dir = out_dir or job_dir(spark, "clean_epidemic")
    clean, _ = _materialise(spark, panels.clean_epidemic_frame(panels.raw(spark, data_dir)), out_dir)
    return clean


CLEAN_EPIDEMIC_SQL = CLEAN_EPIDEMIC


def clean_prevention(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The audited prevention preset; the clean table and its audit log are written (overwriting)."""
    out_dir = out_dir or job_dir(spark, "clean_prevention")
    clean, _ = _materialise(spark, panels.clean_prevention_frame(panels.raw(spark, data_dir)), out_dir)
    return clean


CLEAN_PREVENTION_SQL = CLEAN_PREVENTION


def clean_locations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The audited entity-table preset; the clean table and its audit log are written (overwriting)."""
    out_dir = out_dir or job_dir(spark, "clean_locations")
    clean, _ = _materialise(spark, panels.clean_locations_frame(panels.raw(spark, data_dir)), out_dir)
    return clean


CLEAN_LOCATIONS_SQL = CLEAN_LOCATIONS

_AUDIT_COLUMNS = ["step", "record_id", "column_name", "before_value", "after_value"]


def clean_remove_aggregates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Audit records of the aggregate-row removal, one per removed row; the cleaned rows are written too."""
    frame = AuditedFrame.start(panels.raw(spark, data_dir), "daily_records").remove_aggregates()
    _, audit = _materialise(spark, frame, out_dir or job_dir(spark, "clean_remove_aggregates"))
    return audit.select(*_AUDIT_COLUMNS)


CLEAN_REMOVE_AGGREGATES_SQL = f"""
SELECT 'remove_aggregates' AS step, record_id, 'iso_code' AS column_name, iso_code AS before_value, '{REMOVED_MARKER}' AS after_value
FROM daily_records WHERE starts_with(iso_code, 'AGG_')
"""


def clean_parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit records of date parsing: cells whose text form changed (NULL when unparseable).

    The number of NULL dates after parsing is logged with the run.
    """
    frame = AuditedFrame.start(panels.raw(spark, data_dir).select("record_id", "date"), "daily_records").parse_dates()
    null_dates = frame.df.agg(F.count_if(F.col("date").isNull()).alias("n")).first()["n"]
    LOG.info("parse_dates: %d dates are NULL after parsing", null_dates)
    return frame.audit_log(DEFAULT_RUN_TS).select(*_AUDIT_COLUMNS)


CLEAN_PARSE_DATES_SQL = f"""
SELECT 'parse_dates' AS step, record_id, 'date' AS column_name, date AS before_value, strftime(d, '%Y-%m-%d') AS after_value
FROM (SELECT record_id, date, {PARSED_DATE} AS d FROM daily_records) t
WHERE date IS DISTINCT FROM strftime(d, '%Y-%m-%d')
"""


def clean_clip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The four epidemic measures with values below 0 raised to 0 (NULL read as 0), cells changed per row.

    The clip runs as an audited step whose audit log is written with the clean table; the count
    per row is the number of records the row carries.
    """
    df = panels.raw(spark, data_dir).select("record_id", *MEASURES)
    frame = AuditedFrame.start(df, "daily_records").clip(MEASURES, 0.0)
    rows = audited_rows(spark, frame, out_dir or job_dir(spark, "clean_clip"))
    return rows.select("record_id", *MEASURES, F.size("_audit").alias("clipped_cells"))


CLEAN_CLIP_SQL = f"""
SELECT record_id, {", ".join(f"CASE WHEN coalesce({c}, 0) < 0 THEN 0.0 ELSE {c} END AS {c}" for c in MEASURES)},
       CAST({" + ".join(f"CASE WHEN coalesce({c}, 0) < 0 THEN 1 ELSE 0 END" for c in MEASURES)} AS INTEGER) AS clipped_cells
FROM (SELECT record_id, {", ".join(f"{nn(c)} AS {c}" for c in MEASURES)} FROM daily_records) t
"""


def clean_zero_impute(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily flows with NULL replaced by 0 (negatives kept), cells imputed per row; the audit log is written."""
    df = panels.raw(spark, data_dir).select("record_id", "new_cases", "new_deaths")
    frame = AuditedFrame.start(df, "daily_records").zero_impute(["new_cases", "new_deaths"])
    rows = audited_rows(spark, frame, out_dir or job_dir(spark, "clean_zero_impute"))
    return rows.select("record_id", "new_cases", "new_deaths", F.size("_audit").alias("imputed_cells"))


CLEAN_ZERO_IMPUTE_SQL = f"""
SELECT record_id, coalesce(nc, 0.0) AS new_cases, coalesce(nd, 0.0) AS new_deaths,
       CAST((nc IS NULL)::INT + (nd IS NULL)::INT AS INTEGER) AS imputed_cells
FROM (SELECT record_id, {nn('new_cases')} AS nc, {nn('new_deaths')} AS nd FROM daily_records) t
"""


def clean_deduplicate(spark: SparkSession, data_dir: str, keep: str = "first", out_dir: str | None = None) -> DataFrame:
    """Rows kept by deduplication on (code, parsed date): the first by record id of each key.

    The clean table and an audit record per dropped row are written.
    """
    df = panels.parsed(panels.raw(spark, data_dir)).select("record_id", "iso_code", "date")
    frame = AuditedFrame.start(df, "daily_records").deduplicate(["iso_code", "date"], keep)
    clean, _ = _materialise(spark, frame, out_dir or job_dir(spark, "clean_deduplicate"))
    return clean


CLEAN_DEDUPLICATE_SQL = f"""
SELECT record_id, iso_code, date FROM (
  SELECT record_id, iso_code, {PARSED_DATE} AS date,
         row_number() OVER (PARTITION BY iso_code, {PARSED_DATE} ORDER BY record_id) AS rn FROM daily_records) t
WHERE rn = 1
"""


def cleaning_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell-level audit log of the epidemic preset: one record per changed cell or removed row."""
    return panels.clean_epidemic_frame(panels.raw(spark, data_dir)).audit_log(DEFAULT_RUN_TS)


def _audit_reason(step: str) -> str:
    return cleaning.STEP_REASONS[step]


_RAW_EPI_SQL = f"""
SELECT record_id, iso_code, date AS date_text, {PARSED_DATE} AS d,
       {nn('new_cases')} AS new_cases, {nn('total_cases')} AS total_cases,
       {nn('new_deaths')} AS new_deaths, {nn('total_deaths')} AS total_deaths
FROM daily_records
"""


def _num_text(expr: str) -> str:
    """Plain decimal text with at least one fractional digit (matches ``audit_text``)."""
    return (
        f"CASE WHEN {expr} IS NULL THEN NULL ELSE regexp_replace(regexp_replace(CAST(CAST({expr} AS DECIMAL(38,10)) AS VARCHAR), "
        f"'0+$', ''), '\\.$', '.0') END"
    )


CLEANING_AUDIT_LOG_SQL = f"""
WITH r AS ({_RAW_EPI_SQL}),
kept AS (SELECT * FROM r WHERE {NOT_AGGREGATE}),
winners AS (SELECT min(record_id) AS record_id FROM kept GROUP BY iso_code, d)
SELECT 'remove_aggregates' AS step, 'iso_code' AS column_name, record_id, iso_code AS before_value, '{REMOVED_MARKER}' AS after_value,
       '{_audit_reason("remove_aggregates")}' AS reason, TIMESTAMP '{DEFAULT_RUN_TS:%Y-%m-%d %H:%M:%S}' AS logged_at
FROM r WHERE starts_with(iso_code, 'AGG_')
UNION ALL
SELECT 'parse_dates', 'date', record_id, date_text, strftime(d, '%Y-%m-%d'), '{_audit_reason("parse_dates")}', TIMESTAMP '{DEFAULT_RUN_TS:%Y-%m-%d %H:%M:%S}'
FROM kept WHERE date_text IS DISTINCT FROM strftime(d, '%Y-%m-%d')
UNION ALL
{" UNION ALL ".join(f"SELECT 'clip_negatives', '{c}', record_id, {_num_text(c)}, '0.0', '{_audit_reason('clip_negatives')}', TIMESTAMP '{DEFAULT_RUN_TS:%Y-%m-%d %H:%M:%S}' FROM kept WHERE {c} < 0" for c in MEASURES)}
UNION ALL
{" UNION ALL ".join(f"SELECT 'zero_impute', '{c}', record_id, NULL, '0.0', '{_audit_reason('zero_impute')}', TIMESTAMP '{DEFAULT_RUN_TS:%Y-%m-%d %H:%M:%S}' FROM kept WHERE {c} IS NULL" for c in ["new_cases", "new_deaths"])}
UNION ALL
SELECT 'deduplicate', 'iso_code', record_id, iso_code, '{REMOVED_MARKER}', '{_audit_reason("deduplicate")}', TIMESTAMP '{DEFAULT_RUN_TS:%Y-%m-%d %H:%M:%S}'
FROM kept WHERE record_id NOT IN (SELECT record_id FROM winners)
"""


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaning step of the epidemic preset: audited changes and columns touched, busiest first."""
    return cleaning.audit_summary(cleaning_audit_log(spark, data_dir))


AUDIT_SUMMARY_SQL = f"""
SELECT step, CAST(count(*) AS BIGINT) AS n_changes, string_agg(DISTINCT column_name, ', ' ORDER BY column_name) AS columns
FROM ({CLEANING_AUDIT_LOG_SQL}) a GROUP BY step ORDER BY n_changes DESC, step
"""


def replay_audit(raw: DataFrame, audit: DataFrame, clean: DataFrame) -> DataFrame:
    """Replay an audit log on raw rows and compare with the clean table by record id (one row).

    Removal records drop their rows; other records set their cell to the after value (text
    read back as a date or a number), the latest step winning; unaudited date texts are read
    as dates. The comparison counts rows on one side only and cells that differ (NULL equal
    to NULL). Every join is on the unique record id.
    """
    order = {s: i for i, s in enumerate(EPIDEMIC_STEPS)}
    step_no = F.create_map(*[v for s, i in order.items() for v in (F.lit(s), F.lit(i))])
    removed = audit.filter(F.col("after_value") == REMOVED_MARKER).select("record_id").distinct()
    cells = audit.filter(F.col("after_value").isNull() | (F.col("after_value") != REMOVED_MARKER)).withColumn(
        "__step", step_no[F.col("step")]
    )
    columns = ["date", *MEASURES]
    latest = cells.groupBy("record_id").agg(
        *[
            F.max_by(F.struct(F.lit(True).alias("set"), F.col("after_value").alias("v")), F.when(F.col("column_name") == c, F.col("__step"))).alias(
                f"__a_{c}"
            )
            for c in columns
        ]
    )
    kept = raw.join(removed, "record_id", "left_anti")
    replayed = kept.join(latest, "record_id", "left")
    values = {}
    for c in columns:
        after = F.col(f"__a_{c}.v")
        was_set = F.coalesce(F.col(f"__a_{c}.set"), F.lit(False))
        if c == "date":
            values[c] = F.when(was_set, after.cast("date")).otherwise(parse_iso_date(F.col("date")))
        else:
            values[c] = F.when(was_set, after.cast("double")).otherwise(F.col(c))
    replayed = replayed.select("record_id", "iso_code", *[v.alias(k) for k, v in values.items()])
    a = replayed.select(*[F.col(c).alias(f"r_{c}") for c in replayed.columns])
    b = clean.select(*[F.col(c).alias(f"c_{c}") for c in clean.columns])
    both = a.join(b, F.col("r_record_id") == F.col("c_record_id"), "full")
    compared = ["iso_code", *columns]
    differing = sum(
        (
            F.when(
                F.col("r_record_id").isNotNull() & F.col("c_record_id").isNotNull() & ~F.col(f"r_{c}").eqNullSafe(F.col(f"c_{c}")),
                1,
            ).otherwise(0)
            for c in compared
        ),
        F.lit(0),
    )
    counts = both.agg(
        F.count_if(F.col("c_record_id").isNull()).alias("rows_only_in_replay"),
        F.count_if(F.col("r_record_id").isNull()).alias("rows_only_in_clean"),
        F.sum(differing).cast("long").alias("cells_differing"),
    )
    applied = audit.agg(F.count(F.lit(1)).alias("records_applied"))
    merged = applied.unionByName(counts, allowMissingColumns=True)
    one = merged.agg(*[F.max(c).alias(c) for c in merged.columns])
    return one.select(
        F.col("records_applied").cast("long"),
        F.col("rows_only_in_replay").cast("long"),
        F.col("rows_only_in_clean").cast("long"),
        F.coalesce("cells_differing", F.lit(0)).cast("long").alias("cells_differing"),
    )


def audit_replay_check(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the epidemic preset's audit log on the raw rows and compare with its clean table."""
    out_dir = out_dir or job_dir(spark, "audit_replay_check")
    raw = panels.raw(spark, data_dir).select("record_id", "iso_code", "date", *MEASURES)
    clean, audit = _materialise(spark, panels.clean_epidemic_frame(panels.raw(spark, data_dir)), out_dir)
    return replay_audit(raw, audit, clean)


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per audited preset: rows in, rows out, steps run and audit records, one aggregate each."""
    raw = panels.raw(spark, data_dir)
    frames = [panels.clean_locations_frame(raw), panels.clean_epidemic_frame(raw), panels.clean_prevention_frame(raw)]
    out = frames[0].summary()
    for frame in frames[1:]:
        out = out.unionByName(frame.summary())
    return out


_PREVENTION_AUDIT_COUNT_SQL = f"""
WITH r AS (SELECT record_id, iso_code, date AS date_text, {PARSED_DATE} AS d, {nn('people_vaccinated')} AS pv,
                  {nn('new_tests')} AS nt FROM daily_records),
kept AS (SELECT * FROM r WHERE {NOT_AGGREGATE}),
filled AS (SELECT *, CASE WHEN iso_code IS NULL THEN pv ELSE coalesce(pv, last_value(pv IGNORE NULLS) OVER (
                  PARTITION BY iso_code ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) END AS pv2 FROM kept)
SELECT (SELECT count(*) FROM r WHERE starts_with(iso_code, 'AGG_'))
     + (SELECT count(*) FROM kept WHERE date_text IS DISTINCT FROM strftime(d, '%Y-%m-%d'))
     + (SELECT count(*) FROM kept WHERE nt < 0)
     + (SELECT count(*) FROM filled WHERE pv IS NULL AND pv2 IS NOT NULL)
     + (SELECT count(*) FROM filled WHERE pv2 IS NULL)
     + (SELECT count(*) FROM kept WHERE nt IS NULL)
     + (SELECT count(*) - count(DISTINCT (iso_code, d)) FROM kept) AS n
"""

CLEANING_SUMMARY_SQL = f"""
SELECT 'Locations' AS table_name, CAST(count(*) AS BIGINT) AS rows_in,
       CAST((SELECT count(*) FROM ({CLEAN_LOCATIONS}) l) AS BIGINT) AS rows_out, 2 AS steps_run,
       CAST(count(*) - (SELECT count(*) FROM ({CLEAN_LOCATIONS}) l) AS BIGINT) AS audit_records FROM daily_records
UNION ALL
SELECT 'Epidemic_Trend', CAST(count(*) AS BIGINT), CAST((SELECT count(*) FROM ({CLEAN_EPIDEMIC}) e) AS BIGINT), 5,
       CAST((SELECT count(*) FROM ({CLEANING_AUDIT_LOG_SQL}) a) AS BIGINT) FROM daily_records
UNION ALL
SELECT 'Prevention_Measures', CAST(count(*) AS BIGINT), CAST((SELECT count(*) FROM ({CLEAN_PREVENTION}) p) AS BIGINT), 7,
       CAST((SELECT n FROM ({_PREVENTION_AUDIT_COUNT_SQL}) c) AS BIGINT) FROM daily_records
"""


# -- before/after job ---------------------------------------------------------------------------

_QUICK_KEYS = {"Locations": ["iso_code"], "Epidemic_Trend": ["iso_code", "date"], "Prevention_Measures": ["iso_code", "date"]}
_QUICK_FLOWS = {"Locations": [], "Epidemic_Trend": ["new_cases", "new_deaths"], "Prevention_Measures": ["new_tests"]}


def _long_scores(scores: DataFrame, table: str, label: str) -> DataFrame:
    return scores.select(
        F.lit(table).alias("table_name"),
        F.inline(
            F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias(label)) for d in ["completeness", "uniqueness", "validity"]])
        ),
    )


def clean_reconciled_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the three split tables with the audited presets, write them, the audit log, its
    per-step summary and per-table run counts, and compare quick quality scores before and after.
    """
    out_dir = out_dir or job_dir(spark, "clean_reconciled_tables")
    raw = panels.raw(spark, data_dir)
    before = {
        "Locations": panels.locations_table(raw).drop("record_id"),
        "Epidemic_Trend": raw.select(*panels.EPIDEMIC_COLUMNS[1:]),
        "Prevention_Measures": raw.select(*panels.PREVENTION_COLUMNS[1:]),
    }
    frames = {
        "Locations": panels.clean_locations_frame(raw),
        "Epidemic_Trend": panels.clean_epidemic_frame(raw),
        "Prevention_Measures": panels.clean_prevention_frame(raw),
    }
    comparisons, audits, summaries = [], [], []
    for table, frame in frames.items():
        clean, audit = _materialise(spark, frame, out_dir)
        audits.append(audit.withColumn("table_name", F.lit(table)))
        annotated = spark.read.parquet(os.path.join(out_dir, f"_annotated_{table}"))
        summaries.append(AuditedFrame(annotated, table, "record_id", frame.steps).summary())
        keys, flows = _QUICK_KEYS[table], _QUICK_FLOWS[table]
        b = _long_scores(quality.quick_scores(before[table], keys, flows), table, "score_before")
        a = _long_scores(quality.quick_scores(clean.drop("record_id"), keys, flows), table, "score_after")
        comparisons.append(b.join(a, ["table_name", "dimension"]))
    audit_all = audits[0].unionByName(audits[1]).unionByName(audits[2])
    audit_all.write.mode("overwrite").parquet(os.path.join(out_dir, "audit_log"))
    cleaning.audit_summary(spark.read.parquet(os.path.join(out_dir, "audit_log"))).write.mode("overwrite").parquet(
        os.path.join(out_dir, "audit_summary")
    )
    run_counts = summaries[0].unionByName(summaries[1]).unionByName(summaries[2])
    run_counts.write.mode("overwrite").parquet(os.path.join(out_dir, "run_counts"))
    out = comparisons[0].unionByName(comparisons[1]).unionByName(comparisons[2])
    delta = round_half_even(F.col("score_after") - F.col("score_before"), 4)
    return out.select(
        "table_name",
        "dimension",
        "score_before",
        "score_after",
        delta.alias("delta"),
        F.when(delta > 0.001, "up").when(delta < -0.001, "down").otherwise("flat").alias("trend"),
    )


# -- script reconciliation ---------------------------------------------------------------------


def build_reconciled(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Script reconciliation of the epidemic table; all three reconciled tables are written.

    Both panels come out of one pass over the raw rows (``panels.reconciled_panels``); the
    epidemic and prevention tables are written as projections of that staged copy.
    """
    out_dir = out_dir or job_dir(spark, "build_reconciled")
    raw = panels.raw(spark, data_dir)
    _write_parquet(spark, panels.reconciled_locations(raw), os.path.join(out_dir, "Locations"))
    both = _write_parquet(spark, panels.reconciled_panels(raw), os.path.join(out_dir, "_panels"))
    _write_parquet(
        spark,
        both.select("iso_code", "date", "people_vaccinated", "new_tests", "stringency_index"),
        os.path.join(out_dir, "Prevention_Measures"),
    )
    epidemic = both.select("iso_code", "date", "new_cases", "total_cases", "new_deaths", "total_deaths")
    return _write_parquet(spark, epidemic, os.path.join(out_dir, "Epidemic_Trend"))


BUILD_RECONCILED_SQL = f"""
WITH r AS (SELECT record_id, iso_code, {PARSED_DATE} AS date,
                  CASE WHEN coalesce({nn('new_cases')}, 0) < 0 THEN 0.0 ELSE coalesce({nn('new_cases')}, 0.0) END AS nc,
                  CASE WHEN {nn('total_cases')} < 0 THEN 0.0 ELSE {nn('total_cases')} END AS tc,
                  CASE WHEN coalesce({nn('new_deaths')}, 0) < 0 THEN 0.0 ELSE coalesce({nn('new_deaths')}, 0.0) END AS nd,
                  CASE WHEN {nn('total_deaths')} < 0 THEN 0.0 ELSE {nn('total_deaths')} END AS td
           FROM daily_records WHERE {NOT_AGGREGATE}),
f AS (SELECT record_id, iso_code, date, nc, nd,
             coalesce(CASE WHEN iso_code IS NULL THEN tc ELSE coalesce(tc, last_value(tc IGNORE NULLS) OVER w) END, 0.0) AS tc,
             coalesce(CASE WHEN iso_code IS NULL THEN td ELSE coalesce(td, last_value(td IGNORE NULLS) OVER w) END, 0.0) AS td
      FROM r WINDOW w AS (PARTITION BY iso_code ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
k AS (SELECT *, row_number() OVER (PARTITION BY iso_code, date ORDER BY record_id) AS rn FROM f)
SELECT iso_code, date, CAST(round_even(nc, 0) AS BIGINT) AS new_cases, CAST(round_even(tc, 0) AS BIGINT) AS total_cases,
       CAST(round_even(nd, 0) AS BIGINT) AS new_deaths, CAST(round_even(td, 0) AS BIGINT) AS total_deaths
FROM k WHERE rn = 1
"""


def reconciled_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Script entity table: first row per code, without missing codes or names, whole population."""
    return panels.reconciled_locations(panels.raw(spark, data_dir))


RECONCILED_LOCATIONS_SQL = f"""
SELECT iso_code, location, continent, CAST(round_even(coalesce(population, 0), 0) AS BIGINT) AS population,
       population_density, gdp_per_capita, median_age, hospital_beds_per_thousand, human_development_index
FROM ({CLEAN_LOCATIONS}) l WHERE iso_code IS NOT NULL AND location IS NOT NULL
"""


def reconciled_prevention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Script prevention panel: tests clipped and zeroed, vaccinations and stringency carried forward."""
    return panels.reconciled_prevention(panels.raw(spark, data_dir))


RECONCILED_PREVENTION_SQL = f"""
WITH r AS (SELECT record_id, iso_code, {PARSED_DATE} AS date, {nn('people_vaccinated')} AS pv,
                  coalesce(CASE WHEN {nn('new_tests')} < 0 THEN 0.0 ELSE {nn('new_tests')} END, 0.0) AS nt,
                  {nn('stringency_index')} AS si
           FROM daily_records WHERE {NOT_AGGREGATE}),
f AS (SELECT record_id, iso_code, date, nt,
             coalesce(CASE WHEN iso_code IS NULL THEN pv ELSE coalesce(pv, last_value(pv IGNORE NULLS) OVER w) END, 0.0) AS pv,
             coalesce(CASE WHEN iso_code IS NULL THEN si ELSE coalesce(si, last_value(si IGNORE NULLS) OVER w) END, 0.0) AS si
      FROM r WINDOW w AS (PARTITION BY iso_code ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
k AS (SELECT *, row_number() OVER (PARTITION BY iso_code, date ORDER BY record_id) AS rn FROM f)
SELECT iso_code, date, CAST(round_even(pv, 0) AS BIGINT) AS people_vaccinated, CAST(round_even(nt, 0) AS BIGINT) AS new_tests,
       round_even(si * 1000, 0) / 1000 AS stringency_index
FROM k WHERE rn = 1
"""
