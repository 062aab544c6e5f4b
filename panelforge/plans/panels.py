"""The raw panel's derived tables and the cleaning presets every job starts from.

``Locations`` is the entity table (first whole row per code); ``Epidemic_Trend`` and
``Prevention_Measures`` are the two daily panels. The presets are chains of audited steps;
each returns an ``AuditedFrame`` so that callers choose what to materialise: the clean table,
the audit log, or both from one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.functions import is_aggregate, parse_iso_date, round_half_even
from panelforge.operators import scans
from panelforge.operators.cleaning import AuditedFrame, clip_values, zero_fill
from panelforge.sources.raw import (
    EPIDEMIC_MEASURES,
    LOCATION_COLUMNS,
    nan_as_null,
    read_daily_records,
)

EPIDEMIC_COLUMNS = ["record_id", "iso_code", "date", *EPIDEMIC_MEASURES]
PREVENTION_COLUMNS = ["record_id", "iso_code", "date", "people_vaccinated", "new_tests", "stringency_index"]
LOCATION_TABLE_COLUMNS = ["record_id", *LOCATION_COLUMNS]
FLOW_MEASURES = ["new_cases", "new_deaths"]
TOTAL_MEASURES = ["total_cases", "total_deaths"]


def raw(spark: SparkSession, data_dir: str, nan_null: bool = True) -> DataFrame:
    """The raw panel with NaN read as NULL (date still text)."""
    df = read_daily_records(spark, data_dir)
    return nan_as_null(df) if nan_null else df


def without_aggregates(df: DataFrame) -> DataFrame:
    """Rows whose code does not start with the aggregate prefix; NULL codes stay."""
    return df.filter(~is_aggregate("iso_code"))


def parsed(df: DataFrame) -> DataFrame:
    return df.withColumn("date", parse_iso_date("date"))


def epidemic_panel(df: DataFrame) -> DataFrame:
    return df.select(*EPIDEMIC_COLUMNS)


def prevention_panel(df: DataFrame) -> DataFrame:
    return df.select(*PREVENTION_COLUMNS)


def locations_table(df: DataFrame) -> DataFrame:
    """First whole row per code by ``record_id`` (NULL codes form one group)."""
    return scans.first_per_key(df.select(*LOCATION_TABLE_COLUMNS), ["iso_code"], "record_id")


# -- audited presets -----------------------------------------------------------------------


def clean_epidemic_frame(records: DataFrame, audited: bool = True) -> AuditedFrame:
    """Remove aggregates, parse dates, clip the four measures at 0, zero the flows, keep the first row per key.

    Totals keep their NULLs.
    """
    return (
        AuditedFrame.start(epidemic_panel(records), "Epidemic_Trend", audited=audited)
        .remove_aggregates()
        .parse_dates()
        .clip(EPIDEMIC_MEASURES, 0.0)
        .zero_impute(FLOW_MEASURES)
        .deduplicate(["iso_code", "date"], "first")
    )


def clean_prevention_frame(records: DataFrame) -> AuditedFrame:
    """Remove aggregates, parse dates, clip tests, carry vaccinations forward then zero them,
    zero the tests, keep the first row per key. Stringency keeps its NULLs.

    The forward fill runs before deduplication, so a row dropped last may still feed a fill.
    """
    return (
        AuditedFrame.start(prevention_panel(records), "Prevention_Measures")
        .remove_aggregates()
        .parse_dates()
        .clip(["new_tests"], 0.0)
        .forward_fill(["people_vaccinated"])
        .zero_fill_leading(["people_vaccinated"])
        .zero_impute(["new_tests"])
        .deduplicate(["iso_code", "date"], "first")
    )


PANEL_COLUMNS = ["record_id", "iso_code", "date", *EPIDEMIC_MEASURES, "people_vaccinated", "new_tests", "stringency_index"]


def clean_panels_frame(records: DataFrame, audited: bool = True, measures: list[str] | None = None) -> AuditedFrame:
    """Both daily panels cleaned in one pass over the raw rows; with ``measures``, only those of their columns.

    The epidemic and prevention presets touch disjoint columns and remove the same rows
    (aggregates, then all but the first row per key), so one chain with the union of their
    steps yields, column for column, the rows of both presets: one scan and one duplicate
    grouping instead of two, and the two panels need no join to be put side by side.
    """
    wanted = [c for c in PANEL_COLUMNS if measures is None or c in ["record_id", "iso_code", "date", *measures]]
    return (
        AuditedFrame.start(records.select(*wanted), "Daily_Panels", audited=audited)
        .remove_aggregates()
        .parse_dates()
        .clip([*EPIDEMIC_MEASURES, "new_tests"], 0.0)
        .forward_fill(["people_vaccinated"])
        .zero_fill_leading(["people_vaccinated"])
        .zero_impute([*FLOW_MEASURES, "new_tests"])
        .deduplicate(["iso_code", "date"], "first")
    )


def clean_locations_frame(records: DataFrame, audited: bool = True) -> AuditedFrame:
    """Remove aggregates, then keep the first row per code."""
    return (
        AuditedFrame.start(records.select(*LOCATION_TABLE_COLUMNS), "Locations", audited=audited)
        .remove_aggregates()
        .deduplicate(["iso_code"], "first")
    )


# -- unaudited reconciliation, as the batch script does it ------------------------------------


def reconciled_prevention(records: DataFrame) -> DataFrame:
    """Clip and zero tests, forward-fill then zero vaccinations and stringency, first row per key, round."""
    df = parsed(without_aggregates(records)).select(*PREVENTION_COLUMNS)
    df = clip_values(df, ["new_tests"], 0.0)
    df = zero_fill(df, ["new_tests"])
    carried = ["people_vaccinated", "stringency_index"]
    df = scans.forward_fill(df, carried, "iso_code", "record_id").drop(*[f"__filled_{c}" for c in carried])
    df = zero_fill(df, carried)
    first = scans.first_per_key(df, ["iso_code", "date"], "record_id")
    return first.select(
        "iso_code",
        "date",
        F.rint("people_vaccinated").cast("long").alias("people_vaccinated"),
        F.rint("new_tests").cast("long").alias("new_tests"),
        round_half_even("stringency_index", 3).alias("stringency_index"),
    )


def reconciled_panels(records: DataFrame) -> DataFrame:
    """Both reconciled panels from one pass: the union of their steps on disjoint columns.

    Columns: record_id (of the first row per key), iso_code, date, the four epidemic counts,
    people_vaccinated and new_tests as whole numbers, stringency_index to 3 decimals.
    """
    carried = ["total_cases", "total_deaths", "people_vaccinated", "stringency_index"]
    df = parsed(without_aggregates(records)).select(*PANEL_COLUMNS)
    df = clip_values(df, [*EPIDEMIC_MEASURES, "new_tests"], 0.0)
    df = zero_fill(df, [*FLOW_MEASURES, "new_tests"])
    df = scans.forward_fill(df, carried, "iso_code", "record_id").drop(*[f"__filled_{c}" for c in carried])
    df = zero_fill(df, carried)
    first = scans.first_per_key(df, ["iso_code", "date"], "record_id")
    counts = ["new_cases", "total_cases", "new_deaths", "total_deaths", "people_vaccinated", "new_tests"]
    return first.select(
        "record_id",
        "iso_code",
        "date",
        *[F.rint(c).cast("long").alias(c) for c in counts],
        round_half_even("stringency_index", 3).alias("stringency_index"),
    )


def reconciled_locations(records: DataFrame, keep_record_id: bool = False) -> DataFrame:
    """First row per code, then drop rows without code or name; population whole, NULL as 0."""
    first = locations_table(without_aggregates(records))
    kept = first.filter(F.col("iso_code").isNotNull() & F.col("location").isNotNull())
    cols = [
        "iso_code",
        "location",
        "continent",
        F.rint(F.coalesce("population", F.lit(0.0))).cast("long").alias("population"),
        "population_density",
        "gdp_per_capita",
        "median_age",
        "hospital_beds_per_thousand",
        "human_development_index",
    ]
    if keep_record_id:
        cols.insert(0, "record_id")
    return kept.select(*cols)
