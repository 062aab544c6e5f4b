"""Jobs over the daily panel that analysts run: revisions, attribute history, incidence, spikes, and accuracy.

Unless a job says otherwise, it reads the panel without aggregates, rows without a code, and rows whose
date names no real day; NaN counts as missing.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.functions import CONTINENTS
from panelforge.operators import history, scans
from panelforge.plans import panels, warehouse_jobs
from panelforge.plans.sql import CLEAN_EPIDEMIC, DIM_LOCATION, NOT_AGGREGATE, PARSED_DATE, nn
from panelforge.sources.raw import EPIDEMIC_MEASURES

_WHITE_SPACE = r"\p{IsWhite_Space}+"


def entity_days(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """All usable rows with the asked columns: a code that is no aggregate, and a real day."""
    rows = panels.parsed(panels.without_aggregates(panels.raw(spark, data_dir))).select("record_id", "iso_code", "date", *columns)
    return rows.where(F.col("iso_code").isNotNull() & F.col("date").isNotNull())


def trimmed(c: str) -> Column:
    """Text without white space at its ends, of whatever kind Unicode knows."""
    return F.regexp_replace(c, rf"^{_WHITE_SPACE}|{_WHITE_SPACE}\z", "")


def known_continent(c: str = "continent") -> Column:
    """The continent's usual spelling, found whatever its case and outer white space; NULL for other labels."""
    label = F.lower(trimmed(c))
    return F.coalesce(*[F.when(label == name.lower(), name) for name in CONTINENTS])


_USABLE = f"SELECT * REPLACE ({PARSED_DATE} AS date) FROM daily_records WHERE {NOT_AGGREGATE} AND iso_code IS NOT NULL AND {PARSED_DATE} IS NOT NULL"


# -- revisions ---------------------------------------------------------------------------------


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published version of an entity's day with the period in which it was the latest.

    Analyses can so be repeated on what was known at any moment. Rows that repeat the version
    before them start none; a value that comes back does.
    """
    keys = ["iso_code", "date"]
    rows = entity_days(spark, data_dir, ["reported_at", *EPIDEMIC_MEASURES])
    latest = scans.first_per_key(rows, [*keys, "reported_at"], "record_id", keep="last").drop("record_id")
    month = F.date_trunc("month", F.col("reported_at"))
    versions = history.changed_rows(latest, keys, "reported_at", EPIDEMIC_MEASURES, month)
    found = history.with_validity(versions, keys, "reported_at", month)
    return found.select(*keys, "version_no", F.col("reported_at").alias("valid_from"), "valid_to", *EPIDEMIC_MEASURES)


_MEASURES = ", ".join(EPIDEMIC_MEASURES)
REVISION_HISTORY_SQL = f"""
WITH r AS (SELECT record_id, iso_code, date, reported_at, {", ".join(f"{nn(c)} AS {c}" for c in EPIDEMIC_MEASURES)} FROM ({_USABLE}) u),
l AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY iso_code, date, reported_at ORDER BY record_id DESC) = 1),
p AS (SELECT *, row_number() OVER w AS pos, {", ".join(f"lag({c}) OVER w AS b{i}" for i, c in enumerate(EPIDEMIC_MEASURES))}
      FROM l WINDOW w AS (PARTITION BY iso_code, date ORDER BY reported_at)),
v AS (SELECT * FROM p WHERE pos = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM b{i}" for i, c in enumerate(EPIDEMIC_MEASURES))})
SELECT iso_code, date, CAST(row_number() OVER w AS INTEGER) AS version_no, reported_at AS valid_from,
       lead(reported_at) OVER w AS valid_to, {_MEASURES}
FROM v WINDOW w AS (PARTITION BY iso_code, date ORDER BY reported_at)
"""


# -- attributes that change --------------------------------------------------------------------

HISTORY_ATTRIBUTES = ["population", "population_density", "median_age", "gdp_per_capita", "hospital_beds_per_thousand", "human_development_index"]


def location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location dimension with history: the context attributes of each entity and the days they applied."""
    rows = entity_days(spark, data_dir, HISTORY_ATTRIBUTES)
    days = scans.first_per_key(rows, ["iso_code", "date"], "record_id")
    return history.attribute_versions(days, "iso_code", "date", HISTORY_ATTRIBUTES)


_CARRIED = ", ".join(
    f"last_value({nn(c)} IGNORE NULLS) OVER (PARTITION BY iso_code ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {c}"
    for c in HISTORY_ATTRIBUTES
)
LOCATION_HISTORY_SQL = f"""
WITH d AS (SELECT * FROM ({_USABLE}) u QUALIFY row_number() OVER (PARTITION BY iso_code, date ORDER BY record_id) = 1),
k AS (SELECT iso_code, date, {_CARRIED} FROM d),
p AS (SELECT *, row_number() OVER w AS pos, {", ".join(f"lag({c}) OVER w AS b{i}" for i, c in enumerate(HISTORY_ATTRIBUTES))}
      FROM k WINDOW w AS (PARTITION BY iso_code ORDER BY date)),
v AS (SELECT * FROM p WHERE pos = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM b{i}" for i, c in enumerate(HISTORY_ATTRIBUTES))})
SELECT iso_code, CAST(row_number() OVER w AS INTEGER) AS version_no, date AS valid_from, lead(date) OVER w - 1 AS valid_to,
       {", ".join(HISTORY_ATTRIBUTES)}
FROM v WINDOW w AS (PARTITION BY iso_code ORDER BY date)
"""


# -- curves ------------------------------------------------------------------------------------


def rolling_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases of the last seven days per 100,000 people, and their growth over the week before.

    The frames are calendar days, not rows: a gap in a series brings in no older days.
    """
    star = warehouse_jobs.build_star(spark, data_dir, numbered=False, measures=["new_cases"])
    place = star["Dim_Location_Context"].select("location_sk", "iso_code", "population")
    day = star["Dim_Time"].select("time_sk", "date")
    series = Window.partitionBy("location_sk").orderBy("time_sk")  # one row per day at most
    week, earlier = series.rangeBetween(-6, 0), series.rangeBetween(-13, -7)
    cases = F.coalesce("new_cases", F.lit(0.0))
    rows = star["Fact_Daily_Trend"].select(
        "location_sk", "time_sk", F.sum(cases).over(week).alias("cases_7d"), F.count("*").over(week).cast("int").alias("days_reported"), F.sum(cases).over(earlier).alias("before")
    )
    return rows.join(place, "location_sk").join(day, "time_sk").select(
        "iso_code",
        "date",
        "cases_7d",
        "days_reported",
        (F.try_divide("cases_7d", "population") * 100_000).alias("incidence_7d"),
        F.try_divide("cases_7d", "before").alias("growth"),
    )


ROLLING_INCIDENCE_SQL = f"""
WITH f AS (SELECT e.iso_code, e.date, e.new_cases, l.population FROM ({CLEAN_EPIDEMIC}) e JOIN ({DIM_LOCATION}) l ON e.iso_code = l.iso_code WHERE e.date IS NOT NULL),
s AS (SELECT a.iso_code, a.date, a.population, sum(b.new_cases) FILTER (WHERE a.date - b.date < 7) AS cases_7d,
             CAST(count(*) FILTER (WHERE a.date - b.date < 7) AS INTEGER) AS days_reported, sum(b.new_cases) FILTER (WHERE a.date - b.date >= 7) AS before
      FROM f a JOIN f b ON a.iso_code = b.iso_code AND b.date BETWEEN a.date - 13 AND a.date GROUP BY ALL)
SELECT iso_code, date, cases_7d, days_reported, cases_7d / nullif(population, 0) * 100000 AS incidence_7d, cases_7d / nullif(before, 0) AS growth FROM s
"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of days that an entity never reported between two that it did, and the cases hidden in them.

    No row exists for such a day, so completeness scores can't see it. The hidden cases are what the
    cumulative count rose by over the gap, without the flow of the day that ended it.
    """
    days = scans.first_per_key(entity_days(spark, data_dir, ["new_cases", "total_cases"]), ["iso_code", "date"], "record_id")
    series = Window.partitionBy("iso_code").orderBy("date")  # one row per day at most
    rows = days.withColumns({"last_day": F.lag("date").over(series), "last_total": F.lag("total_cases").over(series)})
    return rows.where(F.datediff("date", "last_day") > 1).select(
        "iso_code",
        F.date_add("last_day", 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (F.datediff("date", "last_day") - 1).alias("missing_days"),
        (F.col("total_cases") - F.col("new_cases") - F.col("last_total")).alias("unreported_cases"),
    )


REPORTING_GAPS_SQL = f"""
WITH d AS (SELECT iso_code, date, {nn('new_cases')} AS new_cases, {nn('total_cases')} AS total_cases FROM ({_USABLE}) u
           QUALIFY row_number() OVER (PARTITION BY iso_code, date ORDER BY record_id) = 1),
n AS (SELECT a.iso_code, a.date AS before, min(b.date) AS after FROM d a JOIN d b ON a.iso_code = b.iso_code AND b.date > a.date GROUP BY ALL)
SELECT n.iso_code, n.before + 1 AS gap_start, n.after - 1 AS gap_end, CAST(n.after - n.before - 1 AS INTEGER) AS missing_days,
       b.total_cases - b.new_cases - a.total_cases AS unreported_cases
FROM n JOIN d a ON a.iso_code = n.iso_code AND a.date = n.before JOIN d b ON b.iso_code = n.iso_code AND b.date = n.after WHERE n.after - n.before > 1
"""


SPIKE_DAYS, SPIKE_SCORE = 28, 3.5


def _middle(values: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Median of the first ``n`` values of each row, the others being NaN: the middle one, or the mean of the two."""
    ordered, row = np.sort(values, axis=1), np.arange(len(values))
    return (ordered[row, (n - 1) // 2] + ordered[row, n // 2]) / 2


def neighbourhood_medians(series: pd.DataFrame, days: int, block: int = 4096) -> pd.DataFrame:
    """One entity's counts with the median of those up to ``days`` days away, and the median distance from it.

    ``series`` has one row per day at most. Blocks of rows keep the memory small for any length.
    """
    series = series.sort_values("day", ignore_index=True)
    day, cases = series["day"].to_numpy(), series["new_cases"].to_numpy()
    first = np.searchsorted(day, day - days)
    n = np.searchsorted(day, day + days, side="right") - first
    slots, medians, mads = np.arange(2 * days + 1), [], []
    for at in range(0, len(day), block):
        start, size = first[at : at + block, None], n[at : at + block]
        around = np.where(slots < size[:, None], cases[np.minimum(start + slots, len(day) - 1)], np.nan)
        medians.append(_middle(around, size))
        mads.append(_middle(np.abs(around - medians[-1][:, None]), size))
    return series.drop(columns="day").assign(median_cases=np.concatenate(medians), mad=np.concatenate(mads))


def local_spike_screen(spark: SparkSession, data_dir: str, days: int = SPIKE_DAYS, score: float = SPIKE_SCORE) -> DataFrame:
    """Case counts far off the surrounding weeks of their own entity: backlogs and corrections, not waves.

    The modified z-score sets a count's distance from the median of its neighbourhood against the median
    of such distances. Both medians are exact: a neighbourhood holds 2 x ``days`` + 1 values at most.
    """
    rows = scans.first_per_key(entity_days(spark, data_dir, ["new_cases"]), ["iso_code", "date"], "record_id").where("new_cases IS NOT NULL")
    series = rows.select("record_id", "iso_code", "date", "new_cases", F.unix_date("date").alias("day")).groupBy("iso_code")
    middle = series.applyInPandas(
        lambda pdf: neighbourhood_medians(pdf, days), "record_id long, iso_code string, date date, new_cases double, median_cases double, mad double"
    )
    scored = middle.withColumn("modified_z", F.try_divide(F.lit(0.6745) * (F.col("new_cases") - F.col("median_cases")), "mad"))
    return scored.where(F.abs("modified_z") > score).select("record_id", "iso_code", "date", "new_cases", "median_cases", "mad", "modified_z")


LOCAL_SPIKE_SCREEN_SQL = f"""
WITH d AS (SELECT record_id, iso_code, date, {nn('new_cases')} AS new_cases FROM ({_USABLE}) u
           QUALIFY row_number() OVER (PARTITION BY iso_code, date ORDER BY record_id) = 1),
r AS (SELECT * FROM d WHERE new_cases IS NOT NULL),
m AS (SELECT a.record_id, a.iso_code, a.date, a.new_cases, median(b.new_cases) AS median_cases
      FROM r a JOIN r b ON a.iso_code = b.iso_code AND b.date BETWEEN a.date - {SPIKE_DAYS} AND a.date + {SPIKE_DAYS} GROUP BY ALL),
s AS (SELECT m.*, median(abs(b.new_cases - m.median_cases)) AS mad
      FROM m JOIN r b ON m.iso_code = b.iso_code AND b.date BETWEEN m.date - {SPIKE_DAYS} AND m.date + {SPIKE_DAYS} GROUP BY ALL)
SELECT *, 0.6745 * (new_cases - median_cases) / mad AS modified_z FROM s WHERE mad <> 0 AND abs(0.6745 * (new_cases - median_cases) / mad) > {SPIKE_SCORE}
"""


# -- accuracy and master data ------------------------------------------------------------------

#: Published aggregates with a member list: the world and the continents.
PUBLISHED = {
    "AGG_WLD": None, "AGG_AFR": "Africa", "AGG_ASI": "Asia", "AGG_EUR": "Europe", "AGG_NAM": "North America", "AGG_SAM": "South America", "AGG_OCE": "Oceania",
}


def aggregate_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published world and continent figures beside the sum of their nations, day by day.

    Nations without a known continent count for the world only; subnational areas never count.
    """
    rows = panels.parsed(panels.raw(spark, data_dir)).select("record_id", "iso_code", "date", "continent", "new_cases")
    rows = rows.where(F.col("date").isNotNull() & (F.col("iso_code").isin(*PUBLISHED) | F.col("iso_code").rlike(r"^[A-Z]{3}\z")))
    days = scans.first_per_key(rows, ["iso_code", "date"], "record_id")
    nations = days.where(~F.col("iso_code").isin(*PUBLISHED)).groupBy("date", known_continent().alias("part"))
    parts = nations.agg(F.sum("new_cases").alias("cases"), F.count("new_cases").alias("n"))
    # each part counts for itself and for the world, whose part is ''
    whole = parts.select("date", F.explode(F.array(F.lit(""), "part")).alias("part"), "cases", "n").where("part IS NOT NULL")
    members = whole.groupBy("date", "part").agg(F.sum("cases").alias("member_cases"), F.sum("n").alias("n_members"))
    part = F.coalesce(*[F.when(F.col("iso_code") == code, name or "") for code, name in PUBLISHED.items()])
    published = days.where(F.col("iso_code").isin(*PUBLISHED)).select("iso_code", "date", part.alias("part"), F.col("new_cases").alias("published_cases"))
    return published.join(members, ["date", "part"], "left").select(
        "iso_code", "date", "published_cases", "member_cases", F.coalesce("n_members", F.lit(0)).alias("n_members"), (F.col("published_cases") - F.col("member_cases")).alias("gap")
    )


_MEMBER_OF = " ".join(f"WHEN '{code}' THEN '{name}'" for code, name in PUBLISHED.items() if name)
AGGREGATE_RECONCILIATION_SQL = f"""
WITH d AS (SELECT iso_code, {PARSED_DATE} AS day, lower(trim(continent)) AS part, {nn('new_cases')} AS cases FROM daily_records
           WHERE {PARSED_DATE} IS NOT NULL QUALIFY row_number() OVER (PARTITION BY iso_code, {PARSED_DATE} ORDER BY record_id) = 1),
a AS (SELECT *, CASE iso_code {_MEMBER_OF} END AS whole FROM d WHERE iso_code IN ({", ".join(f"'{c}'" for c in PUBLISHED)})),
n AS (SELECT * FROM d WHERE regexp_full_match(iso_code, '[A-Z]{{3}}'))
SELECT a.iso_code, a.day AS date, a.cases AS published_cases, sum(n.cases) AS member_cases, count(n.cases) AS n_members, a.cases - sum(n.cases) AS gap
FROM a LEFT JOIN n ON n.day = a.day AND (a.whole IS NULL OR n.part = lower(a.whole)) GROUP BY a.iso_code, a.day, a.cases
"""


def conform_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """One master row per entity, with spellings that differ only in case or outer white space merged.

    An entity's name and continent are its most frequent ones. Rows are counted per spelling first, so a
    much repeated entity reaches the next step as a few rows.
    """
    small = "abcdefghijklmnopqrstuvwxyz"
    rows = panels.raw(spark, data_dir, nan_null=False).select(
        F.translate(trimmed("iso_code"), small, small.upper()).alias("code"), "iso_code", F.nullif(trimmed("location"), F.lit("")).alias("location"), known_continent().alias("continent")
    )
    rows = rows.where((F.col("code") != "") & ~F.col("code").startswith("AGG_"))
    counted = rows.groupBy("code", "iso_code", "location", "continent").agg(F.count("*").alias("n"))
    kinds = ["iso_code", "location", "continent"]
    values = counted.select("code", "n", F.inline(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("value")) for k in kinds])))
    totals = values.groupBy("code", "kind", "value").agg(F.sum("n").alias("n"))

    def commonest(kind: str) -> Column:
        chosen = F.when((F.col("kind") == kind) & F.col("value").isNotNull(), F.struct(-F.col("n"), F.col("value").alias("value")))
        return F.min(chosen)["value"].alias(kind)

    spelling = F.when(F.col("kind") == "iso_code", F.col("n"))
    found = totals.groupBy("code").agg(commonest("location"), commonest("continent"), F.sum(spelling).alias("n_rows"), F.count(spelling).alias("n_spellings"))
    return found.withColumnRenamed("code", "iso_code")


CONFORM_ENTITIES_SQL = f"""
WITH r AS (SELECT regexp_replace(upper(iso_code), '^\\s+|\\s+$', '', 'g') AS code, iso_code, nullif(regexp_replace(location, '^\\s+|\\s+$', '', 'g'), '') AS location,
                  CASE lower(trim(continent)) {" ".join(f"WHEN '{c.lower()}' THEN '{c}'" for c in CONTINENTS)} END AS continent
           FROM daily_records),
e AS (SELECT * FROM r WHERE code <> '' AND NOT starts_with(code, 'AGG_')),
l AS (SELECT code, location FROM e WHERE location IS NOT NULL GROUP BY code, location QUALIFY row_number() OVER (PARTITION BY code ORDER BY count(*) DESC, location) = 1),
c AS (SELECT code, continent FROM e WHERE continent IS NOT NULL GROUP BY code, continent QUALIFY row_number() OVER (PARTITION BY code ORDER BY count(*) DESC, continent) = 1)
SELECT e.code AS iso_code, any_value(l.location) AS location, any_value(c.continent) AS continent, count(*) AS n_rows, count(DISTINCT e.iso_code) AS n_spellings
FROM e LEFT JOIN l ON e.code = l.code LEFT JOIN c ON e.code = c.code GROUP BY e.code
"""
