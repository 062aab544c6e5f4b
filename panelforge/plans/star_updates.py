"""A star that deliveries update: later rows are merged in, faulty ones taken out, without a rebuild.

The star is a folder of Parquet tables: ``Dim_Location_Context``, ``Dim_Time``, ``Fact_Daily_Trend``, the
``Daily_Panels`` that the fact is computed from, and ``Rows``, the raw rows by load. A delivery touches
only its own entities. Their rows are cleaned again, since a late row can change what later rows carry
forward, and compared with the stored panels. From an entity's first changed day on its fact rows are
computed anew, running maxima starting from the stored ones, and only the months that changed are written.

Keys stay as they are: a known code keeps its ``location_sk``, a day its ``time_sk`` (days before the first
calendar get keys below 1), and new codes continue after the highest key. Fact rows are known by both.
``Rows`` is written last, so a delivery that was stopped half-way is still new to the next attempt, which
brings all tables to the same state.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.operators import warehouse
from panelforge.plans import panels
from panelforge.plans.warehouse_jobs import clean_layer
from panelforge.session import DEFAULT_RUN_TS, job_dir
from panelforge.sources.raw import RAW_SCHEMA

ROW_COLUMNS = list(dict.fromkeys([*panels.LOCATION_TABLE_COLUMNS, *panels.PANEL_COLUMNS, "reported_at"]))
CUMULATIVE = ["total_cases", "total_deaths", "people_vaccinated"]
#: A fact row belongs to the load that last changed one of these.
TRACKED = ["new_cases", "total_cases", "new_deaths", "total_deaths", "people_vaccinated"]
_CLEANED = [c for c in panels.PANEL_COLUMNS if c not in ("record_id", "iso_code", "date")]
_doubles = lambda names: ", ".join(f"{c} double" for c in names)

SCHEMAS = {
    "Rows": T.StructType([*[f for f in RAW_SCHEMA.fields if f.name in ROW_COLUMNS], T.StructField("load_no", T.IntegerType())]),
    "Dim_Location_Context": f"location_sk int, iso_code string, location string, continent string, {_doubles(warehouse.NUMERIC_ATTRIBUTES)}, etl_loaded_at timestamp",
    "Dim_Time": "time_sk int, date date, month string, quarter string, year int, day_of_week int, is_weekend boolean, days_since_start int, etl_loaded_at timestamp",
    "Daily_Panels": f"record_id long, iso_code string, date date, {_doubles(_CLEANED)}, month int",
    "Fact_Daily_Trend": f"location_sk int, time_sk int, {_doubles(warehouse.FACT_MEASURES)}, etl_loaded_at timestamp, load_no int, month int",
}
PARTITIONS = {"Rows": "load_no", "Daily_Panels": "month", "Fact_Daily_Trend": "month"}
#: The order of rows in a file: an entity's days next to each other take less room.
ORDER = {"Daily_Panels": ["month", "iso_code", "date"], "Fact_Daily_Trend": ["month", "location_sk", "time_sk"]}


def _month(day: str) -> Column:
    return (F.year(day) * 100 + F.month(day)).alias("month")


def _differs(columns: list[str], left: str, right: str) -> Column:
    return ~F.struct(*[F.col(f"{left}.{c}") for c in columns]).eqNullSafe(F.struct(*[F.col(f"{right}.{c}") for c in columns]))


@dataclass(frozen=True)
class StarStore:
    """The tables of an updatable star under ``path``."""

    spark: SparkSession
    path: str

    def read(self, name: str) -> DataFrame:
        """A table as stored; empty before the first load."""
        try:
            return self.spark.read.schema(SCHEMAS[name]).parquet(os.path.join(self.path, name))
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            # with this limit the planner knows that there are no rows, so joins with them move no data
            return self.spark.createDataFrame([], SCHEMAS[name]).limit(0)

    def write(self, name: str, rows: DataFrame, whole: bool = True) -> None:
        """Replace a table, or with ``whole=False`` only the partitions that ``rows`` has."""
        rows = rows.select(*self.read(name).columns)
        if name in ORDER:
            rows = rows.sortWithinPartitions(*ORDER[name])
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static" if whole else "dynamic")
        if name in PARTITIONS:
            writer = writer.partitionBy(PARTITIONS[name])
        writer.parquet(os.path.join(self.path, name))

    def replace(self, name: str, rows: DataFrame, partitions: list[int], folder: str) -> None:
        """Bring the given partitions of a table to the state that ``rows`` give, which may be read from that table.

        Overwritten files go only once the new ones are complete. That leaves partitions alone that get no
        rows, so if there are any, the whole table is written anew from a copy.
        """
        if not partitions:
            return
        key = PARTITIONS[name]
        part = rows.where(F.col(key).isin(partitions))
        if part.select(key).distinct().count() == len(partitions):
            self.write(name, part, whole=False)
        else:
            self.write(name, _written(rows, os.path.join(folder, f"all_{name}")))


def add_delivery(store: StarStore, rows: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS) -> int:
    """Merge raw panel rows into the star; returns the number of the load that holds them.

    Rows that an earlier load brought are left out by their ``record_id``. So a delivery may come twice:
    the second time changes nothing.
    """
    known = store.read("Rows")
    folder = job_dir(store.spark, "star_delivery")
    fresh = panels.without_aggregates(rows).select(*ROW_COLUMNS).join(known.select("record_id"), "record_id", "left_anti")
    fresh = _written(fresh, os.path.join(folder, "fresh"))
    last = known.agg(F.max("load_no")).first()[0] or 0
    if fresh.isEmpty():
        return last
    _refresh(store, known.drop("load_no").unionByName(fresh), fresh, last + 1, run_ts, folder)
    store.write("Rows", fresh.withColumn("load_no", F.lit(last + 1)), whole=False)
    return last + 1


def withdraw_rows(store: StarStore, faulty: Column, run_ts: dt.datetime = DEFAULT_RUN_TS) -> int:
    """Take the raw rows that meet a condition back out of the star; returns how many there were.

    The measures become those of a star that never had the rows. Codes left without rows stay in the
    location dimension, so all keys keep their meaning.
    """
    folder = job_dir(store.spark, "star_withdrawal")
    known = store.read("Rows")
    gone = _written(known.where(faulty), os.path.join(folder, "gone"))
    n = gone.count()
    if n:
        kept = known.where(~F.coalesce(faulty, F.lit(False)))
        _refresh(store, kept.drop("load_no"), gone.drop("load_no"), known.agg(F.max("load_no")).first()[0] + 1, run_ts, folder)
        store.replace("Rows", kept, [r[0] for r in gone.select("load_no").distinct().collect()], folder)
    return n


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _locations(store: StarStore, locations: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The location dimension with the touched entities' attributes as they are now, and new codes at its end."""
    stored = store.read("Dim_Location_Context")
    keys = stored.select("iso_code", F.col("location_sk").alias("known_sk"))
    top = stored.agg(F.max("location_sk")).first()[0] or 0
    now = warehouse.dim_location(locations, run_ts)
    again = now.join(keys, "iso_code").withColumn("location_sk", F.col("known_sk")).select(*now.columns)
    new = warehouse.dim_location(locations.join(keys, "iso_code", "left_anti"), run_ts).withColumn("location_sk", F.col("location_sk") + top)
    return stored.join(now.select("iso_code"), "iso_code", "left_anti").select(*now.columns).unionByName(again).unionByName(new)


def _calendar(store: StarStore, rows: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The calendar stretched to the rows' dates; days keep their keys."""
    stored = store.read("Dim_Time")
    days = warehouse.dim_time(stored.select("date").unionByName(panels.parsed(rows).select("date")), run_ts)
    first = stored.where("time_sk = 1").select(F.col("date").alias("first")).first()
    return days if first is None else days.withColumn("time_sk", F.datediff("date", F.lit(first[0])) + 1)


def _refresh(store: StarStore, rows: DataFrame, delivery: DataFrame, load_no: int, run_ts: dt.datetime, folder: str) -> None:
    """Bring dimensions, panels and fact to the state that ``rows`` give, where ``delivery`` touches them."""
    touched = _written(delivery.where("iso_code IS NOT NULL").select("iso_code").distinct(), os.path.join(folder, "touched"))
    panel, locations = clean_layer(rows.join(touched, "iso_code", "left_semi"), os.path.join(folder, "clean"))
    old_places = _written(store.read("Dim_Location_Context"), os.path.join(folder, "old_places"))
    places = _written(_locations(store, locations, run_ts), os.path.join(folder, "places"))
    days = _written(_calendar(store, delivery, run_ts), os.path.join(folder, "days"))

    # each touched entity's first day that reads otherwise now; all its days if its population does
    panel = panel.where("date IS NOT NULL").withColumn("month", _month("date"))
    stored_panel = store.read("Daily_Panels")
    both = panel.alias("new").join(stored_panel.join(touched, "iso_code", "left_semi").alias("old"), ["iso_code", "date"], "full")
    changed_days = _written(both.where(_differs(["month", *_CLEANED], "new", "old")).select("iso_code", "date"), os.path.join(folder, "changed_days"))
    resized = places.alias("new").join(old_places.alias("old"), "iso_code").where(_differs(["population"], "new", "old"))
    since = changed_days.unionByName(resized.select("iso_code", F.expr("DATE '0001-01-01'").alias("date"))).groupBy("iso_code").agg(F.min("date").alias("since"))
    since = _written(since.join(places.select("iso_code", "location_sk", F.col("population").alias("__pop")), "iso_code"), os.path.join(folder, "since"))

    # running maxima go on from the stored rows before that day
    fact = store.read("Fact_Daily_Trend")
    dated = fact.join(days.select("time_sk", "date"), "time_sk").join(since.select("location_sk", "since"), "location_sk", "left")
    reached = dated.where("date < since").groupBy("location_sk").agg(*[F.max(c).alias(f"reached_{c}") for c in CUMULATIVE])
    keyed = panel.join(since, "iso_code").where("date >= since").join(days.select("date", "time_sk"), "date", "left").join(reached, "location_sk", "left")
    keyed = keyed.withColumns({c: F.when(F.col(c).isNotNull(), F.greatest(c, f"reached_{c}")) for c in CUMULATIVE})
    made = warehouse.fact_enriched(keyed, run_ts, numbered=False).drop("__repairs")

    replaced = dated.where("date >= since").select(*fact.columns)
    met = made.alias("new").join(replaced.alias("old"), ["location_sk", "time_sk"], "full")
    gone = F.col("new.etl_loaded_at").isNull()
    same = F.col("old.load_no").isNotNull() & ~_differs(TRACKED, "new", "old")
    news = met.select(
        "location_sk", "time_sk", *[F.col(f"new.{c}").alias(c) for c in [*warehouse.FACT_MEASURES, "etl_loaded_at"]],
        F.when(same, F.col("old.load_no")).otherwise(load_no).alias("load_no"), gone.alias("gone"),
        (gone | F.col("old.load_no").isNull() | _differs(warehouse.FACT_MEASURES, "new", "old")).alias("changed"),
    )
    news = _written(news.join(days.select("time_sk", _month("date")), "time_sk", "left"), os.path.join(folder, "news"))
    keys = [("location_sk", places), ("time_sk", days)]
    warehouse.assert_no_missing_keys(warehouse.orphan_keys(news.where("NOT gone"), keys))

    # months of the calendar, so a short list
    by_fact = [r[0] for r in news.where("changed").select("month").distinct().collect()]
    by_panel = [r[0] for r in changed_days.select(_month("date")).distinct().collect()]
    other = dated.where("since IS NULL OR date < since").select(*fact.columns)
    store.write("Dim_Location_Context", places)
    store.write("Dim_Time", days)
    store.replace("Fact_Daily_Trend", other.unionByName(news.where("NOT gone").select(*fact.columns)), by_fact, folder)
    store.replace("Daily_Panels", stored_panel.join(touched, "iso_code", "left_anti").unionByName(panel), by_panel, folder)


def star_rows(store: StarStore) -> DataFrame:
    """The fact with its codes and days: tracked measures, and the load that last changed one of them."""
    fact = store.read("Fact_Daily_Trend").join(store.read("Dim_Location_Context").select("location_sk", "iso_code"), "location_sk")
    return fact.join(store.read("Dim_Time").select("time_sk", "date"), "time_sk").select("iso_code", "date", "location_sk", *TRACKED, "load_no")
