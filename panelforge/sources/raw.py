"""The raw daily panel: its declared schema, readers and the normalised ingest.

The panel is read with a declared schema, never inferred. ``record_id`` (the export's line
number) is the stable row identity: "first", "last", fill order and audit row numbers all
follow it, so no operator depends on the physical order of rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.functions import nan_to_null, parse_iso_date

_D = T.DoubleType()
_S = T.StringType()

RAW_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType(), False),
        T.StructField("iso_code", _S),
        T.StructField("continent", _S),
        T.StructField("location", _S),
        T.StructField("date", _S),
        T.StructField("reported_at", T.TimestampNTZType()),
        *[
            T.StructField(name, _D)
            for name in (
                "population",
                "population_density",
                "median_age",
                "aged_65_older",
                "gdp_per_capita",
                "extreme_poverty",
                "cardiovasc_death_rate",
                "diabetes_prevalence",
                "life_expectancy",
                "hospital_beds_per_thousand",
                "human_development_index",
                "new_cases",
                "new_deaths",
                "total_cases",
                "total_deaths",
                "new_cases_per_million",
                "new_deaths_per_million",
                "new_tests",
                "total_tests",
                "positive_rate",
            )
        ],
        T.StructField("tests_units", _S),
        *[
            T.StructField(name, _D)
            for name in (
                "reproduction_rate",
                "icu_patients",
                "hosp_patients",
                "new_vaccinations",
                "total_vaccinations",
                "people_vaccinated",
                "people_fully_vaccinated",
                "total_boosters",
                "people_vaccinated_per_hundred",
                "people_fully_vaccinated_per_hundred",
                "stringency_index",
            )
        ],
        T.StructField("notes", _S),
    ]
)

# Entity attributes, as the entity (Locations) table keeps them.
LOCATION_COLUMNS = [
    "iso_code",
    "continent",
    "location",
    "population",
    "population_density",
    "median_age",
    "gdp_per_capita",
    "hospital_beds_per_thousand",
    "human_development_index",
]
EPIDEMIC_MEASURES = ["new_cases", "total_cases", "new_deaths", "total_deaths"]
PREVENTION_MEASURES = ["people_vaccinated", "new_tests", "stringency_index"]

# The seventeen columns the warehouse is built from, in the ingest's output order.
WAREHOUSE_COLUMNS = [
    "iso_code",
    "location",
    "continent",
    "population",
    "population_density",
    "gdp_per_capita",
    "median_age",
    "hospital_beds_per_thousand",
    "human_development_index",
    "date",
    "new_cases",
    "new_deaths",
    "total_cases",
    "total_deaths",
    "new_tests",
    "people_vaccinated",
    "stringency_index",
]

MEASURE_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("measure", _S, False),
        T.StructField("source_table", _S, False),
        T.StructField("measure_kind", _S, False),
        T.StructField("additivity", _S, False),
        T.StructField("unit", _S, False),
        T.StructField("per_capita_base", _D),
        T.StructField("in_fact", T.BooleanType(), False),
        T.StructField("description", _S),
    ]
)

HIERARCHY_SCHEMA = T.StructType(
    [
        T.StructField("hierarchy", _S, False),
        T.StructField("level_no", T.IntegerType(), False),
        T.StructField("level_name", _S, False),
        T.StructField("column_name", _S, False),
        T.StructField("parent_level_no", T.IntegerType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_daily_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw panel exactly as stored (date as text, NaN kept), with the declared schema."""
    return spark.read.schema(RAW_SCHEMA).parquet(table_path(data_dir, "daily_records"))


def read_measure_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(MEASURE_CATALOG_SCHEMA).parquet(table_path(data_dir, "measure_catalog"))


def read_hierarchy_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hierarchy levels; repeated copies of a level collapse to one row."""
    levels = spark.read.schema(HIERARCHY_SCHEMA).parquet(table_path(data_dir, "hierarchy_levels"))
    return levels.dropDuplicates(["hierarchy", "level_no"])


def nan_as_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in the given (default: all) double columns."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    targets = [c for c in (columns or doubles) if c in doubles]
    return df.withColumns({c: nan_to_null(c) for c in targets}) if targets else df


def with_parsed_date(df: DataFrame, column: str = "date") -> DataFrame:
    """Replace the text date by a ``DateType`` column; texts naming no real day become NULL."""
    return df.withColumn(column, parse_iso_date(column))


def normalised_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with NaN read as NULL and the date parsed; all columns kept."""
    return with_parsed_date(nan_as_null(read_daily_records(spark, data_dir)))


def select_existing(df: DataFrame, columns: list[str]) -> DataFrame:
    """Project the requested columns that exist, in the requested order; absent ones are skipped."""
    present = set(df.columns)
    return df.select(*[c for c in columns if c in present])


def ingest_raw_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw panel file and keep the warehouse columns, normalised.

    The file's column list (from its footer, no data is read) decides which requested columns
    exist; those are read with their declared types. Text columns are kept exactly as stored,
    NaN becomes NULL and the date text is parsed leniently (a bad value gives NULL, never an
    error).
    """
    present = set(spark.read.parquet(path).schema.names)
    wanted = ["record_id", *WAREHOUSE_COLUMNS]
    declared = T.StructType([f for f in RAW_SCHEMA.fields if f.name in present])
    frame = spark.read.schema(declared).parquet(path)
    frame = select_existing(frame, wanted)
    frame = nan_as_null(frame)
    if "date" in frame.columns:
        frame = with_parsed_date(frame)
    return frame


# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
_PLAIN_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def coerce_number(c: str) -> "F.Column":
    """Text to double when it is a plain decimal number; junk, ``nan`` or empty text gives NULL."""
    col = F.col(c)
    return F.when(col.rlike(_PLAIN_NUMBER), col.try_cast("double"))


def coerce_types(df: DataFrame, numeric: list[str], text: list[str], row_id: str = "record_id") -> DataFrame:
    """Text-typed raw columns as numbers and labels; a value that is not a number becomes NULL."""
    return df.select(
        row_id,
        *[F.col(c).cast("string").alias(c) for c in text],
        *[coerce_number(c).alias(c) for c in numeric],
    )
