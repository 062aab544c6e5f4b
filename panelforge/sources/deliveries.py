"""Folders of delivered files in several formats, read as one table of raw panel rows.

The reader follows from the file type: ``.csv`` for headed text, ``.xlsx`` for workbooks, ``.parquet``.
Columns are matched by name, so files may order them differently or lack some.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.sources.files import CSV_OPTIONS, raw_csv_schema
from panelforge.sources.workbooks import scan_workbooks


def _files(spark: SparkSession, kind: str, suffix: str):
    return spark.read.format(kind).option("pathGlobFilter", f"*{suffix}").option("recursiveFileLookup", "true")


def _as_declared(df: DataFrame, schema: T.StructType) -> DataFrame:
    """The declared columns with their types; an absent one, text that is no number and empty text are NULL."""
    cells = []
    for f in schema.fields:
        cell = F.col(f.name) if f.name in df.columns else F.lit(None)
        typed = F.nullif(cell.cast("string"), F.lit("")) if isinstance(f.dataType, T.StringType) else cell.try_cast(f.dataType)
        cells.append(typed.alias(f.name))
    return df.select(*cells)


def _read_csv(spark: SparkSession, folder: str, schema: T.StructType) -> list[DataFrame]:
    """One frame per header that the files under ``folder`` have."""
    lines = _files(spark, "text", ".csv").load(folder).where("_metadata.file_block_start = 0")
    headers = lines.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.first("value").alias("header"))
    frames = []
    for r in headers.groupBy("header").agg(F.collect_list("file").alias("files")).collect():  # the listing that any read needs
        names = next(csv.reader([r["header"]]))
        text = T.StructType([T.StructField(n, T.StringType()) for n in names])
        frames.append(spark.read.schema(text).options(**CSV_OPTIONS).csv(r["files"]))
    return frames


def _read_workbooks(spark: SparkSession, folder: str, schema: T.StructType) -> list[DataFrame]:
    return [scan_workbooks(spark, folder, schema, parse_dates=False)]


def _read_parquet(spark: SparkSession, folder: str, schema: T.StructType) -> list[DataFrame]:
    found = _files(spark, "binaryFile", ".parquet").load(folder).select("path")
    return [] if found.isEmpty() else [_files(spark, "parquet", ".parquet").option("mergeSchema", "true").load(folder)]


READERS = {".csv": _read_csv, ".xlsx": _read_workbooks, ".parquet": _read_parquet}


def scan_deliveries(spark: SparkSession, folder: str, schema: T.StructType | None = None) -> DataFrame:
    """The rows of all files under ``folder`` with the declared columns, the date as text."""
    schema = schema or raw_csv_schema()
    frames = [frame for read in READERS.values() for frame in read(spark, folder, schema)]
    return reduce(DataFrame.unionByName, [_as_declared(frame, schema) for frame in frames])
