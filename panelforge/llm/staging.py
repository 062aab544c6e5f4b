"""Intermediate results written to the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelforge.session import job_dir


def staged(rows: DataFrame, job: str) -> DataFrame:
    """Write rows as Parquet under the shared folder and read them back, which cuts the lineage.

    A later stage then survives the loss of an executor without running the earlier ones again.
    """
    spark = rows.sparkSession
    path = job_dir(spark, job)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
