"""Daily new cases from a stream, counting each (code, day) once by its first arrival.

A streaming aggregation keeps, per (code, day), the minimum of (reported_at, record_id,
new_cases): the earliest arrival, ties to the lowest record id. That state lives in Spark's
state store and survives restarts through the checkpoint. Later arrivals for a key, including
revisions, never displace it, and a late first arrival is still counted whenever it comes.

Each micro-batch emits the keys whose first arrival changed; they are written per batch id
(overwrite, so replays are idempotent). Daily totals are then the sum over the latest
first-arrival row of every key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelforge.functions import is_aggregate, nan_to_null, parse_iso_date
from panelforge.streaming.ingest import raw_stream


def first_arrivals(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: per (code, day) the earliest arrival's new cases."""
    rows = stream.select(
        "iso_code",
        parse_iso_date("date").alias("date"),
        "reported_at",
        "record_id",
        nan_to_null("new_cases").alias("new_cases"),
    ).filter(F.col("iso_code").isNotNull() & ~is_aggregate("iso_code") & F.col("date").isNotNull())
    return rows.groupBy("iso_code", "date").agg(
        F.min(F.struct("reported_at", "record_id", "new_cases")).alias("first")
    )


def start_first_arrivals(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain first arrivals from the files arriving in ``source_dir``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(sink_dir, f"batch={batch_id}"))

    writer = (
        first_arrivals(raw_stream(spark, source_dir, files_per_batch))
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def daily_totals(spark: SparkSession, sink_dir: str) -> DataFrame:
    """New cases per day over the first arrival of every key, and the number of keys counted."""
    emitted = spark.read.parquet(sink_dir)
    latest = emitted.groupBy("iso_code", "date").agg(F.min("first").alias("first"))
    return (
        latest.groupBy("date")
        .agg(
            F.coalesce(F.sum("first.new_cases"), F.lit(0.0)).alias("new_cases"),
            F.count(F.lit(1)).alias("n_entities"),
        )
        .orderBy("date")
    )
