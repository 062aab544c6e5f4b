"""Continuous ingestion of raw panel files with validation and a quarantine.

Each micro-batch is split by the code and date rules: valid rows go to the clean sink, the
rest to the quarantine with the names of the rules they failed. Both sinks are written per
batch id with an overwrite, so a batch replayed after a restart replaces its own earlier
output instead of duplicating it; the checkpoint records which batches are committed, so no
file is skipped or read twice. Rows are never dropped for arriving late.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelforge.functions import parse_iso_date
from panelforge.operators import rules
from panelforge.sources.raw import RAW_SCHEMA

STREAM_COLUMNS = ["record_id", "iso_code", "date", "reported_at"]


def raw_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw panel Parquet files arriving in ``source_dir``, read as a stream with the declared schema.

    A micro-batch takes every file that has arrived, unless ``files_per_batch`` sets a limit.
    """
    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def with_verdicts(df: DataFrame) -> DataFrame:
    """Rows with ``code_ok``, ``date_ok`` and the names of failed rules (empty when valid)."""
    checks = {"code_ok": rules.code_ok(), "date_ok": rules.date_ok()}
    out = df.withColumns(checks)
    failed = F.array_compact(F.array(*[F.when(~F.col(name), F.lit(name)) for name in checks]))
    return out.withColumn("failed_rules", failed)


def split_batch(batch: DataFrame, batch_id: int, clean_dir: str, quarantine_dir: str) -> None:
    """Write one micro-batch: valid rows to the clean sink, the others to the quarantine."""
    judged = with_verdicts(batch.select(*STREAM_COLUMNS)).persist()
    valid = judged.filter(F.size("failed_rules") == 0).select(
        "record_id", "iso_code", parse_iso_date("date").alias("date"), "reported_at"
    )
    invalid = judged.filter(F.size("failed_rules") > 0).select(*STREAM_COLUMNS, "failed_rules")
    valid.write.mode("overwrite").parquet(os.path.join(clean_dir, f"batch={batch_id}"))
    invalid.write.mode("overwrite").parquet(os.path.join(quarantine_dir, f"batch={batch_id}"))
    judged.unpersist()


def start_validated_ingest(
    spark: SparkSession,
    source_dir: str,
    clean_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the validating ingestion; with ``available_now`` it stops once the backlog is done."""
    writer = (
        raw_stream(spark, source_dir, files_per_batch)
        .writeStream.foreachBatch(lambda df, bid: split_batch(df, bid, clean_dir, quarantine_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_clean(spark: SparkSession, clean_dir: str) -> DataFrame:
    """The clean sink: every valid row ingested so far."""
    rows = spark.read.schema("record_id long, iso_code string, date date, reported_at timestamp_ntz").parquet(clean_dir)
    return rows.select("record_id", "iso_code", "date", "reported_at")


def quarantine_summary(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Quarantined rows per arrival batch and failed rule (a row failing two rules counts for each)."""
    rows = spark.read.schema("record_id long, failed_rules array<string>, batch long").parquet(quarantine_dir)
    per_rule = rows.select("batch", F.explode("failed_rules").alias("rule"))
    return per_rule.groupBy("batch", "rule").agg(F.count(F.lit(1)).alias("n_rows")).orderBy("batch", "rule")


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    rows = spark.read.schema(
        "record_id long, iso_code string, date string, reported_at timestamp_ntz, failed_rules array<string>"
    ).parquet(quarantine_dir)
    return rows.select("record_id", "iso_code", "date", "reported_at", "failed_rules")
