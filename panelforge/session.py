"""Session helpers: where jobs keep intermediate and output files, and the injected clock."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# The run time stamped on warehouse rows and audit records when a caller injects none. Jobs
# never read the wall clock, so a rerun over the same input reproduces its output exactly.
DEFAULT_RUN_TS = dt.datetime(2025, 1, 1, 0, 0, 0)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs (``spark.checkpoint.dir``).

    On a cluster the setting must point at storage every executor sees. Only a local session
    without the setting gets a fresh private folder, which is then recorded in the session.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="panelforge-")
    # the context keeps the folder for later calls; the session setting may be read-only
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of a job under the shared folder; a fresh run id when none is given."""
    run_id = run_id or uuid.uuid4().hex[:12]
    return os.path.join(shared_dir(spark), "panelforge", job, run_id)


#: Rows that one partition of a shuffle gets on average, at most.
PARTITION_ROWS = 1 << 18


@contextmanager
def partitions_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """What runs inside shuffles ``rows`` rows into enough partitions, so a task's memory doesn't grow with the table.

    The session's own setting is kept if it is higher, and restored at the end.
    """
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(max(int(before), rows // PARTITION_ROWS + 1)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)
