"""Skew-safe ordered operations: first row per key, fills, lags, running maxima, dense keys.

A window partitioned by entity sends all rows of an entity to one task. The raw panel has a
hot entity that holds a large share of all rows, so the per-entity scans here split each
entity into *chunks* (ranges of the ordering column) and work in two levels:

1. within each (entity, chunk) a bounded window computes the local result;
2. a small per-(entity, chunk) summary is scanned in chunk order to get what each chunk
   inherits from the chunks before it, and that carry is joined back on (entity, chunk).

The chunk must be monotone in the row order (for example ``record_id div size``). The result
does not depend on the chunk size; tests run the same scans with tiny chunks.

Picking "the first row per key" is an aggregate of ``min(struct(order, row))``, which Spark
combines map-side, so a key held by millions of rows never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one entity per chunk when chunking by ``record_id``.
DEFAULT_CHUNK_ROWS = 1 << 20


def record_chunk(order_col: str = "record_id", size: int = DEFAULT_CHUNK_ROWS) -> Column:
    """Chunk number of a row, from a numeric ordering column."""
    return F.floor(F.col(order_col) / F.lit(size)).cast("long")


def first_per_key(df: DataFrame, keys: list[str], order_col: str = "record_id", keep: str = "first") -> DataFrame:
    """One whole row per key: the one with the lowest (``first``) or highest (``last``) order value.

    NULL key values form one group, as they do in ``groupBy``. With ``keep="none"`` only keys
    held by exactly one row survive. The row comes out of a ``min``/``max`` of a struct, which
    aggregates partially on every map task before the shuffle.
    """
    others = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.struct(F.col(order_col).alias("__order"), *[F.col(c) for c in others])
    if keep == "first":
        agg = [F.min(packed).alias("__row")]
    elif keep == "last":
        agg = [F.max(packed).alias("__row")]
    elif keep == "none":
        agg = [F.min(packed).alias("__row"), F.count(F.lit(1)).alias("__n")]
    else:
        raise ValueError(f"keep must be 'first', 'last' or 'none', not {keep!r}")
    grouped = df.groupBy(*keys).agg(*agg)
    if keep == "none":
        grouped = grouped.filter(F.col("__n") == 1)
    out = grouped.select(
        *keys, F.col("__row.__order").alias(order_col), *[F.col(f"__row.{c}").alias(c) for c in others]
    )
    return out.select(*df.columns)


def winner_ids(df: DataFrame, keys: list[str], order_col: str = "record_id", keep: str = "first") -> DataFrame:
    """The order values (row ids) of the rows ``first_per_key`` keeps, one column ``__winner``."""
    if keep == "first":
        return df.groupBy(*keys).agg(F.min(order_col).alias("__winner")).select("__winner")
    if keep == "last":
        return df.groupBy(*keys).agg(F.max(order_col).alias("__winner")).select("__winner")
    if keep == "none":
        grouped = df.groupBy(*keys).agg(F.min(order_col).alias("__winner"), F.count(F.lit(1)).alias("__n"))
        return grouped.filter(F.col("__n") == 1).select("__winner")
    raise ValueError(f"keep must be 'first', 'last' or 'none', not {keep!r}")


def forward_fill(
    df: DataFrame,
    columns: list[str],
    entity: str = "iso_code",
    order_col: str = "record_id",
    chunk: Column | None = None,
    filled_flag: str | None = None,
    eligible: Column | None = None,
) -> DataFrame:
    """Carry each entity's last non-NULL value forward over NULL cells, in ``order_col`` order.

    Leading NULLs stay NULL; rows whose entity is NULL (or that fail ``eligible``) are left as
    they are and neither feed nor receive a fill. With ``filled_flag`` a boolean column marks
    rows where at least one cell was filled; per-column flags are ``__filled_<col>``.
    """
    chunk = record_chunk(order_col) if chunk is None else chunk
    local = {f"__loc_{c}": F.last(F.col(c), ignorenulls=True) for c in columns}
    summary = {f"__last_{c}": F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order_col))) for c in columns}
    carry = {f"__carry_{c}": F.last(F.col(f"__last_{c}"), ignorenulls=True) for c in columns}
    combine = {}
    for c in columns:
        combine[f"__filled_{c}"] = F.col(c).isNull() & F.coalesce(F.col(f"__loc_{c}"), F.col(f"__carry_{c}")).isNotNull()
        combine[c] = F.coalesce(F.col(c), F.col(f"__loc_{c}"), F.col(f"__carry_{c}"))
    out = _two_level_running(df, entity, [order_col], chunk, local, summary, carry, combine, eligible)
    if filled_flag:
        flags = [F.col(f"__filled_{c}") for c in columns]
        any_flag = flags[0]
        for f in flags[1:]:
            any_flag = any_flag | f
        out = out.withColumn(filled_flag, any_flag)
    return out


def _two_level_running(
    df: DataFrame,
    entity: str,
    order_cols: list[str],
    chunk: Column,
    local: dict[str, Column],
    summary: dict[str, Column],
    carry: dict[str, Column],
    combine: dict[str, Column],
    eligible: Column | None,
) -> DataFrame:
    """Shared plan of the chunked running scans.

    ``local`` columns run over the (entity, chunk) window up to the current row; ``summary``
    aggregates one row per (entity, chunk); ``carry`` scans the summary over the chunks before
    the current one; ``combine`` derives the final columns. Rows with a NULL entity, or failing
    ``eligible``, pass through with NULL local and carry columns.
    """
    base = df.withColumn("__chunk", chunk)
    in_scan = F.col(entity).isNotNull()
    if eligible is not None:
        in_scan = in_scan & F.coalesce(eligible, F.lit(False))
    base = base.withColumn("__in", in_scan)
    scanned = base.filter(F.col("__in"))
    passed = base.filter(~F.col("__in"))
    w_local = Window.partitionBy(entity, "__chunk").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    scanned = scanned.withColumns({k: v.over(w_local) for k, v in local.items()})
    chunk_summary = scanned.groupBy(entity, "__chunk").agg(*[v.alias(k) for k, v in summary.items()])
    w_sum = Window.partitionBy(entity).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carries = chunk_summary.select(entity, "__chunk", *[v.over(w_sum).alias(k) for k, v in carry.items()])
    joined = scanned.join(carries, [entity, "__chunk"], "left")
    result = joined.withColumns(combine)
    nulls = {k: F.lit(None).cast(_local_type(df, k)) for k in list(local) + list(carry)}
    passed = passed.withColumns(nulls).withColumns(combine)
    keep = df.columns + [c for c in combine if c not in df.columns]
    return result.select(*keep).unionByName(passed.select(*keep))


def _local_type(df: DataFrame, name: str) -> str:
    for prefix in ("__loc_", "__carry_", "__last_", "__lag_", "__max_"):
        if name.startswith(prefix):
            base = name[len(prefix):]
            if base in df.columns:
                return df.schema[base].dataType.simpleString()
    return "double"


def running_max(
    df: DataFrame,
    columns: list[str],
    entity: str,
    order_cols: list[str],
    chunk: Column,
    repaired_flag: str | None = None,
) -> DataFrame:
    """Replace each non-NULL value by the maximum of it and all earlier non-NULL values of the entity.

    NULL cells stay NULL (a bare windowed ``max`` would fill them). ``__repaired_<col>`` is
    true exactly where a value changed; ``repaired_flag`` ORs them per row.
    """
    local = {f"__loc_{c}": F.max(F.col(c)) for c in columns}
    summary = {f"__max_{c}": F.max(F.col(c)) for c in columns}
    carry = {f"__carry_{c}": F.max(F.col(f"__max_{c}")) for c in columns}
    combine = {}
    for c in columns:
        best = F.greatest(F.col(f"__loc_{c}"), F.col(f"__carry_{c}"))
        combine[f"__repaired_{c}"] = F.coalesce(F.col(c) < best, F.lit(False))
        combine[c] = F.when(F.col(c).isNotNull(), F.greatest(F.col(c), best))
    out = _two_level_running(df, entity, order_cols, chunk, local, summary, carry, combine, None)
    if repaired_flag:
        flags = [F.col(f"__repaired_{c}") for c in columns]
        any_flag = flags[0]
        for f in flags[1:]:
            any_flag = any_flag | f
        out = out.withColumn(repaired_flag, any_flag)
    return out


def lag_previous(
    df: DataFrame,
    columns: list[str],
    entity: str = "iso_code",
    order_col: str = "record_id",
    chunk: Column | None = None,
    suffix: str = "_lag",
) -> DataFrame:
    """The previous row's values within the entity in ``order_col`` order (not the previous day's).

    The first row of an entity, and every row whose entity is NULL, gets NULL.
    """
    chunk = record_chunk(order_col) if chunk is None else chunk
    packed = F.struct(*[F.col(c) for c in columns])
    base = df.withColumn("__chunk", chunk)
    scanned = base.filter(F.col(entity).isNotNull())
    passed = base.filter(F.col(entity).isNull())
    w_local = Window.partitionBy(entity, "__chunk").orderBy(order_col)
    scanned = scanned.withColumn("__prev", F.lag(packed, 1).over(w_local)).withColumn(
        "__pos", F.row_number().over(w_local)
    )
    chunk_last = scanned.groupBy(entity, "__chunk").agg(F.max_by(packed, F.col(order_col)).alias("__last"))
    w_sum = Window.partitionBy(entity).orderBy("__chunk")
    carries = chunk_last.select(entity, "__chunk", F.lag("__last", 1).over(w_sum).alias("__carry"))
    joined = scanned.join(carries, [entity, "__chunk"], "left")
    prev = F.when(F.col("__pos") == 1, F.col("__carry")).otherwise(F.col("__prev"))
    joined = joined.withColumns({f"{c}{suffix}": prev.getField(c) for c in columns})
    passed = passed.withColumns({f"{c}{suffix}": F.lit(None).cast(df.schema[c].dataType) for c in columns})
    keep = df.columns + [f"{c}{suffix}" for c in columns]
    return joined.select(*keep).unionByName(passed.select(*keep))


def dense_keys(df: DataFrame, key_name: str, order_cols: list[str], bucket: Column) -> DataFrame:
    """Number rows 1 to N without gaps in ``order_cols`` order, without a single-task sort.

    ``bucket`` must be monotone in the order (a range of the first ordering column). Rows are
    counted per bucket, the small count table is prefix-summed, and each row's key is its
    bucket offset plus its ``row_number`` inside the bucket. The offsets table has one row per
    bucket; adaptive execution broadcasts it once its real size is known, and the numbered
    rows are already partitioned by bucket, so the join moves only the offsets.
    """
    base = df.withColumn("__bucket", bucket)
    counts = base.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    w_all = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__bucket", F.coalesce(F.sum("__n").over(w_all), F.lit(0)).alias("__offset"))
    w_in = Window.partitionBy("__bucket").orderBy(*order_cols)
    numbered = base.withColumn("__pos", F.row_number().over(w_in))
    out = numbered.join(offsets, "__bucket").withColumn(key_name, (F.col("__offset") + F.col("__pos")).cast("long"))
    return out.drop("__bucket", "__pos", "__offset")


def spread(df: DataFrame, key: str = "record_id") -> DataFrame:
    """Hash the rows over the cluster's cores when the input has fewer partitions than cores.

    An input read as one large split would otherwise run all its per-row work in one task;
    inputs already split at least as finely as the cluster are left as they are. Hashing a
    unique key keeps the placement deterministic, so a retried task sees the same rows.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, key)
    return df
