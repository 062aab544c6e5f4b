"""Audited cleaning: chainable steps that record every changed cell and removed row.

Each row carries its own change records in an array column while the chain runs, and rows a
step removes are only *marked* (``_removed_by``), so the clean table and the cell-level audit
log come out of one plan: the clean table filters the marked rows out, the audit log explodes
the arrays once. A marked row keeps the records of earlier steps, gets none from later steps,
and takes no part in later windows or duplicate groups.

Audit values are text: numbers as plain decimals (``-1500.0``), dates as ``YYYY-MM-DD``, NULL as
NULL; a removed row has its code before and the marker ``<removed>`` after.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelforge.functions import AGGREGATE_PREFIX, audit_text, is_aggregate, parse_iso_date
from panelforge.operators import scans

REMOVED_MARKER = "<removed>"

AUDIT_ENTRY = T.StructType(
    [
        T.StructField("step", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("before_value", T.StringType()),
        T.StructField("after_value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Why each step changes a cell; the text goes into the audit log's ``reason`` column.
STEP_REASONS = {
    "remove_aggregates": "aggregate pseudo-entity row",
    "parse_dates": "date text normalised or unparseable",
    "clip_negatives": "value below floor",
    "zero_impute": "missing flow read as zero",
    "forward_fill": "carried forward from the last known value",
    "zero_fill_leading": "missing value before the first report set to zero",
    "deduplicate": "repeated key",
}


def _entry(step: str, column: str, before: Column, after: Column) -> Column:
    return F.struct(
        F.lit(step).alias("step"),
        F.lit(column).alias("column_name"),
        before.cast("string").alias("before_value"),
        after.cast("string").alias("after_value"),
        F.lit(STEP_REASONS.get(step, step)).alias("reason"),
    )


@dataclass(frozen=True)
class AuditedFrame:
    """A table under audited cleaning; every method returns a new frame with one more step."""

    df: DataFrame
    table_name: str = "table"
    row_id: str = "record_id"
    steps: tuple[str, ...] = field(default_factory=tuple)
    audited: bool = True

    @staticmethod
    def start(df: DataFrame, table_name: str = "table", row_id: str = "record_id", audited: bool = True) -> "AuditedFrame":
        """Begin a chain. With ``audited=False`` the same steps run without records: removals
        filter rows out and deduplication keeps the first row per key with one map-side
        combined aggregate, for callers that only need the clean table.

        Building audit records is per-row work, so an audited chain spreads an input that
        arrives in fewer partitions than the cluster has cores.
        """
        empty = F.array().cast(T.ArrayType(AUDIT_ENTRY))
        if audited:
            df = scans.spread(df, row_id)
        annotated = df.withColumns({"_audit": empty, "_removed_by": F.lit(None).cast("string")})
        return AuditedFrame(annotated, table_name, row_id, (), audited)

    @property
    def data_columns(self) -> list[str]:
        return [c for c in self.df.columns if c not in ("_audit", "_removed_by")]

    @property
    def active(self) -> Column:
        return F.col("_removed_by").isNull()

    def _with(self, df: DataFrame, step: str) -> "AuditedFrame":
        return AuditedFrame(df, self.table_name, self.row_id, self.steps + (step,), self.audited)

    def _append(self, entries: list[Column]) -> Column:
        if not self.audited:
            return F.col("_audit")
        return F.concat(F.col("_audit"), F.array_compact(F.array(*entries)))

    # -- row removals -------------------------------------------------------------------

    def remove_aggregates(self, code_col: str = "iso_code", prefix: str = AGGREGATE_PREFIX) -> "AuditedFrame":
        """Remove rows whose code starts with the aggregate prefix; NULL codes stay."""
        step = "remove_aggregates"
        if not self.audited:
            return self._with(self.df.filter(~is_aggregate(code_col, prefix)), step)
        hit = self.active & is_aggregate(code_col, prefix)
        entry = F.when(hit, _entry(step, code_col, F.col(code_col), F.lit(REMOVED_MARKER)))
        df = self.df.withColumns(
            {
                "_audit": self._append([entry]),
                "_removed_by": F.when(hit, F.lit(step)).otherwise(F.col("_removed_by")),
            }
        )
        return self._with(df, step)

    def deduplicate(self, keys: list[str], keep: str = "first", audit_column: str = "iso_code") -> "AuditedFrame":
        """Keep one row per key (``first``/``last`` by row id, or ``none`` of a repeated key).

        NULL key values are equal to each other. The kept row ids come from an aggregate per
        key and are joined back on the row id, which is unique, so a key held by very many rows
        causes no skewed join.
        """
        step = "deduplicate"
        if not self.audited:
            kept = scans.first_per_key(self.df.filter(self.active), keys, self.row_id, keep)
            return self._with(kept, step)
        winners = scans.winner_ids(self.df.filter(self.active), keys, self.row_id, keep)
        marked = self.df.join(winners, self.df[self.row_id] == winners["__winner"], "left")
        dropped = self.active & F.col("__winner").isNull()
        entry = F.when(dropped, _entry(step, audit_column, F.col(audit_column), F.lit(REMOVED_MARKER)))
        df = marked.withColumns(
            {
                "_audit": self._append([entry]),
                "_removed_by": F.when(dropped, F.lit(step)).otherwise(F.col("_removed_by")),
            }
        ).drop("__winner")
        return self._with(df, step)

    # -- cell changes -------------------------------------------------------------------

    def parse_dates(self, date_col: str = "date") -> "AuditedFrame":
        """Parse ``YYYY-MM-DD`` text to a date (else NULL); audit cells whose text form changed."""
        step = "parse_dates"
        parsed = parse_iso_date(date_col)
        new_text = F.date_format(parsed, "yyyy-MM-dd")
        changed = self.active & ~F.col(date_col).eqNullSafe(new_text)
        entry = F.when(changed, _entry(step, date_col, F.col(date_col), new_text))
        df = self.df.withColumns({"_audit": self._append([entry])}).withColumn(date_col, parsed)
        return self._with(df, step)

    def clip(self, columns: list[str], floor: float = 0.0) -> "AuditedFrame":
        """Raise values below ``floor`` to it; NULL is tested as 0 (kept at floor 0, set above it)."""
        step = "clip_negatives"
        present = [c for c in columns if c in self.df.columns]
        lo = F.lit(float(floor))
        hits = {c: self.active & (F.coalesce(F.col(c), F.lit(0.0)) < lo) for c in present}
        entries = [F.when(hits[c], _entry(step, c, audit_text(c), audit_text(lo))) for c in present]
        df = self.df.withColumns({"_audit": self._append(entries)})
        df = df.withColumns({c: F.when(hits[c], lo).otherwise(F.col(c)) for c in present})
        return self._with(df, step)

    def _fill_zero(self, columns: list[str], step: str) -> "AuditedFrame":
        present = [c for c in columns if c in self.df.columns]
        hits = {c: self.active & F.col(c).isNull() for c in present}
        entries = [F.when(hits[c], _entry(step, c, F.lit(None), audit_text(F.lit(0.0)))) for c in present]
        df = self.df.withColumns({"_audit": self._append(entries)})
        df = df.withColumns({c: F.when(hits[c], F.lit(0.0)).otherwise(F.col(c)) for c in present})
        return self._with(df, step)

    def zero_impute(self, columns: list[str]) -> "AuditedFrame":
        """NULL flow values become 0: no report is read as no new events."""
        return self._fill_zero(columns, "zero_impute")

    def zero_fill_leading(self, columns: list[str]) -> "AuditedFrame":
        """Every remaining NULL becomes 0; after a forward fill only leading NULLs remain."""
        return self._fill_zero(columns, "zero_fill_leading")

    def forward_fill(self, columns: list[str], entity: str = "iso_code", chunk: Column | None = None) -> "AuditedFrame":
        """Carry each entity's last non-NULL value forward in row-id order; audit filled cells.

        Removed rows neither feed nor receive values; rows with a NULL entity stay unchanged.
        """
        step = "forward_fill"
        present = [c for c in columns if c in self.df.columns]
        if not present:
            return self._with(self.df, step)
        filled = scans.forward_fill(self.df, present, entity, self.row_id, chunk=chunk, eligible=self.active)
        entries = [F.when(F.col(f"__filled_{c}"), _entry(step, c, F.lit(None), audit_text(c))) for c in present]
        df = filled.withColumns({"_audit": self._append(entries)}).drop(*[f"__filled_{c}" for c in present])
        return self._with(df, step)

    # -- outputs ------------------------------------------------------------------------

    def clean(self) -> DataFrame:
        """The cleaned table: rows no step removed, data columns only."""
        return self.df.filter(self.active).select(*self.data_columns)

    def audit_log(self, logged_at: dt.datetime) -> DataFrame:
        """One record per change: step, column_name, record_id, before/after text, reason, time."""
        records = self.df.select(F.col(self.row_id).alias("record_id"), F.inline("_audit"))
        return records.select(
            "step",
            "column_name",
            "record_id",
            "before_value",
            "after_value",
            "reason",
            F.lit(logged_at).cast("timestamp").alias("logged_at"),
        )

    def summary(self) -> DataFrame:
        """Rows in, rows out, steps run and audit records, from one aggregate."""
        return self.df.agg(
            F.count(F.lit(1)).alias("rows_in"),
            F.count_if(self.active).alias("rows_out"),
            F.sum(F.size("_audit")).cast("long").alias("audit_records"),
        ).select(
            F.lit(self.table_name).alias("table_name"),
            "rows_in",
            "rows_out",
            F.lit(len(self.steps)).alias("steps_run"),
            F.coalesce("audit_records", F.lit(0)).alias("audit_records"),
        )


def audit_summary(audit: DataFrame) -> DataFrame:
    """Per step: number of changes and the sorted distinct columns joined by ', '; busiest first."""
    grouped = audit.groupBy("step").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.array_join(F.array_sort(F.collect_set("column_name")), ", ").alias("columns"),
    )
    return grouped.orderBy(F.col("n_changes").desc(), F.col("step").asc())


def clip_values(df: DataFrame, columns: list[str], floor: float = 0.0, count_col: str | None = None) -> DataFrame:
    """Unaudited clip: values whose NULL-as-0 reading is below ``floor`` become ``floor``."""
    lo = F.lit(float(floor))
    hits = {c: F.coalesce(F.col(c), F.lit(0.0)) < lo for c in columns}
    out = df
    if count_col:
        out = out.withColumn(count_col, sum((F.when(h, 1).otherwise(0) for h in hits.values()), F.lit(0)).cast("int"))
    return out.withColumns({c: F.when(hits[c], lo).otherwise(F.col(c)) for c in columns})


def zero_fill(df: DataFrame, columns: list[str], count_col: str | None = None) -> DataFrame:
    """Unaudited NULL-to-zero fill, optionally counting filled cells per row."""
    out = df
    if count_col:
        out = out.withColumn(
            count_col, sum((F.when(F.col(c).isNull(), 1).otherwise(0) for c in columns), F.lit(0)).cast("int")
        )
    return out.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in columns})
