"""Positions of regular-expression matches as Column expressions, without Python on the executors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<start:int,end:int,value:string,before:string>"


def with_spans(rows: DataFrame, name: str, pattern: str, keep: Callable[[Column], Column], text: str = "text") -> DataFrame:
    """Add the leftmost non-overlapping matches of pattern for which keep(value) holds.

    The new column is an array of (start, end, value, before): code points, end exclusive, and the
    20 code points at most between this match and the one before it. Lengths of the pieces between
    matches give the positions, so only texts with a match are split.
    """
    found = f"_{name}"
    rows = rows.withColumn(found, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    none = F.array().cast(f"array<{SPAN}>")
    pairs = F.zip_with(F.split(text, pattern, -1), F.col(found), lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value"), F.right(gap, F.lit(20)).alias("before")))

    def step(seen: Column, pair: Column) -> Column:
        start = seen["at"] + pair["gap"]
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"), pair["before"].alias("before"))
        # the last piece has no match after it
        return F.struct(F.coalesce(end, seen["at"]).alias("at"), F.when(pair["value"].isNotNull() & keep(pair["value"]), F.concat(seen["out"], F.array(span))).otherwise(seen["out"]).alias("out"))

    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("out")), step, lambda seen: seen["out"])
    return rows.withColumn(name, F.when(F.size(found) > 0, spans).otherwise(none)).drop(found)


def joined(*kinds: tuple[str, Column]) -> Column:
    """kind:start:end of all spans by start, then by kind in the order given, comma-joined."""

    def tagged(rank: int, kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    spans = F.concat(*(tagged(rank, *kind) for rank, kind in enumerate(kinds)))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
