"""Running a function over the texts of a DataFrame in bounded Arrow chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelforge.llm.words import text_chunks


def annotate(docs: DataFrame, fields: str, compute: Callable[[pa.Array], dict], text: str = "text") -> DataFrame:
    """Every input row as the struct column `row`, beside the columns that compute makes of its text.

    compute gets the texts of one chunk (NULL where the row has none) and returns one array per
    field, in the order of the rows. The input columns travel inside `row`, so their names can't
    clash with the new ones.
    """
    packed = docs.select(F.struct("*").alias("row"), F.col(text).cast("string").alias("text"))
    made = StructType.fromDDL(fields)
    schema = StructType([packed.schema["row"], *made.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            new = compute(chunk.column("text"))
            yield pa.RecordBatch.from_arrays(
                [chunk.column("row"), *(_array(new[f.name]) for f in made.fields)], ["row", *made.names]
            )

    return packed.mapInArrow(run, schema)


def _array(values) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)


def remainder(column: str, n: int) -> Column:
    """crc32 of the column's text modulo n; NULL for NULL. A split that doesn't move with the data."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(n))
