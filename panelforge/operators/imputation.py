"""Missing values estimated from the other columns by chained regression."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One fitted step: the column, its weights for all columns and the intercept, and the range of its reported values.
Fit = tuple[int, np.ndarray, float, float]


def _filled(batch: pa.RecordBatch, columns: list[str], middle: np.ndarray, scale: np.ndarray, fits: list[Fit]) -> tuple[np.ndarray, np.ndarray]:
    """The columns in standard units after all steps so far, and which cells are estimates."""
    values = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in columns])
    missing = np.isnan(values)
    now = np.column_stack([np.where(missing, 0.0, (values - middle) / scale), np.ones(len(values))])  # 0 is the mean
    for column, weights, low, high in fits:
        at = missing[:, column]
        now[at, column] = np.clip(now[at] @ weights, low, high)
    return now, missing


def impute_chained(rows: DataFrame, columns: list[str], rounds: int = 10) -> DataFrame:
    """Fill missing cells of numeric columns, and add ``imputed`` with the names of a row's estimated columns.

    Cells start as their column's mean. Then each column in turn is fitted by least squares to the others,
    over the rows that report it, and its missing cells become the predictions, within the range of the
    reported values. Reported cells never change. A column without any value stays NULL and takes no part.

    Rows are read once per fit and should be written before the call. A fit needs only sums of products,
    which tasks add up for themselves; the chain of fits so far, a few numbers each, travels to the tasks.
    """
    measured = {"n": F.count, "mean": F.avg, "sd": F.stddev_pop, "min": F.min, "max": F.max}
    found = rows.agg(F.count("*").alias("n"), *[f(c).alias(f"{name}_{c}") for c in columns for name, f in measured.items()]).first()
    used = [c for c in columns if found[f"n_{c}"]]
    middle = np.array([found[f"mean_{c}"] for c in used])
    scale = np.array([found[f"sd_{c}"] or 1.0 for c in used])
    size, fits = len(used) + 1, []
    known, adders = rows.select(*used), [F.sum(F.col("sums")[i]) for i in range(size * size)]

    def products(column: int, fits: list[Fit]) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((size, size))
            for batch in batches:
                now, missing = _filled(batch, used, middle, scale, fits)
                now = now[~missing[:, column]]
                total += now.T @ now
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["sums"])

        return np.array(known.mapInArrow(run, "sums array<double>").agg(*adders).first(), float).reshape(size, size)

    for _ in range(rounds):
        for i, c in enumerate(used):
            if found[f"n_{c}"] < found["n"]:
                sums, others = products(i, fits), np.delete(np.arange(size), i)
                weights = np.zeros(size)
                weights[others] = np.linalg.lstsq(sums[np.ix_(others, others)], sums[others, i], rcond=1e-12)[0]
                low, high = ((found[f"{end}_{c}"] - middle[i]) / scale[i] for end in ("min", "max"))
                fits.append((i, weights, low, high))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            now, missing = _filled(batch, used, middle, scale, fits)
            for i, c in enumerate(used):
                estimates = pa.array(now[:, i] * scale[i] + middle[i])
                kept = batch.column(c)
                batch = batch.set_column(batch.schema.get_field_index(c), c, pc.if_else(pa.array(missing[:, i]), estimates, kept))
            yield batch

    marked = rows.withColumn("imputed", F.concat_ws(", ", *[F.when(F.col(c).isNull(), c) for c in used]))
    return marked.mapInArrow(fill, marked.schema) if used else marked
