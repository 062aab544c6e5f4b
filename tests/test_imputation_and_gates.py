"""Chained regression against a plain NumPy loop, patterns of missing cells, and deliveries held back."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from panelforge.operators import imputation, missing
from panelforge.plans import diagnostics, quality_jobs, warehouse_jobs


def chained(values: np.ndarray, rounds: int = 10) -> np.ndarray:
    gaps = np.isnan(values)
    now = np.where(gaps, np.nanmean(values, 0), values)
    for _ in range(rounds):
        for c in range(values.shape[1]):
            x = np.column_stack([np.delete(now, c, 1), np.ones(len(now))])
            fit = np.linalg.lstsq(x[~gaps[:, c]], values[~gaps[:, c], c], rcond=None)[0]
            now[gaps[:, c], c] = np.clip(x[gaps[:, c]] @ fit, np.nanmin(values[:, c]), np.nanmax(values[:, c]))
    return now


def test_estimates_equal_a_plain_loop(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(120, 1))
    values = np.hstack([base * 900 + 5000, base + draw.normal(size=(120, 1)), draw.normal(size=(120, 1)) * 1e-3])
    values[draw.random(values.shape) < 0.3] = np.nan
    rows = [(i, *(None if np.isnan(v) else float(v) for v in r), None) for i, r in enumerate(values)]
    df = spark.createDataFrame(rows, "id int, a double, b double, c double, never double").repartition(3)
    got = sorted(imputation.impute_chained(df, ["a", "b", "c", "never"]).collect())
    np.testing.assert_allclose([[r.a, r.b, r.c] for r in got], chained(values), rtol=1e-6)
    assert all(r.never is None for r in got)
    assert [r.imputed for r in got] == [", ".join(n for n, v in zip("abc", r) if np.isnan(v)) for r in values]


def test_imputation_of_empty_and_constant_columns(spark):
    df = spark.createDataFrame([(1, 2.0, None), (2, None, None), (3, 2.0, None)], "id int, a double, b double")
    assert sorted(map(tuple, imputation.impute_chained(df, ["a", "b"]).collect())) == [(1, 2.0, None, ""), (2, 2.0, None, "a"), (3, 2.0, None, "")]
    assert imputation.impute_chained(df.where("id > 9"), ["a", "b"]).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_entities_keep_what_they_report(spark, data_root, folder):
    rows = diagnostics.impute_context_attributes(spark, os.path.join(data_root, folder)).collect()
    assert len({r.iso_code for r in rows}) == len(rows) > 0
    assert any(r.imputed for r in rows) and all(r[c] is not None for r in rows for c in r.imputed.split(", ") if c)


def test_columns_that_go_missing_together(spark):
    rows = [(None, None, 1, None), (1, 1, None, None), (1, 1, None, None)]
    got = missing.missing_together(spark.createDataFrame(rows, "b int, a int, c int, never int")).collect()
    assert sorted(map(tuple, got)) == [("a", "b", 1, 1, 1.0), ("a", "c", 0, 3, -1.0), ("b", "c", 0, 3, -1.0)]


def test_a_failing_delivery_is_held_back_whole(spark, data_root, tmp_path):
    # a month whose measures were all lost on the way, and one sent twice over; both are made up for the test
    rows = pq.read_table(os.path.join(data_root, "sf0.001", "daily_records.parquet")).to_pandas()
    month = rows.reported_at.dt.strftime("%Y-%m")
    lost, twice = month.value_counts().index[:2]
    rows.loc[month == lost, ["new_cases", "total_cases", "new_deaths", "total_deaths"]] = np.nan
    again = rows[month == twice].assign(record_id=lambda r: r.record_id + 10**6)
    rows = pd.concat([rows, again])
    path = str(tmp_path / "daily_records.parquet")
    rows.to_parquet(path, index=False)
    out = tmp_path / "out"
    got = {r.delivery: r for r in quality_jobs.quality_gated_load(spark, str(tmp_path), str(out)).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW daily_records AS SELECT * FROM read_parquet('{path}')")
    want = {r[0]: r for r in con.execute(quality_jobs.QUALITY_GATED_LOAD_SQL).fetchall()}
    assert {k: tuple(r) for k, r in got.items()} == {k: pytest.approx(r) for k, r in want.items()}
    assert not got[lost].accepted and not got[twice].accepted and got[lost].fact_rows == got[twice].fact_rows == 0
    kept = spark.read.parquet(str(out / "quarantine")).groupBy("delivery", "failing").count().collect()
    reasons = {r.delivery: r.failing for r in kept}
    assert {r.delivery: r["count"] for r in kept} == {k: r.n_rows for k, r in got.items() if not r.accepted}
    assert "completeness" in reasons[lost] and "uniqueness" in reasons[twice]
    assert sum(r.fact_rows for r in got.values()) == spark.read.option("header", True).csv(str(out / "Fact_Daily_Trend")).count()
    steps = {r.step for r in spark.read.parquet(str(out / "run_log")).collect()}
    assert {"score_deliveries", "quarantine", "build_star", "write_Fact_Daily_Trend"} <= steps


def test_differing_cells_are_kept(spark, data_root, tmp_path):
    found = warehouse_jobs.compare_fact_builds(spark, os.path.join(data_root, "sf0.001"), str(tmp_path)).collect()
    cells = spark.read.parquet(str(tmp_path / "differing_cells")).groupBy("measure").count().collect()
    assert {r.measure: r["count"] for r in cells} == {r.measure: r.n_differ for r in found if r.n_differ}
    assert len({r.n_equal + r.n_filled + r.n_differ for r in found}) == 1
