"""Laws of the ordered scans and the cleaning presets, checked against brute force."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelforge.operators import scans
from panelforge.operators.isolation_forest import isolation_forest
from panelforge.plans import cleaning_jobs, panels

CODES = st.sampled_from(["A", "B", None])
VALUES = st.one_of(st.none(), st.integers(-5, 50).map(float))


def _brute(rows):
    """Per-code forward fill, lag and running max in record order, in plain Python."""
    last, prev, best = {}, {}, {}
    out = []
    for rid, code, v in rows:
        if code is None:
            out.append((rid, v, None, v))
            continue
        filled = v if v is not None else last.get(code)
        lag = prev.get(code, None)
        if v is not None:
            last[code] = v
            best[code] = v if code not in best else max(best[code], v)
        run = None if v is None else best[code]
        prev[code] = v
        out.append((rid, filled, lag, run))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(CODES, VALUES), min_size=1, max_size=30), st.integers(1, 7))
def test_scans_match_brute_force_for_any_chunking(spark, data, size):
    rows = [(i + 1, c, v) for i, (c, v) in enumerate(data)]
    df = spark.createDataFrame(rows, "record_id long, iso_code string, v double")
    chunk = scans.record_chunk("record_id", size)
    filled = {r.record_id: r.v for r in scans.forward_fill(df, ["v"], chunk=chunk).collect()}
    lagged = {r.record_id: r.v_lag for r in scans.lag_previous(df, ["v"], chunk=chunk).collect()}
    maxed = {r.record_id: r.v for r in scans.running_max(df, ["v"], "iso_code", ["record_id"], chunk).collect()}
    keyed = {r.record_id: r.sk for r in scans.dense_keys(df, "sk", ["record_id"], chunk).collect()}
    for rid, f, lag, run in _brute(rows):
        assert filled[rid] == f and lagged[rid] == lag and maxed[rid] == run
    assert sorted(keyed.values()) == list(range(1, len(rows) + 1))
    assert all(keyed[r] < keyed[r + 1] for r in range(1, len(rows)))


def test_first_per_key_keeps_lowest_id_with_null_keys(spark):
    df = spark.createDataFrame(
        [(3, "A", 1.0), (1, "A", 2.0), (2, None, 3.0), (4, None, 4.0), (5, "B", None)], "record_id long, k string, v double"
    )
    first = {(r.k, r.record_id, r.v) for r in scans.first_per_key(df, ["k"]).collect()}
    assert first == {("A", 1, 2.0), (None, 2, 3.0), ("B", 5, None)}
    last = {(r.k, r.record_id) for r in scans.first_per_key(df, ["k"], keep="last").collect()}
    assert last == {("A", 3), (None, 4), ("B", 5)}
    assert {r.k for r in scans.first_per_key(df, ["k"], keep="none").collect()} == {"B"}


def test_clean_epidemic_laws_on_odd_rows(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    clean = cleaning_jobs.clean_epidemic(spark, folder, str(tmp_path / "a"))
    measures = ["new_cases", "total_cases", "new_deaths", "total_deaths"]
    assert clean.filter(" OR ".join(f"{m} < 0" for m in measures)).count() == 0
    assert clean.groupBy("iso_code", "date").count().filter("count > 1").count() == 0
    again = panels.clean_epidemic_frame(clean.withColumn("date", F.date_format("date", "yyyy-MM-dd"))).clean()
    assert again.exceptAll(clean).count() == 0 and clean.exceptAll(again).count() == 0


def test_audit_replay_reproduces_clean_table(spark, data_root, tmp_path):
    r = cleaning_jobs.audit_replay_check(spark, os.path.join(data_root, "odd"), str(tmp_path)).first()
    assert r.records_applied > 0
    assert (r.rows_only_in_replay, r.rows_only_in_clean, r.cells_differing) == (0, 0, 0)


def test_isolation_forest_finds_planted_anomalies(spark):
    rng = np.random.default_rng(5)
    normal = rng.normal(100.0, 10.0, size=(2000, 2))
    planted = np.array([[1000.0, 1000.0], [-800.0, 900.0], [1200.0, -700.0], [900.0, 50.0]])
    pts = np.vstack([normal, planted])
    pdf = pd.DataFrame({"record_id": np.arange(len(pts)), "a": pts[:, 0], "b": pts[:, 1]})
    df = spark.createDataFrame(pdf)
    out = isolation_forest(spark, df, ["a", "b"], "record_id", 100, 256, 0.01, 42).toPandas()
    flagged = set(out.loc[out.is_outlier, "record_id"])
    assert set(range(2000, 2004)) <= flagged
    assert 20 <= len(flagged) <= 22
    cut = out.loc[out.is_outlier, "anomaly_score"].min()
    assert (out.loc[~out.is_outlier, "anomaly_score"] <= cut).all()
    assert out.anomaly_score.between(0.0, 1.0, inclusive="right").all()


def test_kth_largest_is_exact_with_ties(spark):
    from panelforge.operators.isolation_forest import kth_largest

    rng = np.random.default_rng(11)
    values = np.concatenate([rng.normal(0.0, 1.0, 20_000), np.full(50, 3.0)])
    df = spark.createDataFrame(pd.DataFrame({"v": values}))
    ordered = np.sort(values)[::-1]
    for k in (1, 7, 50, 51, 400, 20_050):
        assert kth_largest(df, "v", k, len(values)) == ordered[k - 1]
    blocks = spark.createDataFrame([(float(i % 2),) for i in range(1000)], "v double")
    assert [kth_largest(blocks, "v", k, 1000) for k in (1, 500, 501, 1000)] == [1.0, 1.0, 0.0, 0.0]


def test_star_from_spec_references_its_dimensions(spark, data_root, tmp_path):
    from panelforge.plans import warehouse_jobs

    folder = os.path.join(data_root, "odd")
    fact = warehouse_jobs.star_from_spec(spark, folder, str(tmp_path))
    geo = spark.read.parquet(str(tmp_path / "dim_geography"))
    cal = spark.read.parquet(str(tmp_path / "dim_calendar"))
    assert geo.select("geography_sk").distinct().count() == geo.count()
    assert cal.select("calendar_sk").distinct().count() == cal.count()
    assert fact.join(geo, "geography_sk", "left_anti").count() == 0
    assert fact.join(cal, "calendar_sk", "left_anti").count() == 0
    assert fact.count() == warehouse_jobs.model_first_fact(spark, folder, str(tmp_path / "m")).count()
    assert {"new_cases", "total_cases", "people_vaccinated", "stringency_index"} <= set(fact.columns)
