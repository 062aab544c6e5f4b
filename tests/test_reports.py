"""Reports, sketches and samples against values that DuckDB and pandas work out from the raw table."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from panelforge.plans import cleaning_jobs, diagnostics, profiling, quality_jobs
from panelforge.plans.sql import CLEAN_EPIDEMIC, CLEAN_LOCATIONS, CLEAN_PREVENTION, NOT_AGGREGATE, PARSED_DATE, nn
from tests.conftest import duck_views

ENTITY = ["iso_code", "continent", "location", "population", "population_density", "median_age", "gdp_per_capita", "hospital_beds_per_thousand", "human_development_index"]
EPIDEMIC = ["iso_code", "date", "new_cases", "total_cases", "new_deaths", "total_deaths"]
PREVENTION = ["iso_code", "date", "people_vaccinated", "new_tests", "stringency_index"]
TEXT = {"iso_code", "continent", "location", "date"}


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root) -> str:
    return os.path.join(data_root, request.param)


def raw_table(folder: str, columns: list[str], where: str = "true", date: str = "date") -> pd.DataFrame:
    """Raw rows in file order; NaN reads as missing."""
    picked = ", ".join(f"{date} AS date" if c == "date" else c if c in TEXT else f"{nn(c)} AS {c}" for c in columns)
    return duck_views(folder).execute(f"SELECT {picked} FROM daily_records WHERE {where} ORDER BY record_id").df()


def test_approximate_overview_is_near_the_exact_one(spark, folder):
    got = profiling.approx_table_overview(spark, folder).first()
    exact = duck_views(folder).execute(profiling.TABLE_OVERVIEW_SQL).df().iloc[0]
    assert (got.n_rows, got.n_columns) == (exact.n_rows, exact.n_columns)
    assert (got.min_date, got.max_date) == (exact.min_date.date(), exact.max_date.date())
    assert got.n_entities == pytest.approx(exact.n_entities, rel=0.15, abs=1)
    assert got.n_dates == pytest.approx(exact.n_dates, rel=0.15, abs=1)


def test_scorecard_matches_its_dimensions(spark, folder):
    card = {r.dimension: r for r in quality_jobs.dq_scorecard(spark, folder).collect()}
    con, scores = duck_views(folder), []
    for dimension in ("Completeness", "Uniqueness", "Validity", "Consistency", "Timeliness"):
        want = con.execute(getattr(quality_jobs, f"DQ_{dimension.upper()}_SQL")).df().iloc[0]
        assert (card[dimension].score, card[dimension].issues) == (pytest.approx(want.score), want.issues)
        scores.append(want.score)
    assert card["Overall"].score == pytest.approx(np.mean(scores), abs=1e-4)
    for r in card.values():
        assert r.band == ("on_target" if r.score >= 0.95 else "warning" if r.score >= 0.8 else "failing")


def test_nullity_matrix_shows_the_sampled_rows(spark, folder):
    got = profiling.nullity_matrix(spark, folder).toPandas()
    measures = [c for c in got.columns if c != "record_id"]
    raw = duck_views(folder).execute("SELECT * FROM daily_records").df()
    assert len(got) == min(1000, len(raw))
    present = raw.set_index("record_id")[measures].notna()
    present = present[~present.index.duplicated()]
    if raw.record_id.is_unique:
        assert (got.set_index("record_id")[measures] == present.loc[got.record_id]).all(axis=None)


def test_approximate_quartiles_stand_at_their_ranks(spark, folder):
    values = raw_table(folder, ["new_cases", "new_deaths"], NOT_AGGREGATE)
    first, again = (sorted(diagnostics.outliers_iqr_approx(spark, folder).collect()) for _ in range(2))
    assert first == again
    for r in first:
        known = np.sort(values[r.column_name].dropna().to_numpy())
        for quartile, share in ((r.q1, 0.25), (r.q3, 0.75)):
            below, upto = (known < quartile).mean(), (known <= quartile).mean()
            assert below - 0.01 <= share <= upto + 0.01
        fence = 3 * (r.q3 - r.q1)
        assert r.n_outliers == ((known < r.q1 - fence) | (known > r.q3 + fence)).sum()


def test_missingness_report_counts_every_gap(spark, folder, tmp_path):
    report = diagnostics.missingness_report(spark, folder, str(tmp_path)).collect()
    tables = {
        "Locations": raw_table(folder, ENTITY, NOT_AGGREGATE).pipe(lambda t: t[~t.duplicated(["iso_code"])]),
        "Epidemic_Trend": raw_table(folder, EPIDEMIC, NOT_AGGREGATE, PARSED_DATE),
        "Prevention_Measures": raw_table(folder, PREVENTION, NOT_AGGREGATE, PARSED_DATE),
    }
    want = {(name, c): (int(n), len(t) - int(n)) for name, t in tables.items() for c, n in t.isna().sum().items() if n}
    assert {(r.table_name, r.column_name): (r.missing_count, r.present_count) for r in report} == want
    assert {"mcar_chi2", "mar_logistic"} <= set(os.listdir(tmp_path))


def test_outlier_screen_counts_and_labels(spark, folder, tmp_path):
    report = {(r.method, r.column_name): r for r in diagnostics.outlier_screen_report(spark, folder, str(tmp_path)).collect()}
    rows = raw_table(folder, ["new_cases", "new_deaths"], NOT_AGGREGATE).dropna()
    for column in rows:
        v = rows[column].to_numpy()
        q1, q3 = np.quantile(v, [0.25, 0.75])
        assert report["iqr", column].n_outliers == ((v < q1 - 3 * (q3 - q1)) | (v > q3 + 3 * (q3 - q1))).sum()
        assert report["zscore", column].n_outliers == (np.abs(v - v.mean()) > 4 * v.std()).sum()
    labels = spark.read.parquet(str(tmp_path / "isolation_forest_labels"))
    assert labels.count() == len(rows)
    assert report["isolation_forest", "new_cases,new_deaths"].n_outliers == labels.where("is_outlier").count() <= 0.02 * len(rows) + 1


def quick_scores(t: pd.DataFrame, keys: list[str], flows: list[str]) -> dict[str, float]:
    negative = np.mean([(t[c] < 0).mean() for c in flows]) if flows else 0.0
    return {"completeness": t.notna().to_numpy().mean(), "uniqueness": len(t.drop_duplicates(keys)) / len(t), "validity": 1 - negative}


def test_cleaning_job_compares_scores_before_and_after(spark, folder, tmp_path):
    con = duck_views(folder)
    entities = raw_table(folder, ENTITY)
    tables = {
        "Locations": (entities[~entities.duplicated(["iso_code"])], CLEAN_LOCATIONS, ["iso_code"], []),
        "Epidemic_Trend": (raw_table(folder, EPIDEMIC), CLEAN_EPIDEMIC, ["iso_code", "date"], ["new_cases", "new_deaths"]),
        "Prevention_Measures": (raw_table(folder, PREVENTION), CLEAN_PREVENTION, ["iso_code", "date"], ["new_tests"]),
    }
    got = {(r.table_name, r.dimension): r for r in cleaning_jobs.clean_reconciled_tables(spark, folder, str(tmp_path)).collect()}
    assert len(got) == 9
    for name, (before, clean, keys, flows) in tables.items():
        after = con.execute(clean).df().drop(columns="record_id")
        for dimension, score in quick_scores(before, keys, flows).items():
            row = got[name, dimension]
            assert row.score_before == pytest.approx(score, abs=1e-4)
            assert row.score_after == pytest.approx(quick_scores(after, keys, flows)[dimension], abs=1e-4)
            assert row.trend == ("up" if row.delta > 0.001 else "down" if row.delta < -0.001 else "flat")
    counts = {r.table_name: r for r in spark.read.parquet(str(tmp_path / "run_counts")).collect()}
    log = spark.read.parquet(str(tmp_path / "audit_log")).groupBy("table_name").count().collect()
    assert {r.table_name: r["count"] for r in log} == {name: r.audit_records for name, r in counts.items() if r.audit_records}
