"""Version history whatever the chunks, text white space, caller rules, mixed deliveries and CSV replacement."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from panelforge import session
from panelforge.operators import history, rules
from panelforge.plans import surveillance, warehouse_jobs
from panelforge.sources.raw import RAW_SCHEMA


@pytest.mark.parametrize("size", [1, 3, 1000])
def test_versions_do_not_depend_on_the_chunks(spark, size):
    draw = random.Random(size)
    rows = [(k, t, draw.choice([None, 1.0, 2.0]), draw.choice([None, 5.0])) for k in "ab" for t in draw.sample(range(60), 25)]
    want = []
    for k in "ab":
        before, own = object(), []
        for _, t, a, b in sorted((r for r in rows if r[0] == k), key=lambda r: r[1]):
            if (a, b) != before:
                own.append([k, t, a, b])
            before = (a, b)
        want += [(*v, i + 1, own[i + 1][1] if i + 1 < len(own) else None) for i, v in enumerate(own)]
    df = spark.createDataFrame(rows, "k string, t int, a double, b double")
    chunk = F.floor(F.col("t") / size)
    got = history.with_validity(history.changed_rows(df, ["k"], "t", ["a", "b"], chunk), ["k"], "t", chunk)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_all_unicode_white_space_is_trimmed(spark):
    cells = ["   New  York　\n", "Oceania", " ", "​x"]
    df = spark.createDataFrame([(c,) for c in cells], "continent string")
    assert [r[0] for r in df.select(surveillance.trimmed("continent")).collect()] == ["New  York", "Oceania", "", "​x"]
    df = spark.createDataFrame([(" north AMERICA\t",), ("America",), (None,)], "continent string")
    assert [r[0] for r in df.select(surveillance.known_continent()).collect()] == ["North America", None, None]


def test_rules_on_absent_columns_are_skipped_but_faults_are_not(spark):
    df = spark.createDataFrame([(1.0,)], "a double")
    suite = {"here": rules.SuiteRule("a > 0", True), "absent": rules.SuiteRule(lambda: F.col("b") > 0, True)}
    assert list(rules.applicable(df, suite)) == ["here"]
    with pytest.raises(AnalysisException):
        rules.applicable(df, {"wrong": rules.SuiteRule("no_such_function(a)", True)})


def test_published_figures_are_set_against_their_members(spark, tmp_path):
    # made-up nations: one with an odd spelling, one without a known continent, an area, and a repeated row
    day = "2021-01-01"
    rows = [
        (1, "QAA", " EUROPE ", day, 5.0), (2, "QAB", "Europe", day, 7.0), (3, "QAB", "Europe", day, 900.0), (4, "QAC", "Atlantis", day, 11.0),
        (5, "QAD", None, day, None), (6, "QAA-000001", "Europe", day, 400.0), (7, "AGG_WLD", None, day, 25.0), (8, "AGG_EUR", None, day, 12.0),
        (9, "AGG_ASI", None, day, 3.0), (10, "AGG_HIC", None, day, 8.0), (11, "AGG_WLD", None, "2021-01-02", None), (12, "AGG_EUR", None, "2021-02-30", 1.0),
    ]
    small = spark.createDataFrame(rows, "record_id long, iso_code string, continent string, date string, new_cases double")
    small.select(*[F.col(f.name) if f.name in small.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields]).write.parquet(f"{tmp_path}/daily_records.parquet")
    got = {(r[0], str(r[1])): tuple(r)[2:] for r in surveillance.aggregate_reconciliation(spark, str(tmp_path)).collect()}
    assert got == {
        ("AGG_WLD", day): (25.0, 23.0, 3, 2.0), ("AGG_EUR", day): (12.0, 12.0, 2, 0.0), ("AGG_ASI", day): (3.0, None, 0, None), ("AGG_WLD", "2021-01-02"): (None, None, 0, None),
    }


def _unnamed_place(spark, folder):
    # made-up places, the first of which is nameless in its first row, the last in all rows
    rows = [(1, "QAA", None, "2021-01-01", 5.0), (2, "QAA", "Aland", "2021-01-02", 7.0), (3, "QAB", "Bland", "2021-01-01", -1.0), (4, "QAC", None, "2021-01-03", 2.0)]
    small = spark.createDataFrame(rows, "record_id long, iso_code string, location string, date string, new_cases double")
    small.select(*[F.col(f.name) if f.name in small.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields]).write.parquet(f"{folder}/daily_records.parquet")
    return str(folder)


def test_a_place_without_a_name_stays_in_the_zero_filled_star(spark, tmp_path):
    star = warehouse_jobs.zero_filled_star(spark, _unnamed_place(spark, tmp_path))
    assert sorted(tuple(r)[:4] for r in star["Fact_Daily_Trend"].collect()) == [(1, 1, 1, 5), (2, 1, 2, 7), (3, 2, 1, 0), (4, 3, 3, 2)]
    assert sorted((r.location_sk, r.location) for r in star["Dim_Location_Context"].collect()) == [(1, "QAA"), (2, "Bland"), (3, "QAC")]


def test_both_facts_pair_up_although_a_place_has_no_name(spark, tmp_path):
    got = {r.measure: (r.n_equal, r.n_filled, r.n_differ) for r in warehouse_jobs.compare_fact_builds(spark, _unnamed_place(spark, tmp_path)).collect()}
    assert got["new_cases"] == (4, 0, 0) and got["total_cases"] == (0, 4, 0)


def test_medians_of_a_neighbourhood_equal_a_plain_loop():
    draw = np.random.default_rng(5)
    day = draw.permutation(400)[:250]
    series = pd.DataFrame({"record_id": range(250), "day": day, "new_cases": draw.integers(0, 90, 250) * 1.0})
    got = surveillance.neighbourhood_medians(series, 28, block=64).set_index("record_id")
    for i, d in enumerate(day):
        near = series.new_cases[abs(day - d) <= 28]
        assert (got.median_cases[i], got.mad[i]) == (near.median(), (near - near.median()).abs().median())


def test_the_cleaned_layer_is_shuffled_into_as_many_partitions_as_its_rows_need(spark, tmp_path, monkeypatch):
    seen, setting = [], "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    monkeypatch.setattr(session, "PARTITION_ROWS", 1)
    monkeypatch.setattr(warehouse_jobs, "_staged", lambda spark, df, path: seen.append(int(spark.conf.get(setting))))
    rows = spark.range(50).selectExpr("id AS record_id", *[f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in RAW_SCHEMA.fields if f.name != "record_id"])
    warehouse_jobs.clean_layer(rows, str(tmp_path))
    assert seen == [51, 51] and spark.conf.get(setting) == before
