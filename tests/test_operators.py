"""Hand-worked cases for the operators, on small frames built here (odd rows included)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from panelforge.functions import audit_text, parse_iso_date, round_half_even, round_to_long
from panelforge.functions.distributions import chi2_sf, t_two_sided_p
from panelforge.operators import cleaning, missing, profile, quality, rules, scans, warehouse
from panelforge.operators.cleaning import AuditedFrame


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_aggregate_prefix_is_literal(spark):
    df = spark.createDataFrame([(1, "AGG_WRL"), (2, "AGGX"), (3, None), (4, "QAB"), (5, "agg_wld")], "record_id long, iso_code string")
    kept = df.filter(~F.coalesce(F.col("iso_code").startswith("AGG_"), F.lit(False)))
    assert sorted(r.record_id for r in kept.collect()) == [2, 3, 4, 5]


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (-0.5,), (None,), (1.015,)], "v double")
    out = df.select(round_to_long("v").alias("w"), round_half_even("v", 2).alias("r")).collect()
    assert [r.w for r in out] == [0, 2, 2, 0, 0, 1]
    assert out[5].r == 1.01


def test_lenient_dates(spark):
    df = spark.createDataFrame([("2021-02-30",), ("2021-01-05",), ("n/a",), ("",), (None,), ("2022-13-01",), (" 2021-01-05",)], "d string")
    got = [r.p for r in df.select(parse_iso_date("d").alias("p")).collect()]
    assert got == [None, dt.date(2021, 1, 5), None, None, None, None, None]


def test_audit_text(spark):
    df = spark.createDataFrame([(-1500.0,), (0.0,), (1e7,), (12.25,), (None,)], "v double")
    assert [r.t for r in df.select(audit_text("v").alias("t")).collect()] == ["-1500.0", "0.0", "10000000.0", "12.25", None]
    exact = [1e30, -1.5e-4, 1e-12, 12345678.9, 1.23456789012e8, 0.1 + 0.2, 1e7 / 3, 5e-324, -1.7976931348623157e308]
    texts = [r.t for r in spark.createDataFrame([(v,) for v in exact], "v double").select(audit_text("v").alias("t")).collect()]
    assert [float(t) for t in texts] == exact and not any("E" in t for t in texts)
    assert texts[1] == "-0.00015" and texts[3] == "12345678.9"


def test_completeness_counts_cells(spark):
    df = spark.createDataFrame([(1, None, None), (2, 1.0, None), (3, 1.0, 2.0), (4, 3.0, 4.0)], "record_id long, a double, b double")
    m = quality.metrics(df, ["a", "b"], ["record_id"], {}, {}).first()
    null_cells = m["null__a"] + m["null__b"]
    assert null_cells == 3 and m["flagged_rows"] == 2
    assert round(1 - null_cells / (4 * 2), 4) == 0.625


def test_uniqueness_census_and_quick_scores(spark):
    df = spark.createDataFrame([("A",), ("A",), ("B",), ("C",)], "k string")
    m = quality.metrics(df, ["k"], ["k"], {}, {}).first()
    assert m["dup_rows"] == 2
    census = quality.duplicate_census(df, ["k"]).first()
    assert (census.rows_in_duplicate_groups, census.surplus_rows, census.rows_after_dedup) == (2, 1, 3)
    assert quality.quick_scores(df, ["k"], []).first().uniqueness == 0.75


def test_null_keys_are_equal_in_groups(spark):
    df = spark.createDataFrame([(None, None), (None, None), ("A", None)], "k string, d string")
    census = quality.duplicate_census(df, ["k", "d"]).first()
    assert census.rows_in_duplicate_groups == 2


def test_validity_and_consistency_null_policies(spark):
    df = spark.createDataFrame([(True,), (None,), (False,), (True,)], "v boolean")
    m = quality.metrics(df, [], [], {"r": F.col("v")}, {"r": F.col("v")}).first()
    assert m["validity_issues"] == 2 and m["consistency_issues"] == 1


def test_timeliness(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 1),), (dt.date(2023, 12, 31),), (dt.date(2024, 2, 1),), (None,)], "d date"
    )
    m = quality.metrics(df, [], [], {}, {}, "d", dt.date(2024, 1, 31), 30).first()
    assert (m["stale_rows"], m["future_rows"]) == (1, 1)


def test_forward_fill_then_zero(spark):
    df = spark.createDataFrame([(1, "A", None), (2, "A", 5.0), (3, "A", None), (4, "A", 3.0)], "record_id long, iso_code string, v double")
    frame = AuditedFrame.start(df).forward_fill(["v"])
    assert [r.v for r in frame.clean().orderBy("record_id").collect()] == [None, 5.0, 5.0, 3.0]
    zero = frame.zero_fill_leading(["v"]).clean().orderBy("record_id")
    assert [r.v for r in zero.collect()] == [0.0, 5.0, 5.0, 3.0]


def test_running_max_keeps_nulls(spark):
    df = spark.createDataFrame([(1, "A", None), (2, "A", 5.0), (3, "A", None), (4, "A", 3.0)], "record_id long, iso_code string, v double")
    out = scans.running_max(df, ["v"], "iso_code", ["record_id"], scans.record_chunk("record_id", 2), "rep").orderBy("record_id")
    assert rows(out, "v", "rep") == [(None, False), (5.0, False), (None, False), (5.0, True)]


def test_clip_floor_reads_null_as_zero(spark):
    df = spark.createDataFrame([(-2.0,), (None,), (3.0,)], "v double")
    assert [r.v for r in cleaning.clip_values(df, ["v"], 0.0).collect()] == [0.0, None, 3.0]
    assert [r.v for r in cleaning.clip_values(df, ["v"], 1.0).collect()] == [1.0, 1.0, 3.0]


def test_script_block_fill_then_dedup(spark):
    from panelforge.plans import panels

    df = spark.createDataFrame(
        [(1, "QAB", "2021-01-01", 10.0), (2, "QAB", "2021-01-01", 20.0), (3, "QAB", "2021-01-02", None)],
        "record_id long, iso_code string, date string, total_cases double",
    ).withColumns({c: F.lit(0.0) for c in ["new_cases", "new_deaths", "total_deaths", "people_vaccinated", "new_tests", "stringency_index"]})
    out = panels.reconciled_panels(df).orderBy("date")
    assert rows(out, "date", "total_cases") == [(dt.date(2021, 1, 1), 10), (dt.date(2021, 1, 2), 20)]


def test_chi2_with_yates(spark):
    ct = spark.createDataFrame([("A", 10, 20), ("B", 20, 10)], "g string, n_missing long, n_present long")
    r = missing.chi2_test(spark, ct).first()
    assert (r.chi2, r.dof, r.p_value) == (5.4, 1, 0.020137)
    assert r.verdict == "MAR"


def test_chi2_one_class(spark):
    ct = spark.createDataFrame([("A", 0, 20), ("B", 0, 10)], "g string, n_missing long, n_present long")
    r = missing.chi2_test(spark, ct).first()
    assert (r.chi2, r.dof, r.p_value, r.verdict) == (0.0, 0, 1.0, "MCAR")


def test_logistic_closed_form(spark):
    data = [(None if i < 10 else 1.0, 0.0) for i in range(30)] + [(None if i < 20 else 1.0, 1.0) for i in range(30)]
    df = spark.createDataFrame(data, "y double, g double")
    r = missing.logistic_missingness(spark, df, "y", ["g"]).first()
    assert math.isclose(r.pseudo_r2, 0.0817, abs_tol=1e-4)
    assert math.isclose(r.aic, 80.38, abs_tol=0.01)


def test_pooled_t(spark):
    data = [(None, float(v)) for v in range(1, 6)] + [(1.0, float(v)) for v in range(3, 8)]
    df = spark.createDataFrame(data, "target double, proxy double")
    r = missing.pooled_t_tests(spark, df, "target", ["proxy"]).first()
    assert (r.t, r.p_value) == (-2.0, 0.080516)


def test_distribution_tails():
    assert math.isclose(chi2_sf(3.841458820694124, 1), 0.05, rel_tol=1e-9)
    assert math.isclose(t_two_sided_p(2.0, 8), 0.08051623795726257, rel_tol=1e-9)


def test_functional_dependency(spark):
    ok = spark.createDataFrame([("a", 1.0), ("a", None), ("b", 2.0)], "x string, y double")
    bad = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", 2.0)], "x string, y double")
    assert warehouse.discover_fd(ok, ["x"], ["y"]).count() == 1
    assert warehouse.discover_fd(bad, ["x"], ["y"]).count() == 0


def _first_aggregate(df, capsys) -> str:
    """The plan's aggregate nearest to the input rows."""
    df.explain()
    return [line for line in capsys.readouterr().out.splitlines() if "Aggregate(" in line][-1]


def test_repeated_rows_merge_before_dependencies_are_sorted(spark, capsys):
    df = spark.createDataFrame([("a", "u")] * 50 + [("b", "u"), ("b", None)], "x string, y string")
    found = warehouse.discover_fd(df, ["x"], ["y"])
    assert sorted(map(tuple, found.collect())) == [("x", "y", 2, 1, 0.5)]
    assert "HashAggregate" in _first_aggregate(found, capsys)


def test_repeated_rows_merge_before_hierarchies_are_tested(spark, capsys):
    df = spark.createDataFrame([("a", "u")] * 50 + [("b", "u"), ("b", "v"), ("c", None)], "x string, y string")
    tested = warehouse.validate_hierarchy(df, [("h", "x", "y")])
    assert sorted(map(tuple, tested.collect())) == [("h", "x", "y", 2, 1, False)]
    assert "HashAggregate" in _first_aggregate(tested, capsys)


def test_dim_time_spans_gaps(spark):
    df = spark.createDataFrame([(dt.date(2020, 2, 28),), (dt.date(2020, 3, 1),)], "date date")
    out = warehouse.dim_time(df, dt.datetime(2025, 1, 1)).orderBy("time_sk")
    assert rows(out, "day_of_week", "days_since_start") == [(4, 58), (5, 59), (6, 60)]


def test_per_capita_and_fatality(spark):
    df = spark.createDataFrame([(500.0, 2_000_000.0), (500.0, 0.0), (500.0, None)], "tc double, pop double")
    m = warehouse.per_capita(F.col("tc"), F.col("tc"), F.col("tc"), F.col("tc"), F.col("pop"))
    assert [r.c for r in df.select(m["cases_per_million"].alias("c")).collect()] == [250.0, None, None]
    f = spark.createDataFrame([(99.0, 3.0), (100.0, 3.0), (100.0, 150.0), (100.0, None)], "c double, d double")
    got = [r.r for r in f.select(warehouse.fatality_ratio(F.col("c"), F.col("d")).alias("r")).collect()]
    assert got == [None, 3.0, 100.0, None]


def test_orphan_rows_and_keys(spark):
    fact = spark.createDataFrame([(1,), (9,), (9,)], "location_sk int")
    dim = spark.createDataFrame([(1,)], "location_sk int")
    assert warehouse.orphan_row_counts(fact, [("location_sk", dim)]).first().orphan_rows == 2
    assert warehouse.orphan_keys(fact, [("location_sk", dim)]).first().missing_keys == 1
    with pytest.raises(warehouse.OrphanKeysError):
        warehouse.assert_no_missing_keys(warehouse.orphan_keys(fact, [("location_sk", dim)]))


def test_orphan_gate_fails_with_examples(spark):
    df = spark.createDataFrame([(1, 1, None), (2, 1, 3)], "record_id long, location_sk int, time_sk int")
    assert warehouse.orphan_gate(df, ["location_sk", "time_sk"], "drop").count() == 1
    with pytest.raises(warehouse.OrphanKeysError, match="1 rows"):
        warehouse.orphan_gate(df, ["location_sk", "time_sk"], "fail")


def test_semi_additive_rollup(spark):
    rows_ = [("X", 2021, 1, 10.0), ("X", 2021, 1, 30.0), ("X", 2021, 2, 5.0), ("X", 2021, 2, 20.0)]
    df = spark.createDataFrame(rows_, "continent string, year int, location_sk int, total_cases double")
    cat = spark.createDataFrame([("total_cases", "semi_additive")], "measure string, additivity string")
    out = warehouse.additivity_rollup(df, cat, ["continent", "year"], "location_sk", ["total_cases"]).first()
    assert out.total_cases == 50.0


def test_rules_have_no_null_verdicts(spark):
    df = spark.createDataFrame(
        [(None, None, None, None, None, None, None, None, None, None, None)],
        "iso_code string, date string, continent string, location string, new_cases double, total_cases double, "
        "new_deaths double, total_deaths double, population double, gdp_per_capita double, hospital_beds_per_thousand double",
    )
    verdicts = df.select(*[v.alias(k) for k, v in {**rules.domain_rules(), **rules.cross_column_rules()}.items()]).first()
    assert all(v is not None for v in verdicts)
    assert verdicts.code_ok is False and verdicts.new_cases_ok is True and verdicts.national_has_continent is True


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (3.0,), (None,)], "v double")
    hist, info = profile.equal_width_histogram(spark, df, "v", 3)
    assert [r.n_values for r in hist.collect()] == [1, 1, 2]
    same = spark.createDataFrame([(5.0,), (5.0,)], "v double")
    hist, _ = profile.equal_width_histogram(spark, same, "v", 3)
    assert [r.n_values for r in hist.collect()] == [2, 0, 0]


def test_seeded_sample_is_exact_and_stable(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "record_id")
    a = {r.record_id for r in profile.seeded_sample(df, 100, 42).collect()}
    b = {r.record_id for r in profile.seeded_sample(df.repartition(7), 100, 42).collect()}
    c = {r.record_id for r in profile.seeded_sample(df, 100, 7).collect()}
    assert len(a) == 100 and a == b and a != c
    assert profile.seeded_sample(df.limit(10), 100, 42).count() == 10


def test_roll_ups_spread_over_more_tasks_as_the_fact_grows(spark, monkeypatch):
    monkeypatch.setattr(warehouse, "ROLLUP_ROWS", 10)
    fact = spark.range(300).selectExpr("CAST(id % 30 AS INT) AS location_sk", "CAST(id DIV 30 AS INT) AS time_sk", "CAST(id AS DOUBLE) AS new_cases")
    places = spark.range(30).selectExpr("CAST(id AS INT) AS location_sk", "concat('Q', id) AS iso_code", "IF(id < 10, 'North', 'South') AS continent")
    days = spark.range(10).selectExpr("CAST(id AS INT) AS time_sk", "date_add(DATE '2021-12-27', CAST(id AS INT)) AS date").selectExpr("*", "year(date) AS year")
    cube = warehouse.rollup_cube(fact, places, days, ["iso_code", "continent"], ["date", "year"], {"new_cases": "additive"}, ["new_cases"])
    assert cube.rdd.getNumPartitions() >= 31
    got = {tuple(r)[:4]: r.new_cases for r in cube.collect()}
    assert len(got) == (30 + 2) * (10 + 2)
    assert got["continent", "North", "year", "2022"] == sum(i for i in range(150, 300) if i % 30 < 10)
    assert got["iso_code", "Q7", "date", "2021-12-28"] == 37.0
