"""The updatable star: whatever the order of deliveries, it ends as if all rows had come at once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from panelforge.operators import warehouse
from panelforge.plans import panels, star_updates


def measures(store: star_updates.StarStore) -> set:
    fact = store.read("Fact_Daily_Trend").join(store.read("Dim_Location_Context").select("location_sk", "iso_code", "continent"), "location_sk")
    return set(map(tuple, fact.join(store.read("Dim_Time").select("time_sk", "date"), "time_sk").select("iso_code", "continent", "date", *warehouse.FACT_MEASURES).collect()))


@pytest.fixture(scope="module")
def raw(spark, data_root):
    return panels.raw(spark, os.path.join(data_root, "sf0.001")).persist()


@pytest.fixture(scope="module")
def whole(spark, raw, tmp_path_factory) -> set:
    store = star_updates.StarStore(spark, str(tmp_path_factory.mktemp("whole")))
    star_updates.add_delivery(store, raw)
    return measures(store)


def test_deliveries_in_any_order_end_in_the_same_star(spark, raw, whole, tmp_path):
    store = star_updates.StarStore(spark, str(tmp_path))
    part = F.pmod(F.xxhash64("record_id"), F.lit(3))  # so every entity and day gets late rows
    keys: dict = {}
    for i in (2, 0, 1):
        star_updates.add_delivery(store, raw.where(part == i))
        now = {r.iso_code: r.location_sk for r in store.read("Dim_Location_Context").collect()}
        assert keys.items() <= now.items() and sorted(now.values()) == list(range(1, len(now) + 1))
        keys = now
    assert measures(store) == whole


def test_the_same_delivery_twice_changes_nothing(spark, raw, tmp_path):
    store = star_updates.StarStore(spark, str(tmp_path))
    assert star_updates.add_delivery(store, raw) == 1
    before = {name: sorted(os.listdir(tmp_path / name)) for name in star_updates.SCHEMAS}
    assert star_updates.add_delivery(store, raw.where("record_id % 2 = 0")) == 1
    assert {name: sorted(os.listdir(tmp_path / name)) for name in star_updates.SCHEMAS} == before


def test_a_withdrawn_delivery_leaves_no_trace_in_the_measures(spark, raw, tmp_path):
    kept, both = (star_updates.StarStore(spark, str(tmp_path / n)) for n in ("kept", "both"))
    late = F.col("date") >= "2023-10-01"  # whole months come and go
    star_updates.add_delivery(kept, raw.where(~late | F.col("date").isNull()))
    star_updates.add_delivery(both, raw)
    assert star_updates.withdraw_rows(both, late) > 0
    assert measures(both) == measures(kept)
    assert star_updates.withdraw_rows(both, late) == 0


def test_only_months_that_changed_are_written(spark, raw, tmp_path):
    store = star_updates.StarStore(spark, str(tmp_path))
    last = raw.where("date LIKE '2024-12-%' AND iso_code NOT LIKE 'AGG%'").agg(F.max("record_id")).first()[0]
    star_updates.add_delivery(store, raw.where(F.col("record_id") != last))
    months = tmp_path / "Fact_Daily_Trend"
    before = {m: set(os.listdir(months / m)) for m in os.listdir(months) if m.startswith("month")}
    star_updates.add_delivery(store, raw.where(F.col("record_id") == last))
    changed = {m for m, files in before.items() if set(os.listdir(months / m)) != files}
    assert changed <= {"month=202412"}


def test_a_stopped_delivery_can_be_repeated(spark, raw, whole, tmp_path, monkeypatch):
    store = star_updates.StarStore(spark, str(tmp_path))
    early = F.coalesce(F.col("date") < "2022-06-01", F.lit(True))
    star_updates.add_delivery(store, raw.where(early))
    write = star_updates.StarStore.write

    def stop_before_panels(self, name, rows, whole=True):
        if name == "Daily_Panels":
            raise RuntimeError("stopped")
        write(self, name, rows, whole)

    monkeypatch.setattr(star_updates.StarStore, "write", stop_before_panels)
    with pytest.raises(RuntimeError, match="stopped"):
        star_updates.add_delivery(store, raw.where(~early))
    monkeypatch.setattr(star_updates.StarStore, "write", write)
    star_updates.add_delivery(store, raw.where(~early))
    assert measures(store) == whole


def test_a_first_load_joins_no_absent_tables(spark, raw, tmp_path, capsys):
    store = star_updates.StarStore(spark, str(tmp_path))
    raw.select("record_id").join(store.read("Rows").select("record_id"), "record_id", "left_anti").explain()
    assert "Join" not in capsys.readouterr().out


def test_months_are_replaced_without_a_copy(spark, tmp_path):
    store, folder = star_updates.StarStore(spark, str(tmp_path / "star")), str(tmp_path / "copies")
    zeros = [F.lit(0.0).alias(c) for c in panels.EPIDEMIC_MEASURES + ["people_vaccinated", "new_tests", "stringency_index"]]
    days = spark.range(6).select(F.col("id").alias("record_id"), F.lit("AAA").alias("iso_code"), F.lit(None).cast("date").alias("date"), *zeros, (F.col("id") % 3).cast("int").alias("month"))
    store.write("Daily_Panels", days)
    ids = lambda: sorted(r.record_id for r in store.read("Daily_Panels").collect())
    store.replace("Daily_Panels", store.read("Daily_Panels").where("record_id <> 4"), [0, 1], folder)
    assert ids() == [0, 1, 2, 3, 5] and not os.path.exists(folder)
    store.replace("Daily_Panels", store.read("Daily_Panels").where("month <> 1"), [1, 2], folder)  # one month is left without rows
    assert ids() == [0, 2, 3, 5]
