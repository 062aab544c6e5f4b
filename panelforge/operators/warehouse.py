"""Dimensional modelling and warehouse builds: dimensions, facts, keys, gates and roll-ups.

Joins to dimensions are plain equi-joins; adaptive query execution turns them into broadcast
joins when the runtime size of a dimension is below the broadcast threshold, and keeps a
shuffle join otherwise. Nothing here forces a broadcast of a table that grows with the data.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.functions import month_label, quarter_label, round_half_even, safe_ratio
from panelforge.operators import scans

LOG = logging.getLogger(__name__)

CALENDAR_EPOCH = dt.date(2020, 1, 1)

# Buckets of row ids for dense key numbering (rows per bucket).
KEY_BUCKET_ROWS = 1 << 20


class OrphanKeysError(RuntimeError):
    """Raised when rows reference keys missing from a dimension and the policy is to fail."""


def calendar_attributes(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add month (``YYYY-MM``), quarter (``YYYYQn``) and year; a NULL date gives NULL in all three."""
    d = F.col(date_col)
    return df.withColumns({"month": month_label(d), "quarter": quarter_label(d), "year": F.year(d)})


def dim_time(dates: DataFrame, run_ts: dt.datetime, date_col: str = "date", epoch: dt.date = CALENDAR_EPOCH) -> DataFrame:
    """Every day from the first to the last non-NULL date, gaps included, with calendar attributes.

    ``time_sk`` is days since the first date plus one, so it needs no sort and no shuffle.
    """
    bounds = dates.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    days = bounds.filter(F.col("lo").isNotNull()).select(
        F.col("lo"), F.explode(F.sequence(F.col("lo"), F.col("hi"), F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    d = F.col("date")
    return days.select(
        (F.datediff(d, F.col("lo")) + 1).cast("int").alias("time_sk"),
        d,
        month_label(d).alias("month"),
        quarter_label(d).alias("quarter"),
        F.year(d).alias("year"),
        F.weekday(d).alias("day_of_week"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        F.datediff(d, F.lit(epoch)).alias("days_since_start"),
        F.lit(run_ts).cast("timestamp").alias("etl_loaded_at"),
    )


LOCATION_DIM_COLUMNS = [
    "iso_code",
    "location",
    "continent",
    "population",
    "population_density",
    "median_age",
    "gdp_per_capita",
    "hospital_beds_per_thousand",
    "human_development_index",
]
NUMERIC_ATTRIBUTES = [
    "population",
    "population_density",
    "median_age",
    "gdp_per_capita",
    "hospital_beds_per_thousand",
    "human_development_index",
]


def dim_location(locations: DataFrame, run_ts: dt.datetime | None, row_id: str = "record_id", key_type: str = "int") -> DataFrame:
    """One row per non-NULL code (its first row by row id), keys 1..N in order of first appearance.

    Numeric attributes are coerced with ``try_cast`` (values that are not numbers become
    NULL); text attributes are kept as they are.
    """
    present = locations.filter(F.col("iso_code").isNotNull())
    first = scans.first_per_key(present.select(row_id, *[c for c in LOCATION_DIM_COLUMNS if c in present.columns]), ["iso_code"], row_id)
    typed = first.withColumns({c: F.col(c).try_cast("double") for c in NUMERIC_ATTRIBUTES if c in first.columns})
    keyed = scans.dense_keys(typed, "location_sk", [row_id], scans.record_chunk(row_id, KEY_BUCKET_ROWS))
    cols = [F.col("location_sk").cast(key_type).alias("location_sk"), *[c for c in LOCATION_DIM_COLUMNS if c in typed.columns]]
    if run_ts is not None:
        cols.append(F.lit(run_ts).cast("timestamp").alias("etl_loaded_at"))
    return keyed.select(*cols)


def lookup_keys(panel: DataFrame, dim_loc: DataFrame, dim_day: DataFrame, loc_extra: dict[str, str] | None = None) -> DataFrame:
    """Resolve ``iso_code`` to ``location_sk`` and ``date`` to ``time_sk``; a miss gives NULL.

    ``loc_extra`` maps location attributes to output names to bring along from the same join.
    """
    extra = [F.col(c).alias(n) for c, n in (loc_extra or {}).items()]
    loc = dim_loc.select(F.col("iso_code").alias("__code"), "location_sk", *extra)
    day = dim_day.select(F.col("date").alias("__day"), "time_sk")
    out = panel.join(loc, panel["iso_code"] == loc["__code"], "left").drop("__code")
    return out.join(day, out["date"] == day["__day"], "left").drop("__day")


def orphan_gate(
    df: DataFrame, keys: list[str], policy: str = "fail", examples: int = 3, dropped: Observation | None = None
) -> DataFrame:
    """Rows whose keys did not resolve: drop them (``drop``), or stop the job (``fail``).

    With ``fail`` the orphan count and up to ``examples`` example rows are in the error; no
    write happens before the gate is passed. Otherwise the input is returned unchanged. With
    ``drop``, ``dropped`` receives the number of dropped rows as ``orphans`` once the rows are used.
    """
    orphan = F.lit(False)
    for k in keys:
        orphan = orphan | F.col(k).isNull()
    if policy == "drop":
        if dropped is not None:
            df = df.observe(dropped, F.count_if(orphan).alias("orphans"))
        return df.filter(~orphan)
    if policy != "fail":
        raise ValueError(f"policy must be 'fail' or 'drop', not {policy!r}")
    bad = df.filter(orphan)
    n_bad = bad.count()
    if n_bad:
        sample = [r.asDict() for r in bad.limit(examples).collect()]
        raise OrphanKeysError(f"{n_bad} rows have unresolved keys {keys}; examples: {sample}")
    return df


#: The derived measures of the fact, and the stored ones that each needs.
DERIVED_FROM = {
    "cases_per_million": ["total_cases"],
    "deaths_per_million": ["total_deaths"],
    "tests_per_thousand": ["new_tests"],
    "vaccination_coverage_pct": ["people_vaccinated"],
    "cfr_pct": ["total_cases", "total_deaths"],
}
FACT_MEASURES = ["new_cases", "total_cases", "new_deaths", "total_deaths", "new_tests", "stringency_index", "people_vaccinated", *DERIVED_FROM]


def per_capita(total_cases: Column, total_deaths: Column, new_tests: Column, vaccinated: Column, population: Column) -> dict[str, Column]:
    """Population-normalised measures: divide, then scale, then round half-even.

    Cases and deaths per million (2 decimals), tests per thousand (4), vaccination coverage
    percent (2, not capped). Zero or NULL population gives NULL.
    """
    pop = F.when(population != 0, population)
    return {
        "cases_per_million": round_half_even(safe_ratio(total_cases, pop) * F.lit(1_000_000.0), 2),
        "deaths_per_million": round_half_even(safe_ratio(total_deaths, pop) * F.lit(1_000_000.0), 2),
        "tests_per_thousand": round_half_even(safe_ratio(new_tests, pop) * F.lit(1_000.0), 4),
        "vaccination_coverage_pct": round_half_even(safe_ratio(vaccinated, pop) * F.lit(100.0), 2),
    }


def fatality_ratio(total_cases: Column, total_deaths: Column, min_cases: float = 100.0) -> Column:
    """100 x deaths / cases clamped to [0, 100], 3 decimals; NULL below ``min_cases`` or without deaths."""
    ratio = F.lit(100.0) * total_deaths / total_cases
    clamped = F.least(F.greatest(ratio, F.lit(0.0)), F.lit(100.0))
    return F.when((total_cases >= F.lit(min_cases)) & total_deaths.isNotNull(), round_half_even(clamped, 3))


def join_panels(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join two panels on their keys with NULL matching NULL; repeated keys multiply rows."""
    right_renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        part = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = part if cond is None else cond & part
    return left.join(right_renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def _side_by_side(epidemic: DataFrame, prevention: DataFrame | None, measures: list[str]) -> DataFrame:
    """Epidemic rows with the prevention measures of the same (code, date) attached.

    With ``prevention=None`` the epidemic rows already carry those measures (both panels were
    cleaned in one pass), and no join is needed.
    """
    if prevention is None:
        return epidemic
    prev = prevention.select(F.col("iso_code").alias("__p_code"), F.col("date").alias("__p_date"), *measures)
    return epidemic.join(
        prev, (epidemic["iso_code"] == prev["__p_code"]) & (epidemic["date"] == prev["__p_date"]), "left"
    ).drop("__p_code", "__p_date")


def fact_enriched(keyed: DataFrame, run_ts: dt.datetime, numbered: bool = True) -> DataFrame:
    """The main fact from key-resolved panel rows: cumulatives repaired, flows clipped, derived measures.

    ``keyed`` holds both panels' measures, ``location_sk``, ``time_sk`` and the population as
    ``__pop``; write it before the call, because numbering reads it a second time. Per location in
    date order, cumulatives become their running maximum (NULL stays NULL); negative flows
    become 0; per-capita measures and the fatality ratio use the repaired values. ``fact_sk`` is 1..N
    in (location, date) order; ``numbered=False`` leaves it out for callers that don't need
    it. Measures that ``keyed`` lacks are left out, and so are those derived from them.
    ``__repairs`` counts the repaired cells of a row.

    A location has one row per day, so a window over one location never exceeds the calendar.
    """
    cumulative = [c for c in ("total_cases", "total_deaths", "people_vaccinated") if c in keyed.columns]
    if numbered:
        keyed = scans.dense_keys(keyed, "fact_sk", ["date", "record_id"], F.col("location_sk"))
    so_far = Window.partitionBy("location_sk").orderBy("date", "record_id").rowsBetween(Window.unboundedPreceding, 0)
    best = keyed.withColumns({f"__max_{c}": F.max(c).over(so_far) for c in cumulative})
    repairs = sum((F.coalesce((F.col(c) < F.col(f"__max_{c}")).cast("int"), F.lit(0)) for c in cumulative), F.lit(0))
    repaired = best.withColumn("__repairs", repairs).withColumns(
        {c: F.when(F.col(c).isNotNull(), F.col(f"__max_{c}")) for c in cumulative}
    )
    flows = [c for c in ("new_cases", "new_deaths", "new_tests") if c in keyed.columns]
    clipped = repaired.withColumns({c: F.when(F.col(c) < 0, F.lit(0.0)).otherwise(F.col(c)) for c in flows})
    derived = per_capita(
        F.col("total_cases"), F.col("total_deaths"), F.col("new_tests"), F.col("people_vaccinated"), F.col("__pop")
    )
    derived["cfr_pct"] = fatality_ratio(F.col("total_cases"), F.col("total_deaths"))
    derived = {name: c for name, c in derived.items() if set(DERIVED_FROM[name]) <= set(keyed.columns)}
    enriched = clipped.withColumns(derived)
    return enriched.select(
        *([F.col("fact_sk").cast("long")] if numbered else []),
        F.col("location_sk").cast("int"),
        F.col("time_sk").cast("int"),
        *[m for m in FACT_MEASURES if m in enriched.columns],
        F.lit(run_ts).cast("timestamp").alias("etl_loaded_at"),
        "__repairs",
    )


def fact_lenient(epidemic: DataFrame, prevention: DataFrame | None, dim_loc: DataFrame, dim_day: DataFrame) -> DataFrame:
    """First-cut fact: panels joined, keys resolved, unresolved rows dropped; measures copied.

    ``fact_sk`` numbers the kept rows 1..N in the epidemic row's ``record_id`` order.
    """
    joined = _side_by_side(epidemic, prevention, ["people_vaccinated", "stringency_index"])
    kept = orphan_gate(lookup_keys(joined, dim_loc, dim_day), ["location_sk", "time_sk"], "drop")
    keyed = scans.dense_keys(kept, "fact_sk", ["record_id"], scans.record_chunk("record_id", KEY_BUCKET_ROWS))
    return keyed.select(
        F.col("fact_sk").cast("long"),
        F.col("location_sk").cast("int"),
        F.col("time_sk").cast("int"),
        "new_cases",
        "total_cases",
        "new_deaths",
        "total_deaths",
        "people_vaccinated",
        "stringency_index",
    )


def fact_zero_filled(epidemic: DataFrame, prevention: DataFrame | None, dim_loc: DataFrame, dim_day: DataFrame) -> DataFrame:
    """Integer fact of the reconciled panels; prevention measures zero-filled; fails on orphans.

    ``epidemic`` must carry ``record_id`` (the first row's id of each key) for the key order;
    with ``prevention=None`` it also carries the prevention measures.
    """
    joined = _side_by_side(epidemic, prevention, ["new_tests", "people_vaccinated", "stringency_index"])
    keyed = orphan_gate(lookup_keys(joined, dim_loc, dim_day), ["location_sk", "time_sk"], "fail")
    numbered = scans.dense_keys(keyed, "fact_sk", ["record_id"], scans.record_chunk("record_id", KEY_BUCKET_ROWS))
    return numbered.select(
        F.col("fact_sk").cast("long"),
        F.col("location_sk").cast("long"),
        F.col("time_sk").cast("long"),
        F.col("new_cases").cast("long"),
        F.col("total_cases").cast("long"),
        F.col("new_deaths").cast("long"),
        F.col("total_deaths").cast("long"),
        F.rint(F.coalesce("new_tests", F.lit(0.0))).cast("long").alias("new_tests"),
        round_half_even(F.coalesce("stringency_index", F.lit(0.0)), 3).alias("stringency_index"),
        F.rint(F.coalesce("people_vaccinated", F.lit(0.0))).cast("long").alias("people_vaccinated"),
    )


def star_join(fact: DataFrame, dim_loc: DataFrame, dim_day: DataFrame, columns: list[str]) -> DataFrame:
    """Inner-join the fact to both dimensions: analysis-ready rows."""
    loc = dim_loc.select(F.col("location_sk").alias("__l"), "iso_code", "continent")
    day = dim_day.select(F.col("time_sk").alias("__t"), "date", "year")
    out = fact.join(loc, fact["location_sk"] == loc["__l"]).join(day, F.col("time_sk") == day["__t"])
    return out.select(*columns)


def additivity_rollup(rows: DataFrame, catalog: DataFrame, group: list[str], entity: str, measures: list[str]) -> DataFrame:
    """Roll measures up to ``group`` by each measure's additivity class from the catalog.

    additive: sum of values; semi_additive: per entity the maximum within the group, then the
    sum of those maxima; non_additive: mean of values (carried as sum and count so that the
    partial aggregation stays exact). A measure without values in a group is NULL.
    """
    classes = {r["measure"]: r["additivity"] for r in catalog.select("measure", "additivity").collect()}
    per_entity = rows.groupBy(*group, entity).agg(
        *[
            (F.max(m) if classes.get(m) == "semi_additive" else F.sum(m)).alias(m)
            for m in measures
        ],
        *[F.count(m).alias(f"__n_{m}") for m in measures if classes.get(m) == "non_additive"],
    )
    exprs = []
    for m in measures:
        kind = classes.get(m)
        if kind == "non_additive":
            exprs.append((F.sum(m) / F.sum(f"__n_{m}")).alias(m))
        else:
            exprs.append(F.sum(m).alias(m))
    return per_entity.groupBy(*group).agg(*exprs)


#: Fact rows that one task of a roll-up takes.
ROLLUP_ROWS = 1 << 17


def rollup_cube(
    fact: DataFrame, dim_loc: DataFrame, dim_day: DataFrame, geography: list[str], calendar: list[str], additivity: dict[str, str], measures: list[str]
) -> DataFrame:
    """Roll-ups at every pair of a geography and a calendar level, with members as text.

    ``additivity`` gives the class of the measures to aggregate; others come out NULL. Each location is
    rolled up per period first: sums and maxima of that step serve all geography levels, and a
    semi-additive measure needs its maximum per location anyway. NULL members have no row.

    At the finest levels there are as many groups as fact rows, so the number of tasks follows the fact's
    size and a task's memory stays the same.
    """
    tasks = max(fact.sparkSession.sparkContext.defaultParallelism, fact.count() // ROLLUP_ROWS + 1)

    def members(levels: list[str], level: str, member: str) -> Column:
        return F.inline(F.array(*[F.struct(F.lit(c).alias(level), F.col(c).cast("string").alias(member)) for c in levels]))

    kinds = {m: additivity.get(m) for m in measures if m in fact.columns}
    own = fact.select("location_sk", "time_sk", *[m for m, k in kinds.items() if k]).repartition(tasks, "location_sk")
    rows = own.join(dim_day.select("time_sk", *[F.col(c) for c in calendar]), "time_sk")
    per_location = (
        rows.select("location_sk", *[m for m, k in kinds.items() if k], members(calendar, "time_level", "time_member"))
        .where("time_member IS NOT NULL")
        .groupBy("location_sk", "time_level", "time_member")
        .agg(
            F.count(F.lit(1)).alias("__rows"),
            *[(F.max(m) if k == "semi_additive" else F.sum(m)).alias(m) for m, k in kinds.items() if k],
            *[F.count(m).alias(f"__n_{m}") for m, k in kinds.items() if k == "non_additive"],
        )
    )
    places = dim_loc.select("location_sk", members(geography, "geo_level", "geo_member")).where("geo_member IS NOT NULL")

    def total(m: str) -> Column:
        kind = kinds.get(m)
        if kind is None:
            return F.lit(None).cast("double").alias(m)
        return (F.try_divide(F.sum(m), F.sum(f"__n_{m}")) if kind == "non_additive" else F.sum(m)).alias(m)

    keys = ["geo_level", "geo_member", "time_level", "time_member"]
    cells = per_location.join(places, "location_sk").repartition(tasks, *keys)
    return cells.groupBy(*keys).agg(*[total(m) for m in measures]).select(*keys, *measures)


def constraint_checks(
    spark: SparkSession, table: DataFrame, pk: list[str], not_null: list[str], fk: tuple[str, DataFrame, str]
) -> DataFrame:
    """Violations of declared constraints, counted before a write: primary key, not-null, foreign key.

    ``pk_duplicates`` are rows beyond the first per key (NULL equal to NULL); not-null counts
    NULL cells; the foreign key counts rows with a non-NULL value absent from the parent.
    """
    fk_col, parent, parent_col = fk
    counts = table.agg(*[F.count_if(F.col(c).isNull()).alias(f"nn__{c}") for c in not_null])
    dup = table.groupBy(*pk).agg(F.count(F.lit(1)).alias("__n")).agg(
        F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("long").alias("pk_duplicates")
    )
    parent_keys = parent.select(F.col(parent_col).alias("__pk")).distinct()
    missing = (
        table.filter(F.col(fk_col).isNotNull())
        .join(parent_keys, F.col(fk_col) == F.col("__pk"), "left_anti")
        .agg(F.count(F.lit(1)).alias(f"fk_{fk_col}"))
    )
    merged = counts.unionByName(dup, allowMissingColumns=True).unionByName(missing, allowMissingColumns=True)
    one = merged.agg(*[F.max(c).alias(c) for c in merged.columns])
    entries = [F.struct(F.lit("pk_duplicates").alias("constraint_name"), F.col("pk_duplicates").cast("long").alias("violations"))]
    entries += [
        F.struct(F.lit(f"not_null_{c}").alias("constraint_name"), F.col(f"nn__{c}").cast("long").alias("violations"))
        for c in not_null
    ]
    entries.append(F.struct(F.lit(f"fk_{fk_col}").alias("constraint_name"), F.col(f"fk_{fk_col}").cast("long").alias("violations")))
    return one.select(F.inline(F.array(*entries)))


def orphan_row_counts(fact: DataFrame, dims: list[tuple[str, DataFrame]]) -> DataFrame:
    """Per foreign key, fact rows (not distinct keys) whose value has no dimension row.

    The counts are taken at once, one row per key, and any that is not zero is logged as a warning.
    """
    parts = []
    for fk, dim in dims:
        keys = dim.select(F.col(fk).alias("__k")).distinct()
        n = fact.join(keys, fact[fk] == keys["__k"], "left_anti").agg(F.count(F.lit(1)).alias("orphan_rows"))
        parts.append(n.select(F.lit(fk).alias("fk_column"), F.col("orphan_rows").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    counted = out.collect()
    for r in counted:
        if r["orphan_rows"]:
            LOG.warning("%d fact rows have no dimension row for %s", r["orphan_rows"], r["fk_column"])
    return fact.sparkSession.createDataFrame(counted, "fk_column string, orphan_rows long")


def orphan_keys(fact: DataFrame, dims: list[tuple[str, DataFrame]]) -> DataFrame:
    """Per foreign key, how many distinct non-NULL fact values are absent from the dimension."""
    parts = []
    for fk, dim in dims:
        values = fact.select(F.col(fk).alias("__k")).filter(F.col("__k").isNotNull())
        missing = values.subtract(dim.select(F.col(fk).alias("__k")))
        parts.append(missing.agg(F.count(F.lit(1)).cast("long").alias("missing_keys")).select(F.lit(fk).alias("fk_column"), "missing_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assert_no_missing_keys(missing: DataFrame) -> None:
    """Fail naming each foreign key column that has missing keys."""
    bad = [(r["fk_column"], r["missing_keys"]) for r in missing.collect() if r["missing_keys"]]
    if bad:
        raise OrphanKeysError("; ".join(f"{c}: {n} keys missing from the dimension" for c, n in bad))


def discover_fd(df: DataFrame, determinants: list[str], dependents: list[str], min_support: int = 2) -> DataFrame:
    """Single-column functional dependencies X -> Y that hold in ``df``.

    X -> Y holds when, over rows where both are non-NULL, no X value has two distinct Y
    values; all determinants are tested in one grouping by stacking (X name, X value) pairs and
    comparing ``min(Y)`` with ``max(Y)``. Cardinalities are distinct non-NULL counts of the
    whole column. X with fewer than ``min_support`` distinct values is skipped.

    Repeated rows change none of this, so they are merged first: what follows, sorting included,
    handles only the distinct combinations.
    """
    df = df.select(*dict.fromkeys(determinants + dependents)).distinct()
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(x).alias("x"), F.col(x).cast("string").alias("xv")) for x in determinants])
        ).alias("__x"),
        *[F.col(y).alias(f"y__{y}") for y in dependents],
    ).select("__x.x", "__x.xv", *[f"y__{y}" for y in dependents])
    per_value = stacked.filter(F.col("xv").isNotNull()).groupBy("x", "xv").agg(
        *[(F.min(f"y__{y}").eqNullSafe(F.max(f"y__{y}"))).alias(f"ok__{y}") for y in dependents]
    )
    verdicts = per_value.groupBy("x").agg(*[F.bool_and(f"ok__{y}").alias(y) for y in dependents])
    cards = df.agg(*[F.count_distinct(c).alias(c) for c in dict.fromkeys(determinants + dependents)])
    card_row = cards.first().asDict()
    pairs = verdicts.select(
        "x", F.inline(F.array(*[F.struct(F.lit(y).alias("y"), F.col(y).alias("holds")) for y in dependents]))
    ).filter((F.col("x") != F.col("y")) & F.col("holds"))
    card_x = F.create_map(*[v for c in determinants for v in (F.lit(c), F.lit(card_row[c]))])
    card_y = F.create_map(*[v for c in dependents for v in (F.lit(c), F.lit(card_row[c]))])
    out = pairs.select(
        "x",
        "y",
        card_x[F.col("x")].cast("long").alias("card_x"),
        card_y[F.col("y")].cast("long").alias("card_y"),
    ).filter(F.col("card_x") >= min_support)
    return out.withColumn("ratio", round_half_even(F.col("card_y") / F.col("card_x"), 4))


def validate_hierarchy(df: DataFrame, edges: list[tuple[str, str, str]]) -> DataFrame:
    """For each (hierarchy, child column, parent column) edge, count child values with 2+ parents.

    All edges are tested in one grouping: rows are stacked as (edge, child, parent) text
    triples; rows with a NULL child or parent are ignored. Repeated triples are merged first, so a
    task holds the distinct ones only, and a child's parents are its triples.
    """
    triples = F.array(
        *[
            F.struct(
                F.lit(i).alias("edge"),
                F.col(child).cast("string").alias("cv"),
                F.col(parent).cast("string").alias("pv"),
            )
            for i, (_, child, parent) in enumerate(edges)
        ]
    )
    stacked = df.select(F.explode(triples).alias("t")).select("t.edge", "t.cv", "t.pv")
    stacked = stacked.filter(F.col("cv").isNotNull() & F.col("pv").isNotNull()).distinct()
    per_child = stacked.groupBy("edge", "cv").agg((F.count(F.lit(1)) > 1).alias("bad"))
    per_edge = per_child.groupBy("edge").agg(
        F.count(F.lit(1)).alias("child_values"), F.count_if("bad").alias("violating_values")
    )
    spec = df.sparkSession.createDataFrame(
        [(i, h, c, p) for i, (h, c, p) in enumerate(edges)], "edge int, hierarchy string, child_column string, parent_column string"
    )
    joined = spec.join(per_edge, "edge", "left")
    return joined.select(
        "hierarchy",
        "child_column",
        "parent_column",
        F.coalesce("child_values", F.lit(0)).cast("long").alias("child_values"),
        F.coalesce("violating_values", F.lit(0)).cast("long").alias("violating_values"),
        (F.coalesce("violating_values", F.lit(0)) == 0).alias("holds"),
    )


def hierarchy_edges(levels: DataFrame) -> list[tuple[str, str, str]]:
    """(hierarchy, child column, parent column) for every level with a parent; levels is tiny."""
    rows = levels.select("hierarchy", "level_no", "column_name", "parent_level_no").collect()
    by_key = {(r["hierarchy"], r["level_no"]): r["column_name"] for r in rows}
    edges = []
    for r in sorted(rows, key=lambda r: (r["hierarchy"], r["level_no"])):
        if r["parent_level_no"] is not None and (r["hierarchy"], r["parent_level_no"]) in by_key:
            edges.append((r["hierarchy"], r["column_name"], by_key[(r["hierarchy"], r["parent_level_no"])]))
    return edges

