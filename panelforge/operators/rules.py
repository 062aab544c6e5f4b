"""Validity and consistency rules as boolean column expressions.

A rule is a ``Column`` (or a function of a column name giving one). Each rule below states its
policy for missing values, so no verdict is ever NULL: a NULL code, date, continent or
population fails; a NULL measure passes; row rules read NULL totals and flows as 0.
Callers may add their own rules: any boolean ``Column`` or SQL expression text works.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelforge.functions import AGGREGATE_PREFIX, CONTINENTS, parse_iso_date
from panelforge.functions.columns import NATIONAL_CODE_PATTERN

LOG = logging.getLogger(__name__)

Rule = Column | str | Callable[[], Column]


def as_column(rule: Rule) -> Column:
    """A rule given as a Column, SQL text or a zero-argument callable, as a Column."""
    if isinstance(rule, Column):
        return rule
    if isinstance(rule, str):
        return F.expr(rule)
    return rule()


@dataclass(frozen=True)
class SuiteRule:
    """A caller's rule and its policy: whether a NULL verdict passes."""

    rule: Rule
    null_passes: bool


def applicable(df: DataFrame, suite: Mapping[str, SuiteRule]) -> dict[str, SuiteRule]:
    """The rules whose columns ``df`` has; the others are skipped. Any other fault in a rule is an error."""
    found = {}
    for name, entry in suite.items():
        try:
            df.select(as_column(entry.rule)).schema
        except AnalysisException as exc:
            if not (exc.getCondition() or "").startswith("UNRESOLVED_COLUMN"):
                raise
            LOG.info("rule %s skipped: %s", name, exc.getMessageParameters())
        else:
            found[name] = entry
    return found


def code_ok(c: str = "iso_code", prefix: str = AGGREGATE_PREFIX) -> Column:
    """Three capitals with an optional ``-`` and six digits, or the aggregate prefix; NULL fails."""
    col = F.col(c)
    return F.coalesce(col.rlike(NATIONAL_CODE_PATTERN) | col.startswith(prefix), F.lit(False))


def date_ok(c: str = "date", parsed: bool = False) -> Column:
    """Text naming a real day as ``YYYY-MM-DD``; NULL or empty fails.

    With ``parsed=True`` the column already holds the parsed date, so presence decides.
    """
    return F.col(c).isNotNull() if parsed else parse_iso_date(c).isNotNull()


def non_negative(c: str) -> Column:
    """Value at least 0; NULL passes."""
    return F.coalesce(F.col(c) >= 0, F.lit(True))


def positive_required(c: str) -> Column:
    """Value above 0; NULL fails."""
    return F.coalesce(F.col(c) > 0, F.lit(False))


def positive_optional(c: str) -> Column:
    """Value above 0 when present; NULL passes."""
    return F.coalesce(F.col(c) > 0, F.lit(True))


def in_range_optional(c: str, lo: float, hi: float) -> Column:
    """Value within ``[lo, hi]`` when present; NULL passes."""
    return F.coalesce(F.col(c).between(lo, hi), F.lit(True))


def one_of_required(c: str, allowed: tuple[str, ...] = CONTINENTS) -> Column:
    """Exactly one of the allowed labels (case and spaces matter); NULL fails."""
    return F.coalesce(F.col(c).isin(*allowed), F.lit(False))


def total_covers_flow(total: str, flow: str) -> Column:
    """A cumulative total is at least the day's flow, each NULL read as 0."""
    return F.coalesce(F.col(total), F.lit(0.0)) >= F.coalesce(F.col(flow), F.lit(0.0))


def code_iff_name(code: str = "iso_code", name: str = "location") -> Column:
    """The code is present exactly when the name is."""
    return F.col(code).isNull() == F.col(name).isNull()


def national_has_continent(code: str = "iso_code", continent: str = "continent") -> Column:
    """A national or subnational code implies a continent; aggregates and NULL codes pass."""
    national = F.coalesce(F.col(code).rlike(NATIONAL_CODE_PATTERN), F.lit(False))
    return ~(national & F.col(continent).isNull())


def nullable(rule: Column, c: str) -> Column:
    """Make a column rule accept NULL, so that completeness alone accounts for missing cells."""
    return F.col(c).isNull() | rule


def domain_rules(date_parsed: bool = False) -> dict[str, Column]:
    """The per-column validity rules of the raw panel, keyed by rule name."""
    return {
        "code_ok": code_ok(),
        "date_ok": date_ok(parsed=date_parsed),
        "new_cases_ok": non_negative("new_cases"),
        "total_cases_ok": non_negative("total_cases"),
        "new_deaths_ok": non_negative("new_deaths"),
        "total_deaths_ok": non_negative("total_deaths"),
        "continent_ok": one_of_required("continent"),
        "population_ok": positive_required("population"),
        "gdp_ok": positive_optional("gdp_per_capita"),
        "beds_ok": in_range_optional("hospital_beds_per_thousand", 0.0, 30.0),
    }


def cross_column_rules() -> dict[str, Column]:
    """The row-level consistency rules of the raw panel, keyed by rule name."""
    return {
        "cases_cover_new": total_covers_flow("total_cases", "new_cases"),
        "deaths_cover_new": total_covers_flow("total_deaths", "new_deaths"),
        "code_iff_name": code_iff_name(),
        "national_has_continent": national_has_continent(),
    }


def select_rules(rules: Mapping[str, Column], names: list[str]) -> dict[str, Column]:
    return {n: rules[n] for n in names}


# Rule sets of the two scored tables.
EPIDEMIC_VALIDITY = ["code_ok", "date_ok", "new_cases_ok", "total_cases_ok", "new_deaths_ok", "total_deaths_ok"]
EPIDEMIC_CONSISTENCY = ["cases_cover_new", "deaths_cover_new"]
LOCATION_VALIDITY = ["code_ok", "continent_ok", "population_ok", "gdp_ok", "beds_ok"]
LOCATION_CONSISTENCY = ["code_iff_name", "national_has_continent"]
