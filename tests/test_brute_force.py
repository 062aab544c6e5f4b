"""Queries without reference SQL, checked against brute-force computations on the same rows."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from panelforge.functions.distributions import chi2_sf, t_two_sided_p
from panelforge.plans import diagnostics


def _newton_logit(x: np.ndarray, y: np.ndarray, iters: int = 100) -> float:
    """Maximum log-likelihood of a logistic model with intercept, by Newton's method (scaled features)."""
    mu, sd = x.mean(axis=0), x.std(axis=0)
    sd[sd == 0] = 1.0
    z = np.column_stack([np.ones(len(x)), (x - mu) / sd])
    beta = np.zeros(z.shape[1])
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-z @ beta))
        grad = z.T @ (y - p)
        hess = (z * (p * (1 - p))[:, None]).T @ z
        step = np.linalg.solve(hess, grad)
        beta += step
        if np.abs(step).max() < 1e-12:
            break
    p = np.clip(1.0 / (1.0 + np.exp(-z @ beta)), 1e-300, 1 - 1e-16)
    return float(np.sum(y * np.log(p) + (1 - y) * np.log(1 - p)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_mar_logistic_matches_newton_fit(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = diagnostics.lagged_totals(spark, path).filter("total_cases_lag IS NOT NULL AND total_deaths_lag IS NOT NULL").toPandas()
    y = rows["new_cases"].isna().to_numpy(dtype=float)
    x = rows[["total_cases_lag", "total_deaths_lag"]].to_numpy(dtype=float)
    got = diagnostics.mar_logistic(spark, path).first()
    assert got.n_rows == len(rows)
    if y.sum() == 0:
        assert got.pseudo_r2 == 0.0 and got.aic is None
        return
    ll = _newton_logit(x, y)
    k = y.mean()
    ll0 = len(y) * (k * math.log(k) + (1 - k) * math.log(1 - k))
    assert math.isclose(got.pseudo_r2, round(1 - ll / ll0, 4), abs_tol=2e-4)
    assert math.isclose(got.aic, 2 * 3 - 2 * ll, rel_tol=1e-3)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_mnar_ttest_matches_direct_formula(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    df = diagnostics.national_rows(spark, path).select("new_tests", "new_cases", "total_cases").toPandas()
    got = {r.proxy: r for r in diagnostics.mnar_ttest(spark, path).collect()}
    for proxy in ("new_cases", "total_cases"):
        m = df.loc[df.new_tests.isna(), proxy].dropna().to_numpy()
        p = df.loc[df.new_tests.notna(), proxy].dropna().to_numpy()
        r = got[proxy]
        assert (r.n_missing_side, r.n_present_side) == (len(m), len(p))
        if len(m) < 5 or len(p) < 5:
            assert r.verdict == "insufficient"
            continue
        dof = len(m) + len(p) - 2
        s2 = ((len(m) - 1) * m.var(ddof=1) + (len(p) - 1) * p.var(ddof=1)) / dof
        t = (m.mean() - p.mean()) / math.sqrt(s2 * (1 / len(m) + 1 / len(p)))
        assert math.isclose(r.t, round(t, 4), abs_tol=1e-4)
        assert math.isclose(r.p_value, round(t_two_sided_p(t, dof), 6), abs_tol=1e-6)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_mcar_chi2_matches_direct_formula(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    ct = diagnostics.missing_crosstab(spark, path).toPandas()
    got = diagnostics.mcar_chi2(spark, path).first()
    obs = ct[["n_missing", "n_present"]].to_numpy(dtype=float)
    if obs[:, 0].sum() == 0 or obs[:, 1].sum() == 0:
        assert (got.chi2, got.dof, got.p_value) == (0.0, 0, 1.0)
        return
    expected = obs.sum(axis=1, keepdims=True) * obs.sum(axis=0, keepdims=True) / obs.sum()
    dof = (len(obs) - 1)
    corr = 0.5 if dof == 1 else 0.0
    chi2 = float((np.maximum(np.abs(obs - expected) - corr, 0) ** 2 / expected).sum())
    assert (got.dof, got.chi2) == (dof, round(chi2, 4))
    assert math.isclose(got.p_value, round(chi2_sf(chi2, dof), 6), abs_tol=1e-6)
