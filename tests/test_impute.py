"""Alternating least-squares imputation against a direct NumPy run of the same rounds."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from tessera.operators.impute import impute_alternating
from tessera.plans import survey
from tests.conftest import data_root


def brute_force(x: np.ndarray, y: np.ndarray, max_rounds: int = 20, tol: float = 0.001):
    """The rounds exactly as stated, on whole arrays."""
    mx, my = np.isnan(x), np.isnan(y)
    cx, cy = x.copy(), y.copy()
    cx[mx] = np.nanmean(x)
    cy[my] = np.nanmean(y)
    tol_x = tol * (np.nanmax(x) - np.nanmin(x))
    tol_y = tol * (np.nanmax(y) - np.nanmin(y))

    def fit(t, p):
        pm, tm = p.mean(), t.mean()
        var = ((p - pm) ** 2).sum()
        if var <= 0:
            return tm, 0.0
        b = ((p - pm) * (t - tm)).sum() / var
        return tm - b * pm, b

    for _ in range(max_rounds):
        old_x, old_y = cx[mx].copy(), cy[my].copy()
        a, b = fit(cx[~mx], cy[~mx])
        cx[mx] = a + b * cy[mx]
        c, d = fit(cy[~my], cx[~my])
        cy[my] = c + d * cx[my]
        moved_x = np.abs(cx[mx] - old_x).max() if mx.any() else 0.0
        moved_y = np.abs(cy[my] - old_y).max() if my.any() else 0.0
        if moved_x <= tol_x and moved_y <= tol_y:
            break
    return np.rint(cx), np.rint(cy)


def _compare(spark, rows):
    df = spark.createDataFrame(rows, "k long, x double, y double")
    got = impute_alternating(df, "x", "y").orderBy("k").collect()
    x = np.array([np.nan if r[1] is None else r[1] for r in rows])
    y = np.array([np.nan if r[2] is None else r[2] for r in rows])
    bx, by = brute_force(x, y)
    order = np.argsort([r[0] for r in rows])
    assert [g["x"] for g in got] == list(bx[order])
    assert [g["y"] for g in got] == list(by[order])


def test_generated_rows_with_all_missing_patterns(spark):
    rng = np.random.default_rng(7)
    rows = []
    for k in range(3000):
        x = float(rng.integers(0, 30))
        y = float(round(20000 + 3000 * x + rng.normal(0, 8000), 2))
        r = rng.random()
        rows.append((k, None if r < 0.15 else x, None if 0.1 < r < 0.4 else y))
    _compare(spark, rows)


def test_constant_predictor_falls_back_to_mean(spark):
    rows = [(k, 5.0 if k % 3 else None, 100.0 + k if k % 4 else None) for k in range(40)]
    _compare(spark, rows)


def test_survey_pay_matches_direct_rounds(spark):
    tables = os.path.join(data_root(), "sf0.01")
    raw = survey.answered(spark.read.parquet(os.path.join(tables, "dev_survey.parquet")))
    rows = [(i, r["years_code_pro"], r["converted_comp"])
            for i, r in enumerate(raw.orderBy("respondent_id", "year").collect())]
    _compare(spark, rows)


def test_observed_values_never_change(spark):
    tables = os.path.join(data_root(), "odd")
    out = survey.impute_survey_pay_job(spark, tables)
    raw = survey.answered(spark.read.parquet(os.path.join(tables, "dev_survey.parquet")))
    joined = raw.join(out.withColumnRenamed("years_code_pro", "xi").withColumnRenamed(
        "converted_comp", "yi"), ["respondent_id", "year"])
    bad = joined.filter((F.col("years_code_pro").isNotNull() & (F.rint("years_code_pro") != F.col("xi")))
                        | (F.col("converted_comp").isNotNull()
                           & (F.rint("converted_comp") != F.col("yi"))))
    assert bad.count() == 0
    assert out.filter(F.col("years_code_pro").isNull() | F.col("converted_comp").isNull()).count() == 0
