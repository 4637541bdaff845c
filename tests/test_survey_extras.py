"""Survey jobs without exact SQL: split, approximate quantiles and experience bins."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.plans import survey, survey_sql
from tessera.sources.tables import read_table
from tests.compare import compare, duck_connection
from tests.conftest import data_root


def _survey_rows(spark, n):
    # Made-up respondents for the test: every row answered.
    return spark.range(n).select(
        F.floor(F.col("id") / 3).alias("respondent_id"), (F.lit(2018) + F.col("id") % 3).cast("int").alias("year"),
        F.lit("X").alias("country"), F.lit("Employed").alias("employment"),
        F.lit("Back-end").alias("dev_type"), F.lit(None).cast("string").alias("undergrad_major"),
        F.lit(1.0).alias("years_code_pro"), F.lit(1.0).alias("converted_comp"),
        F.lit(None).cast("string").alias("new_job_hunt"),
        F.lit(None).cast("string").alias("new_job_hunt_research"),
        F.lit(None).cast("string").alias("new_learn"))


def test_split_share_and_stability(spark):
    rows = _survey_rows(spark, 30000)
    a = survey.survey_train_split(rows).collect()
    b = survey.survey_train_split(rows.repartition(13)).collect()
    assert sorted(a) == sorted(b)
    share = sum(r["split"] == "train" for r in a) / len(a)
    assert abs(share - 0.10) <= 0.01
    other = survey.survey_train_split(rows, seed=1).collect()
    assert sorted(a) != sorted(other)


def _exact(values, q):
    return float(np.quantile(np.asarray(values, dtype=float), q))


def _within(approx, values, q):
    lo, hi = _exact(values, max(q - 0.01, 0)), _exact(values, min(q + 0.01, 1))
    exact = _exact(values, q)
    return lo - 1e-9 <= approx <= hi + 1e-9 or abs(approx - exact) <= 0.05 * abs(exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_pay_quantiles_within_tolerance(spark, folder):
    tables = os.path.join(data_root(), folder)
    raw = spark.read.parquet(os.path.join(tables, "dev_survey.parquet")).toPandas()
    raw = raw[raw.converted_comp.notna() & raw.country.notna()]
    got = survey.approx_pay_quantiles_job(spark, tables).toPandas()
    assert len(got) == raw.groupby(["year", "country"]).ngroups
    for r in got.itertuples():
        vals = raw[(raw.year == r.year) & (raw.country == r.country)].converted_comp.values
        assert r.n == len(vals)
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            assert _within(getattr(r, col), vals, q), (r.year, r.country, col)


def test_pay_by_experience_matches_pandas(spark):
    tables = os.path.join(data_root(), "sf0.01")
    imputed = survey.impute_survey_pay_job(spark, tables)
    pdf = imputed.filter(F.col("converted_comp") <= 250000).toPandas()
    edges = np.quantile(pdf.years_code_pro.values, [0, 0.2, 0.4, 0.6, 0.8, 1.0])
    pdf["bin"] = pd.cut(pdf.years_code_pro, edges, labels=False, include_lowest=True) + 1
    got = {r["bin"]: r for r in survey.survey_pay_by_experience(imputed).collect()}
    for k, grp in pdf.groupby("bin"):
        v = np.sort(grp.converted_comp.values)
        q1, med, q3 = np.quantile(v, [0.25, 0.5, 0.75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        lw, uw = v[v >= lo].min(), v[v <= hi].max()
        r = got[int(k)]
        assert r["rows"] == len(v)
        assert np.isclose([r["lower"], r["upper"]], [edges[int(k) - 1], edges[int(k)]]).all()
        assert np.isclose([r["q1"], r["median"], r["q3"], r["lower_whisker"], r["upper_whisker"]],
                          [q1, med, q3, lw, uw]).all()
        assert r["outliers"] == int(((v < lw) | (v > uw)).sum())


def test_repeated_edges_fail(spark):
    flat = spark.createDataFrame([(i, 2018, 3.0, 1000.0) for i in range(50)],
                                 "respondent_id long, year int, years_code_pro double, converted_comp double")
    with pytest.raises(survey.RepeatedEdgeError):
        survey.survey_pay_by_experience(flat)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_trip_duration_quantiles_within_tolerance(spark, folder):
    from tessera.plans import bike
    tables = os.path.join(data_root(), folder)
    clean = bike.clean_trip_rows(spark.read.parquet(os.path.join(tables, "bike_trips.parquet")))
    pdf = clean.select("start_station_id", "trip_duration").toPandas()
    got = bike.approx_trip_duration_quantiles(clean).toPandas()
    assert len(got) == pdf.start_station_id.nunique()
    for r in got.itertuples():
        vals = pdf[pdf.start_station_id == r.start_station_id].trip_duration.values
        assert r.rides == len(vals)
        assert _within(r.p50, vals, 0.5) and _within(r.p90, vals, 0.9)


def test_prepared_survey(spark, scratch_dir):
    tables = os.path.join(data_root(), "odd")
    raw = read_table(spark, tables, "dev_survey")
    prepared = survey.store_prepared_survey(spark, raw, scratch_dir)
    # Everything but the imputed numbers, which have tests of their own.
    con = duck_connection(tables)
    compare(prepared.drop("years_code_pro", "converted_comp"), con, survey_sql.PREPARED_SURVEY_TEXTS)
    keys = ["respondent_id", "year", "years_code_pro", "converted_comp"]
    assert sorted(prepared.select(*keys).collect()) == sorted(survey.impute_survey_pay(raw).select(*keys).collect())
    dropped = {r["column_name"]: r for r in spark.read.parquet(os.path.join(scratch_dir, "dropped_columns")).collect()}
    assert sorted(dropped) == sorted(survey.ONE_YEAR_COLUMNS) and all(r["missing_pct"] > 60 for r in dropped.values())
