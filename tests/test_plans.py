"""Plan shape: jobs stay in the JVM, never pair every row with every row, and push filters down."""

from __future__ import annotations

import os

import pytest

from tessera.plans import  clicks
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark):
    df = clicks.top_search_landing_pages_job(spark, os.path.join(data_root(), "sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(referrer), EqualTo(referrer,other-search)]" in plan
    assert "ReadSchema: struct<referrer:string,resource:string,language_code:string,click_count:bigint>" in plan


def test_top_k_per_group_is_limited_before_the_shuffle(spark):
    df = clicks.top_search_landing_pages_job(spark, os.path.join(data_root(), "sf0.001"))
    df.collect()
    assert "WindowGroupLimit" in _plan(df)
