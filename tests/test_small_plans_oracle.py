"""Funnel, census, ledger and game-night jobs against their reference SQL."""

from __future__ import annotations

import os

import pytest

from tessera.plans import (census, census_sql, funnel, funnel_sql, gamers, gamers_sql, ledger,
                           ledger_sql)
from tests.compare import compare, duck_connection
from tests.conftest import data_root

CASES = {
    "ledger_customer_history": (ledger.ledger_customer_history_job, ledger_sql.LEDGER_CUSTOMER_HISTORY),
    "funnel_step_timing": (funnel.funnel_step_timing_job, funnel_sql.FUNNEL_STEP_TIMING),
    "repeat_buyer_share": (funnel.repeat_buyer_share_job, funnel_sql.REPEAT_BUYER_SHARE),
    "census_state_rollup": (census.census_state_rollup_job, census_sql.CENSUS_STATE_ROLLUP),
    "ledger_rejects": (ledger.ledger_rejects_job, ledger_sql.LEDGER_REJECTS),
    "funnel_table": (funnel.funnel_table_job, funnel_sql.FUNNEL_TABLE),
    "funnel_dropoff": (funnel.funnel_dropoff_job, funnel_sql.FUNNEL_DROPOFF),
    "time_to_purchase": (funnel.time_to_purchase_job, funnel_sql.TIME_TO_PURCHASE),
    "daily_funnel_conversion": (funnel.daily_funnel_conversion_job, funnel_sql.DAILY_FUNNEL_CONVERSION),
    "clean_census": (census.clean_census_job, census_sql.CLEAN_CENSUS),
    "census_race_histograms": (census.census_race_histograms_job, census_sql.CENSUS_RACE_HISTOGRAMS),
    "parse_ledger": (ledger.parse_ledger_job, ledger_sql.PARSE_LEDGER),
    "ledger_report": (ledger.ledger_report_job, ledger_sql.LEDGER_REPORT),
    "ledger_daily_revenue": (ledger.ledger_daily_revenue_job, ledger_sql.LEDGER_DAILY_REVENUE),
    "day_availability": (gamers.day_availability_job, gamers_sql.DAY_AVAILABILITY),
    "plan_game_nights": (gamers.plan_game_nights_job, gamers_sql.PLAN_GAME_NIGHTS),
    "game_night_invitations": (gamers.game_night_invitations_job, gamers_sql.GAME_NIGHT_INVITATIONS),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    tables = os.path.join(data_root(), folder)
    job, sql = CASES[name]
    compare(job(spark, tables), duck_connection(tables), sql)
