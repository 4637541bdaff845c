"""Small hand-built inputs with odd rows, checked against answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tessera.functions.columns import parse_percent
from tessera.plans import bike, census, crawl, funnel, gamers, ledger


def test_ledger_parse_odd_text(spark):
    # Made-up ledger text for the test: stray whitespace, newlines inside records,
    # an empty record, a trailing comma, and records with three and five fields.
    content = (" Ann Lee\n;,; $7.44\n;,;\npurple&red ;,; \n 09/15/17,"
               "  Bo\t;,;$1.00;,; blue;,;09/14/17 ,"
               " , "
               "Cy ;,; $2.50 ;,; green ,"
               "Di;,;$3;,;red;,;09/13/17;,;extra,")
    files = spark.createDataFrame([("f1.txt", content)], "file_name string, content string")
    sales, rejects = ledger.parse_ledger(files)
    got = sorted(sales.collect())
    assert got == [
        ("f1.txt", 0, "Ann Lee", Decimal("7.44"), ["purple", "red"], dt.date(2017, 9, 15)),
        ("f1.txt", 1, "Bo", Decimal("1.00"), ["blue"], dt.date(2017, 9, 14)),
    ]
    assert sorted((r["record_no"], r["field_count"]) for r in rejects.collect()) == [(2, 3), (3, 5)]
    report = {r["colour"]: (r["units"], r["revenue"]) for r in ledger.ledger_report(sales).collect()}
    assert report["red"] == (1, Decimal("7.44")) and report["white"] == (0, Decimal("0.00"))
    assert list(report) == ledger.COLOURS


def test_funnel_with_repeats_and_out_of_order_steps(spark):
    t = dt.datetime
    # Made-up users: u1 buys twice, u2 carts before visiting, u3 only checks out.
    rows = [("u1", "visit", t(2017, 6, 1, 10)), ("u1", "cart", t(2017, 6, 1, 11)),
            ("u1", "checkout", t(2017, 6, 1, 12)), ("u1", "purchase", t(2017, 6, 1, 13)),
            ("u1", "purchase", t(2017, 6, 2, 13)), ("u1", "purchase", t(2017, 6, 2, 13)),
            ("u2", "cart", t(2017, 6, 3, 9)), ("u2", "visit", t(2017, 6, 3, 10)),
            ("u3", "checkout", t(2017, 6, 4, 10))]
    steps = spark.createDataFrame(rows, "user_id string, step string, step_time timestamp_ntz")
    table = funnel.funnel_table(steps).collect()
    assert len(table) == 3  # u1: 1 visit x 1 cart x 1 checkout x 2 purchases; u2: 1 row
    drop = {(r["from_step"], r["to_step"]): r for r in funnel.funnel_dropoff(steps).collect()}
    assert (drop[("visit", "cart")]["from_rows"], drop[("visit", "cart")]["lost_rows"]) == (2, 0)
    cp = drop[("cart", "checkout")]
    assert (cp["from_rows"], cp["lost_rows"], cp["from_users"], cp["lost_users"]) == (2, 1, 2, 1)
    assert cp["pct_users"] == 50.0
    ttp = funnel.time_to_purchase(steps).first()
    assert ttp["rows"] == 2 and ttp["mean_seconds"] == (3 * 3600 + 27 * 3600) / 2


def test_census_missing_parts(spark):
    rows = [(0, "A County, XX", 100, "10%", "20%", "30%", "N/A", "5%", None, "$1,000.50 ",
             "40M_F", "s0.csv"),
            (5, "B County, XX", 50, "1.5%", "2%", "3%", "4%", "5%", "6%", None, "20M_30F", "s0.csv"),
            (0, "B County, XX", 50, "1.5%", "2%", "3%", "4%", "5%", "6%", None, "20M_30F", "s1.csv")]
    raw = spark.createDataFrame(rows, census.SHARD_SCHEMA + ", source_file string")
    got = sorted(census.clean_census(raw).collect())
    assert len(got) == 2  # the repeated row of the next shard counts once
    a = got[0]
    assert a["native"] is None and a["pacific"] is None  # a missing share leaves no residual
    assert a["income"] == Decimal("1000.50") and (a["men"], a["women"]) == (40, 60)


def test_game_nights_with_empty_and_repeated_days(spark):
    rows = [(1, "A", ["Monday", "Monday", "Tuesday"]), (2, "B", []), (3, "C", None),
            (4, "D", ["Tuesday"]), (5, "E", ["Friday"])]
    g = spark.createDataFrame(rows, "gamer_id long, name string, availability array<string>")
    days = {r["day"]: r["gamers"] for r in gamers.day_availability(g).collect()}
    assert days["Monday"] == 1 and days["Tuesday"] == 2 and days["Sunday"] == 0
    plan = {r["round"]: (r["day"], r["attendees"]) for r in gamers.plan_game_nights(g).collect()}
    assert plan == {1: ("Tuesday", 2), 2: ("Friday", 1)}
    msgs = sorted(r["message"] for r in gamers.game_night_invitations(g, gamers.plan_game_nights(g)).collect())
    assert msgs[0] == "Dear A, join us for board game night on Tuesday. See you there!"


def test_bikes_needed_follow_the_moves_within_a_day(spark):
    # Made-up moves: five bikes leave station 1 in the morning and five come in the evening.
    rows = [(1, 2, f"2016-05-01 08:0{i}:00", f"2016-05-01 08:3{i}:00") for i in range(5)]
    rows += [(2, 1, f"2016-05-01 18:0{i}:00", f"2016-05-01 18:3{i}:00") for i in range(5)]
    clean = spark.createDataFrame(rows, "start_station_id long, end_station_id long, start string, stop string").select(
        "start_station_id", "end_station_id", F.col("start").cast("timestamp_ntz").alias("start_time"),
        F.col("stop").cast("timestamp_ntz").alias("stop_time"))
    need = {r["station_id"]: r["bikes_needed"] for r in bike.station_rebalancing_need(clean).collect()}
    assert need == {1: 5, 2: 0}


def test_a_table_without_gamers_still_has_seven_weekdays(spark):
    nobody = spark.createDataFrame([], "gamer_id long, name string, availability array<string>")
    assert [r["gamers"] for r in gamers.day_availability(nobody).collect()] == [0] * 7
    assert gamers.game_night_invitations(nobody, gamers.plan_game_nights(nobody)).count() == 0


def test_only_plain_numbers_are_percentages(spark):
    texts = {"3.75%": 3.75, " 12 %\n": 12.0, "7": 7.0, ".5%": 0.5, "nan%": None, "3d": None, "1e3%": None, "inf": None, "%": None,
             "1%2": None, "": None, None: None, "N/A": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_percent("t").alias("p")).collect()
    assert {r["t"]: r["p"] for r in rows} == texts


def test_spellings_of_one_domain_line_count_once(spark):
    lines = ["5\tExample\tORG\t3", "5\texample\torg\t3\r", "5\texample\torg\t3", "6\tother\torg\t1", "x\ty", "x\ty"]
    domains, rejects = crawl.split_domain_lines(spark.createDataFrame([(line,) for line in lines], "line string"))
    assert sorted(map(tuple, domains.collect())) == [(5, "example", "org", 3), (6, "other", "org", 1)]
    assert [tuple(r) for r in rejects.collect()] == [("x\ty",)]
    assert [tuple(r) for r in crawl.subdomains_per_tld(domains).collect()] == [(1, "org", 4)]
