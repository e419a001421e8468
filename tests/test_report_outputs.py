"""Jobs behind the weekly report, against plain counts over the collected rows of the sample tables."""

from __future__ import annotations

import datetime as dt
import random
import re
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from airlog.config import DASHBOARD_FILTERS, DEFAULT_WEEK, REPORT_COLUMNS
from airlog.plans import jobs
from airlog.plans.audits import off_schedule_airings
from airlog.plans.onboarding import onboard_products, onboard_stations
from airlog.plans.storage import multi_week_report, write_week_files
from airlog.plans.weekly import WeeklyJob
from airlog.sources.tables import AiringTables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def tables(spark) -> AiringTables:
    return AiringTables(spark, data_dir("sf0.001"))


@pytest.fixture(scope="module")
def report(tables):
    return WeeklyJob(tables, DEFAULT_WEEK).report().cache()


def test_filter_options(tables, report):
    rows = report.collect()
    expected = {(c, v): n for c in DASHBOARD_FILTERS.values() for v, n in Counter(r[c] for r in rows).items() if v is not None}
    found = jobs.filter_options(tables.spark, tables.root).collect()
    assert {(r.filter, r.value): r.rows for r in found} == expected and len(found) == len(expected)


def test_week_summary(tables):
    rows = jobs.report_backfill(tables.spark, tables.root).select("report_week", "Station", "AirDate", "AirTime", "Product", "TRP").collect()
    found = jobs.report_week_summary(tables.spark, tables.root).collect()
    assert len(found) == 12
    for r in found:
        week = [row for row in rows if row.report_week == r.report_week]
        aired = {tuple(row)[1:5] for row in week if row.Product is not None}
        listed = {row.Station for row in week}
        assert (r.listed, r.silent, r.aired) == (len(listed), len(listed - {spot[0] for spot in aired}), len(aired))
        assert r.trp == pytest.approx(sum(row.TRP for row in week))


def test_buy_delivery(tables):
    expected: dict = {}
    for r in jobs.unified_feed(tables.spark, tables.root).select("Estimate", "demo", "EstRatings", "ActRatings", "AirISCI", "BuyCommercial").collect():
        cell = expected.setdefault((r.Estimate, r.demo), [0, 0, 0.0, 0.0, 0])
        texts = [(t or "").strip() for t in (r.EstRatings, r.ActRatings)]
        cell[0] += 1
        cell[4] += bool(r.AirISCI and r.BuyCommercial and r.AirISCI != r.BuyCommercial)
        if all(re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t) for t in texts):
            cell[1:4] = cell[1] + 1, cell[2] + float(texts[0]), cell[3] + float(texts[1])
    found = {(r.Estimate, r.demo): r for r in jobs.buy_delivery(tables.spark, tables.root).collect()}
    assert set(found) == set(expected)
    for key, (lines, rated, est, act, other) in expected.items():
        r = found[key]
        assert (r.lines, r.rated, r.other_creative) == (lines, rated, other)
        assert (r.est_trp, r.act_trp) == (pytest.approx(est), pytest.approx(act)) and r.delivery == (pytest.approx(act / est) if est else None)


def test_defaults_for_missing_lookup_columns(tables, report):
    bare = tables.replaced(products=tables.products.drop("translation"), markets=tables.markets.drop("time_zone"),
                           week_parts=tables.week_parts.drop("day_num"))
    found = WeeklyJob(bare, DEFAULT_WEEK).report().cache()
    filled = {"Translation", "Daypart", "DayNum", "M_F_length"}
    same = [c for c in REPORT_COLUMNS if c not in filled]
    assert Counter(found.select(*same).collect()) == Counter(report.select(*same).collect())
    assert {tuple(r) for r in found.select("Translation", "DayNum", "M_F_length").distinct().collect()} == {("", 0, 0.0)}
    assert found.where("Product IS NULL AND Daypart IS NOT NULL").count() == 0
    # With a rule for airings without a time zone, that rule labels them.
    rule = tables.daypart_rules.limit(1).selectExpr("-1L AS rule_no", "'PRM' AS ntwrk", "' ' AS time_zone", "'Mon' AS dow", "'0:00:00' AS start_time",
                                                    "'23:59:59' AS end_time", "'Any' AS daypart")
    labelled = WeeklyJob(bare.replaced(daypart_rules=rule), DEFAULT_WEEK).enriched()
    assert {tuple(r) for r in labelled.select("Daypart", F.expr("Network = 'PRM' AND AirDay = 'Mon' AND AirTime RLIKE '^[0-9:]{7,8}$'")).distinct().collect()} >= {("Any", True), ("", False)}


def test_onboarding(tables, report):
    spark = tables.spark
    station = report.where("Product IS NOT NULL").first().Station
    # Made-up requests: a silent station, the same again, a listed one, none, and two that air without being listed.
    unlisted = [r.Station for r in WeeklyJob(tables, DEFAULT_WEEK).enriched().join(report.select("Station").distinct(), "Station", "left_anti").select("Station").distinct().limit(2).collect()]
    names = ["KNEW-XX", "KNEW-XX", station, None, *unlisted]
    requests = spark.createDataFrame(
        [(i + 5, name, f"new market {i}", "1", "Town", "XT", "PRM", "Owner", f"Group {i}", "Large", "Full Power") for i, name in enumerate(names)],
        "request_no long, call_sign string, market_code string, market_rank string, market_name string, time_zone string, affiliation string, "
        "owner string, group_owner string, mkt_type string, sta_type string")
    folder = tempfile.mkdtemp(prefix="airlog-onboarding-")
    found = {r.request_no: r for r in onboard_stations(tables, requests, DEFAULT_WEEK, folder).collect()}
    assert [found[i + 5].added for i in range(len(names))] == [True, False, False, False, *[True] * len(unlisted)]
    assert found[5].report_rows == 1 and found[5].time_zone == "XT" and found[5].group_owner == "Group 0"
    assert found[6].time_zone is None and found[8].report_rows == 0
    assert found[7].report_rows == report.where(F.col("Station") == station).count()
    airings = WeeklyJob(tables, DEFAULT_WEEK).enriched().groupBy("Station").count().collect()
    assert all(found[9 + i].report_rows == {r.Station: r["count"] for r in airings}[name] for i, name in enumerate(unlisted))
    for name in ("station_master", "markets", "group_owners"):
        old, new = getattr(tables, name), spark.read.parquet(f"{folder}/{name}")
        assert new.columns == old.columns and new.count() == old.count() + 1 + len(unlisted)
        assert Counter(new.where(F.col("line_no") <= old.agg(F.max("line_no")).first()[0]).collect()) == Counter(old.collect())
    assert spark.read.parquet(f"{folder}/report_changes").count() > 0


def test_new_products(tables):
    folder = tempfile.mkdtemp(prefix="airlog-products-")
    weeks = [dt.date(2026, 2, 2)]
    codes = tables.products.where("NOT tracked").select("product")
    found = {r["product"]: r for r in onboard_products(tables, codes, weeks, folder).collect()}
    assert {code for code, r in found.items() if r.added} == {r["product"] for r in codes.collect()}
    everything = tables.replaced(products=tables.products.withColumn("tracked", F.lit(True)))
    for t, column in ((tables, "old_rows"), (everything, "new_rows")):
        counts = Counter(r.Product for r in multi_week_report(t, weeks).select("Product").collect())
        assert {code: r[column] for code, r in found.items() if r[column]} == counts
    assert tables.spark.read.parquet(f"{folder}/changed_products").where("product IS NOT NULL").count() == 0


def test_airings_outside_the_bought_schedule(spark):
    rng = random.Random(3)
    days = {"M-F": "Mon Tue Wed Thu Fri", "M-Su": "Mon Tue Wed Thu Fri Sat Sun", "Sa-Su": "Sat Sun", "ROS": "Mon Tue Wed Thu Fri Sat Sun"}
    hours = {"8:00P-2:00A": (20, 26), "12:00A-6:00A": (0, 6), "6:00A-6:00A": (6, 30), "12:00P-12:00A": (12, 24), "6:30A-9:00A": (6.5, 9), "late": None, None: None}
    # Made-up airings: (rotation, hours, station, date, time).
    airings = [(rng.choice([*days, "M-F 4p", "Tu", None]), rng.choice(list(hours)), rng.choice("AB"), f"2/{rng.randint(1, 28)}/2026", f"{rng.randrange(24)}:{rng.choice([0, 30])}") for _ in range(2_000)]
    airings += airings[:100] + [("M-F", "8:00P-2:00A", "A", "2/1/2026", "n/a"), ("M-F", "8:00P-2:00A", "A", "n/a", "1:00")]
    expected: dict = {}
    for rotation, span, _, date, time in set(airings):
        if date == "n/a":
            continue
        cell = expected.setdefault((rotation, span), [0, 0, 0])
        day = dt.datetime.strptime(date, "%m/%d/%Y")
        at = None if time == "n/a" else int(time.split(":")[0]) + int(time.split(":")[1]) / 60
        if hours[span] is None:
            cell[1] = None
        elif at is not None:
            start, end = hours[span]
            if end > 24 and at < end - 24 or end == 24 and at < 0:
                day -= dt.timedelta(days=1)
                at += 24
            cell[1] += not start <= at < end
        named = days.get((rotation or "").split(" ")[0])
        cell[2] = None if named is None else cell[2] + (day.strftime("%a") not in named)
        cell[0] += 1
    lines = spark.createDataFrame([("1", *a, "AAA") for a in airings], "Estimate string, BuyRotation string, BuyFm_To string, Station string, AirDate string, AirTime string, Product string")
    found = off_schedule_airings(lines).collect()
    assert {(r.BuyRotation, r.BuyFm_To): [r.spots, r.off_hours, r.off_days] for r in found} == expected and len(found) == len(expected)
