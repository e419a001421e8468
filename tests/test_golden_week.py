"""A hand-built week of airings through every stage, checked value by value.

All rows are invented for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from airlog.config import FEED_COLUMNS, LINE_FIELDS, ReportWeek
from airlog.plans import dashboard as D
from airlog.plans.weekly import WeeklyJob

HEADER = "\t".join(["Network", "Station", "Market Code", "Product", "Air Date", "Air Day", "Air Time",
                    "ISCI Length", "Air ISCI", "Act Ratings", "Demographic", "Air Count"])

# station, market code, product, air date, day, time, duration, isci, rating, demo
LINES = [
    ("KAAA", "101", "AAA", "3/9/2026", "Mon", "20:00:00", "30", "PROMO000001A", "1.5", "HH"),
    ("KAAA", "101", "AAA", "3/9/2026", "Mon", "20:00:00", "30", "PROMO000001A", "0.5", "A25-54"),
    ("KAAA", "101", "AAA", "03/09/2026", "Mon", "10:59:59 PM", "15", "PROMO000002B", "0.25", "HH"),
    ("KAAA", "101", "AAA", "3/9/2026", "Mon", "02:00:00", "30", "PROMO000001A", "1", "HH"),
    ("KAAA", "101", "AAA", "3/9/2026", "Mon", "05:59:59", "30", "PROMO000001A", "1", "HH"),
    ("KAAA", "101", "BBB", "3/9/2026", "Mon", "6:00", "60", "SHORT", "n/a", "HH"),
    ("KAAA", "101", "AAA", "3/9/2026", "Mon", "01:59:59", "30", None, "1", "HH"),
    ("KBBB", "102", "AAA", "3/15/2026", "Sun", "25:10:00", "30", "PROMO000003A", "2", "HH"),
    ("KAAA", "101", "AAA", "3/16/2026", "Mon", "20:00:00", "30", "PROMO000001A", "1", "HH"),
    ("KAAA", "101", "AAA", "2/30/2026", "Mon", "20:00:00", "30", "PROMO000001A", "1", "HH"),
    ("KAAA", "101", "ZZZ", "3/9/2026", "Mon", "20:00:00", "30", "PROMO000001A", "1", "HH"),
    ("KZZZ", "999", "AAA", "3/9/2026", "Mon", "20:30:00", "30", "PROMO000001A", "1", "HH"),
]


class Tables:
    def __init__(self, spark):
        self.spark = spark
        self.feed_files = spark.createDataFrame(
            [(1, "S_All_6_1_0316_0.txt", 5000, dt.datetime(2026, 3, 16, 6, 0), HEADER),
             (2, "S_All_6_1_0316_1.txt", 300, dt.datetime(2026, 3, 16, 7, 0), HEADER)],
            "file_id bigint, file_name string, size_bytes bigint, modified_at timestamp_ntz, header_line string")
        field_of = {"Network": "network", "Station": "station", "Market Code": "market_code",
                    "Product": "product", "Air Date": "air_date", "Air Day": "air_day",
                    "Air Time": "air_time", "ISCI Length": "isci_length", "Air ISCI": "air_isci",
                    "Act Ratings": "act_ratings", "Demographic": "demographic", "Air Count": "air_count"}
        rows = []
        for st, mc, p, d, day, t, dur, isci, rat, demo in LINES:
            r = {f: None for f in LINE_FIELDS}
            r.update(network="NET", station=st, market_code=mc, product=p, air_date=d, air_day=day,
                     air_time=t, isci_length=dur, air_isci=isci, act_ratings=rat, demographic=demo,
                     air_count="1")
            rows.append(tuple([1] + [r[f] for f in LINE_FIELDS]))
        assert set(field_of.values()) <= set(LINE_FIELDS)
        self.airing_feed = spark.createDataFrame(
            rows, "file_id bigint, " + ", ".join(f"{f} string" for f in LINE_FIELDS))
        self.products = spark.createDataFrame(
            [(1, "AAA", "Show A", True), (2, "BBB", None, True), (3, "ZZZ", None, False)],
            "line_no bigint, product string, translation string, tracked boolean")
        self.station_master = spark.createDataFrame(
            [(i, str(i), m, s, "NET", "Owner 1", "M1", "T1")
             for i, (s, m) in enumerate([("KAAA", "Alpha"), ("KBBB", "Beta"), ("KCCC", "Gamma")], 1)],
            "line_no bigint, market_rank string, market_name string, call_sign string, affiliation string, "
            "owner string, mkt_type string, sta_type string")
        self.group_owners = spark.createDataFrame([(1, "KAAA", "North Group")],
                                                  "line_no bigint, ono_station string, group_owner string")
        self.markets = spark.createDataFrame([(1, "101", "ET"), (2, "102", "PT")],
                                             "line_no bigint, market_code string, time_zone string")
        self.week_parts = spark.createDataFrame(
            [(i, d, "Weekday" if i <= 5 else "Weekend", "1" if i <= 5 else "0")
             for i, d in enumerate(["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"], 1)],
            "line_no bigint, day string, weekbreak string, day_num string")
        bands = [("06:00:00", "11:59:59", "Morning"), ("12:00:00", "17:59:59", "Daytime"),
                 ("20:00:00", "21:59:59", "Prime"), ("18:00:00", "22:59:59", "Evening"),
                 ("23:00:00", "01:59:59", "Late")]
        rules, n = [], 0
        for day in ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]:
            for zone in ["ET", "CT", "MT", "PT"]:
                for s, e, label in bands:
                    n += 1
                    rules.append((n, "NET", zone, day, s, e, label))
        self.daypart_rules = spark.createDataFrame(
            rules, "rule_no bigint, ntwrk string, time_zone string, dow string, start_time string, "
                   "end_time string, daypart string")


@pytest.fixture(scope="module")
def job(spark):
    return WeeklyJob(Tables(spark), ReportWeek(dt.date(2026, 3, 9), dt.date(2026, 3, 15)))


def test_stage_counts(job):
    assert job.unified().count() == 11
    assert job.all_airings().count() == 9
    assert job.weekly().count() == 7
    assert job.enriched().count() == 7
    assert job.report().count() == 7


def test_unified_missing_columns_are_empty(job):
    row = job.unified().where("Station = 'KBBB'").first()
    assert row["Agency"] == "" and row["ReportFlag"] == "" and row["Network"] == "NET"
    assert list(job.unified().columns) == FEED_COLUMNS


def test_report_values(job):
    cols = ["Station", "Daypart", "Designation", "Translation", "DayNum", "M_F_length", "Length_in_Min", "TRP"]
    got = sorted((tuple(r) for r in job.report().select(*cols).collect()), key=repr)
    want = sorted([
        ("KAAA", "Prime", "A", "Show A", 1, 30.0, 0.5, 1.5),
        ("KAAA", "Prime", "A", "Show A", 1, 30.0, 0.5, 0.5),
        ("KAAA", "Evening", "B", "Show A", 1, 15.0, 0.25, 0.25),
        ("KAAA", "Morning", "", None, 1, 60.0, 1.0, 0.0),
        ("KAAA", "", None, "Show A", 1, 30.0, 0.5, 1.0),
        ("KBBB", "", "A", "Show A", 0, 0.0, 0.5, 2.0),
        ("KCCC", None, None, None, 0, 0.0, 0.0, 0.0),
    ], key=repr)
    assert got == want


def test_show_and_designation_pivots(job):
    show = {(r["Station"], r["show"]): (r["aired"], r["minutes"], r["trp"])
            for r in D.show_summary(job.report()).collect()}
    assert show[("KAAA", "Show A")] == (3, 1.25, 3.25)
    assert show[("KAAA", "(none)")] == (1, 1.0, 0.0)
    assert show[("KBBB", "Show A")] == (1, 0.5, 2.0)
    assert show[("KCCC", "(none)")] == (0, 0.0, 0.0)
    des = {(r["Station"], r["designation"]): (r["aired"], r["minutes"], r["trp"])
           for r in D.designation_summary(job.report()).collect()}
    assert des[("KAAA", "A")] == (1, 0.5, 2.0)
    assert des[("KAAA", "B")] == (1, 0.25, 0.25)
    assert des[("KAAA", "(none)")] == (2, 1.5, 1.0)
    assert des[("KBBB", "A")] == (1, 0.5, 2.0)


def test_extra_demo_changes_no_aired_or_minutes(spark, job):
    report = job.report()
    extra = report.where("DEMO = 'HH' AND Station = 'KAAA'").limit(1).withColumn("DEMO", __import__(
        "pyspark.sql.functions", fromlist=["lit"]).lit("W25-54"))
    before = {r["Station"]: (r["aired"], r["minutes"]) for r in D.station_measures(report).collect()}
    after = {r["Station"]: (r["aired"], r["minutes"]) for r in D.station_measures(report.unionByName(extra)).collect()}
    assert before == after


def test_no_usable_file_fails(spark):
    from airlog.plans.weekly import NoUsableFeedError

    t = Tables(spark)
    t.feed_files = t.feed_files.where("size_bytes <= 400")
    with pytest.raises(NoUsableFeedError):
        WeeklyJob(t, ReportWeek(dt.date(2026, 3, 9), dt.date(2026, 3, 15))).report()
