"""Parsing and label expressions on hand-written values, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from airlog.functions import (
    air_seconds,
    designation,
    is_blank,
    monday_of,
    padded_rank,
    parse_air_date,
    parse_number,
    parse_whole_number,
    strip,
)
from airlog.plans.weekly import window_date_texts

CLOCK = {
    "02:00:00": 7200, "2:0:0": 7200, "5:59:59": 21599, " 6:00:00 ": 21600, "7:30": 27000,
    "1:05:09 PM": 47109, "1:05:09   pm": 47109, "1:05:09\tPM": 47109, "12:00:00 am": 0,
    "12:00:00 PM": 43200, "12:34:00 AM": 2040, "23:59:59": 86399,
    "13:00:00 PM": None, "0:10:00 AM": None, "7:30 PM": None, "1:05:09PM": None, "24:00:00": None,
    "25:10:00": None, "23:59:60": None, "10:00:00.5": None, "": None, None: None, "n/a": None,
}

DATES = {
    "3/9/2026": dt.date(2026, 3, 9), "03/09/2026": dt.date(2026, 3, 9), " 3/9/2026 ": dt.date(2026, 3, 9),
    "2/30/2026": None, "3/9/26": None, "2026-03-09": None, "3/9/2026 12:00:00 AM": None,
    "n/a": None, "": None, None: None, "3/9/20266": None, "13/1/2026": None,
}

NUMBERS = {
    "1": 1.0, " 1.5 ": 1.5, "-2": -2.0, "+3.25": 3.25, "1,200": None, "1d": None, "0x1p3": None,
    "NaN": None, "inf": None, "n/a": None, "": None, None: None, "1.": None, ".5": None,
}


def _map(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return {r[0]: r[1] for r in df.select("s", expr(F.col("s"))).collect()}


def test_clock_seconds(spark):
    assert _map(spark, CLOCK, air_seconds) == CLOCK


def test_air_dates(spark):
    assert _map(spark, DATES, parse_air_date) == DATES


def test_numbers(spark):
    assert _map(spark, NUMBERS, parse_number) == NUMBERS


def test_whole_numbers(spark):
    cases = {"1": 1, " 0 ": 0, "1.0": None, "x": None, None: None, "99999999999999999999": None}
    assert _map(spark, cases, parse_whole_number) == cases


def test_strip_and_blank(spark):
    cases = {"  a\t": "a", " b　": "b", "": "", None: None, " a b ": "a b"}
    assert _map(spark, cases, strip) == cases
    blanks = {"": True, " \t": True, None: True, "x": False}
    assert _map(spark, blanks, is_blank) == blanks


def test_rank_labels_and_designation(spark):
    df = spark.createDataFrame([(7.0,), (7.9,), (1234.0,), (None,)], "r double")
    assert [r[0] for r in df.select(padded_rank("r")).collect()] == ["007", "007", "234", "000"]
    isci = {"PROMO000001A": "A", "SHORT": "", None: None, "abcdefghijkLm": "L"}
    assert _map(spark, isci, designation) == isci


def test_monday(spark):
    df = spark.createDataFrame([(dt.date(2026, 2, 8),), (dt.date(2026, 2, 2),)], "d date")
    assert [r[0] for r in df.select(monday_of("d")).collect()] == [dt.date(2026, 2, 2)] * 2


def test_window_texts_are_exactly_the_parsed_window(spark):
    """Brute force: every M/D/YYYY spelling around the window parses inside it iff listed."""
    start, end = dt.date(2026, 2, 2), dt.date(2026, 2, 8)
    listed = set(window_date_texts(start, end))
    cands = [f"{m}/{d}/{y}" for y in ("2026", "2025") for m in ("1", "01", "2", "02", "3", "12")
             for d in ("1", "01", "2", "02", "8", "08", "9", "09", "30")]
    got = _map(spark, cands, parse_air_date)
    inside = {t for t, v in got.items() if v is not None and start <= v <= end}
    assert inside == listed & set(cands)
