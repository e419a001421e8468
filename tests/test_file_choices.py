"""Which files are listed, copied, read or reported, at the limits of each rule.  All files are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from airlog.config import LINE_FIELDS, VENDOR_HEADER_MAP
from airlog.operators.daypart import load_rules
from airlog.plans import audits

NOW = dt.datetime(2026, 2, 3, 12)
HEADER = "\t".join(list(VENDOR_HEADER_MAP)[:33])
FILES = "file_id long, file_name string, size_bytes long, modified_at timestamp, header_line string"


def _files(spark, rows: list[tuple]):
    """Files from (id, size, age in seconds, header)."""
    return spark.createDataFrame([(i, f"S_All_6_{i}.txt", size, NOW - dt.timedelta(seconds=age), header) for i, size, age, header in rows], FILES)


def _lines(spark, rows: list[tuple]):
    """Lines from (file id, first field, other fields)."""
    return spark.createDataFrame([(i, first, *[rest] * (len(LINE_FIELDS) - 1)) for i, first, rest in rows],
                                 "file_id long, " + ", ".join(f"{c} string" for c in LINE_FIELDS))


def test_shadowed_and_unusable_rules(spark):
    rules = [(1, "N", "ET", "Mon", "08:00:00", "08:59:59", "Early"), (2, "N ", "ET", "Mon", "08:30:00", "09:29:59", "Late"), (3, "N", "ET", "Tue", "08:30:00", "09:29:59", None),
             (4, "N", "ET", "Mon", "23:00:00", "01:00:00", "Night"), (5, "N", "ET", "Mon", None, "01:00:00", "Night"), (6, "N", "ET", "Mon", "8:00", "9:00", "Both")]
    loaded = load_rules(spark.createDataFrame(rules, "rule_no long, ntwrk string, time_zone string, dow string, start_time string, end_time string, daypart string"))
    found = {r.rule_no: (r.usable, r.shadowed_sec) for r in audits.daypart_rule_audit(loaded).collect()}
    assert found == {2: (True, 1_800), 4: (False, 0), 5: (False, 0), 6: (True, 3_601)}
