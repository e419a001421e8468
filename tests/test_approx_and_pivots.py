"""Queries without a SQL statement, checked against brute force or their long form."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from airlog.config import DEFAULT_WEEK, SPOT_KEY
from airlog.operators.daypart import apply_daypart, first_rule_by_window, load_rules, rules_by_key
from airlog.functions.text import air_seconds
from airlog.plans import dashboard as D
from airlog.plans import jobs
from airlog.plans.weekly import WeeklyJob
from airlog.sources.tables import AiringTables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


def test_approx_spots_within_five_percent(spark, root):
    unified = WeeklyJob(AiringTables(spark, root), DEFAULT_WEEK).unified()
    exact = {r[0]: r[1] for r in unified.groupBy("MarketCode").agg(
        F.countDistinct(F.struct(*SPOT_KEY[:1], "AirDate", "AirTime", "Product")).alias("n")).collect()}
    approx = {r["MarketCode"]: r["spots"] for r in jobs.approx_spots_by_market(spark, root).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, (k, approx[k], n)


def test_rating_quantiles_within_rank_tolerance(spark, root):
    enriched = WeeklyJob(AiringTables(spark, root), DEFAULT_WEEK).enriched()
    values: dict[str, list[float]] = {}
    for r in enriched.where("ActRatings IS NOT NULL").select("Daypart", "ActRatings").collect():
        values.setdefault(r[0], []).append(r[1])
    got = {r["Daypart"]: r for r in jobs.approx_rating_quantiles(spark, root).collect()}
    assert got.keys() == values.keys()
    for k, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[k]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got[k][col]]
            assert any(abs(r - target) <= n / 100 + 1e-9 for r in ranks), (k, col)


def test_wide_pivot_matches_long_form(spark, root):
    report = WeeklyJob(AiringTables(spark, root), DEFAULT_WEEK).report()
    long = D.show_summary(report)
    shows = D.pivot_values(long, "show")
    wide = D.wide_pivot(long, "show", shows)
    key = D.STATION_GROUP
    w = {tuple(r[k] for k in key): r for r in wide.collect()}
    for r in long.collect():
        row = w[tuple(r[k] for k in key)]
        assert row[f"{r['show']}_aired"] == r["aired"]
        assert row[f"{r['show']}_trp"] == pytest.approx(r["trp"])
    assert len(w) == long.select(*key).distinct().count()


def test_array_daypart_equals_window_daypart(spark, root):
    t = AiringTables(spark, root)
    weekly = WeeklyJob(t, DEFAULT_WEEK).weekly().withColumn("TimeZone", F.lit("ET"))
    loaded = load_rules(t.daypart_rules)
    a = apply_daypart(weekly, rules_by_key(loaded, t.daypart_rules))
    b = first_rule_by_window(weekly, loaded, seconds=air_seconds("AirTime"))
    cols = a.columns
    assert sorted(map(tuple, a.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, b.select(*cols).collect()), key=repr)


def test_anomalies_match_brute_force(spark, root):
    import datetime as dt

    out = jobs.airing_volume_anomalies(spark, root).collect()
    unified = WeeklyJob(AiringTables(spark, root), DEFAULT_WEEK).unified()
    first, last = dt.date(2026, 1, 5), dt.date(2026, 3, 23)
    weeks = [first + dt.timedelta(days=7 * i) for i in range(12)]
    from airlog.functions.text import parse_air_date
    rows = unified.select(parse_air_date("AirDate").alias("d"), "Station", "AirTime", "Product").distinct().collect()
    counts: dict[tuple, int] = {}
    for d, st, tm, p in rows:
        if d is None or not (first <= d <= last + dt.timedelta(days=6)):
            continue
        wk = d - dt.timedelta(days=d.weekday())
        counts[("station", st, wk)] = counts.get(("station", st, wk), 0) + 1
        counts[("product", p, wk)] = counts.get(("product", p, wk), 0) + 1
    ents = {(k, e) for k, e, _ in counts}
    flagged = set()
    for k, e in ents:
        series = [counts.get((k, e, w), 0) for w in weeks]
        med = sorted(series)[(len(series) - 1) // 2]
        for w, n in zip(weeks, series):
            if med >= 4 and (n / med < 0.5 or n / med > 2.0):
                flagged.add((k, e, w))
    assert {(r["kind"], r["key"], r["week"]) for r in out} == flagged


def test_report_plan_has_no_python_or_cross_product(spark, root):
    import io
    import contextlib

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        WeeklyJob(AiringTables(spark, root), DEFAULT_WEEK).report().explain("formatted")
    plan = buf.getvalue()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert "PushedFilters: [In(product" in plan


def test_report_without_broadcast_equals_broadcast(spark, root):
    """The shuffle path with busy stations split gives the same report rows."""
    from airlog.plans.weekly import station_report

    job = WeeklyJob(AiringTables(spark, root), DEFAULT_WEEK)
    t = job.t
    base = job.report()
    shuffled = station_report(job.enriched(), t.station_master, t.products, job.active_stations(),
                              max_broadcast_rows=0)
    a = sorted(map(tuple, base.collect()), key=repr)
    b = sorted(map(tuple, shuffled.collect()), key=repr)
    assert a == b


def test_lookup_without_broadcast_equals_broadcast(spark, root, monkeypatch):
    """Lookups joined by shuffle with busy keys split give the same enriched lines."""
    import airlog.operators.joins as J

    t = AiringTables(spark, root)
    base = WeeklyJob(t, DEFAULT_WEEK).enriched()
    a = sorted(map(tuple, base.collect()), key=repr)
    monkeypatch.setattr(J, "BROADCAST_MAX_ROWS", 0)
    shuffled = WeeklyJob(t, DEFAULT_WEEK).enriched()
    b = sorted(map(tuple, shuffled.collect()), key=repr)
    assert a == b


def test_report_ignores_partitioning_and_column_order(spark, root):
    """The same lines in another partitioning and column order give the same report."""
    t = AiringTables(spark, root)
    base = sorted(map(tuple, WeeklyJob(t, DEFAULT_WEEK).report().collect()), key=repr)

    class Shuffled:
        def __init__(self, inner):
            self._inner = inner
            cols = list(reversed(inner.airing_feed.columns))
            self.airing_feed = inner.airing_feed.repartition(5).select(*cols)
            self.feed_files = inner.feed_files.repartition(3)

        def __getattr__(self, name):
            return getattr(self._inner, name)

    other = sorted(map(tuple, WeeklyJob(Shuffled(t), DEFAULT_WEEK).report().collect()), key=repr)
    assert base == other
