"""Runnable jobs: each takes a Spark session and a dataset root and returns a DataFrame.

A dataset root holds the stored tables (see :mod:`airlog.sources.tables`).  Jobs
that store files write below the session's shared checkpoint folder, in a new
folder per run.  The report week, the backfill span and the dashboard slicers are
the example run's parameters from :mod:`airlog.config`; the functions in
:mod:`airlog.plans` take them as arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlog.config import (
    BACKFILL_FIRST_MONDAY,
    BACKFILL_LAST_MONDAY,
    DEFAULT_WEEK,
    ReportWeek,
)
from airlog.functions.text import air_seconds, parse_air_date
from airlog.operators.conform import usable_files
from airlog.operators.daypart import load_rules
from airlog.operators.joins import bounded_broadcast
from airlog.plans import audits as A
from airlog.plans import dashboard as D
from airlog.plans import files as FL
from airlog.plans import storage as S
from airlog.plans.onboarding import onboard_products, onboard_stations
from airlog.plans.rule_coverage import rule_gaps, rule_usage
from airlog.plans.weekly import WeeklyJob, outside_blackout, tracked_codes, with_time_zone, within_days
from airlog.session import new_work_dir
from airlog.sinks.files import read_report_csv
from airlog.sources.tables import AiringTables, read_table

WEEK = DEFAULT_WEEK
BACKFILL_MONDAYS = [BACKFILL_FIRST_MONDAY + dt.timedelta(days=d) for d in range(0, (BACKFILL_LAST_MONDAY - BACKFILL_FIRST_MONDAY).days + 1, 7)]
SPAN = ReportWeek(BACKFILL_FIRST_MONDAY, BACKFILL_LAST_MONDAY + dt.timedelta(days=6))


def _job(spark: SparkSession, root: str, week: ReportWeek = WEEK, **kw) -> WeeklyJob:
    return WeeklyJob(AiringTables(spark, root), week, **kw)


# ---------------------------------------------------------------- weekly job stages

def unified_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every usable feed line in the 38-column layout, tracked products only."""
    return _job(spark, root).unified()


def weekly_airings(spark: SparkSession, root: str) -> DataFrame:
    """Tracked lines aired in the report week, without the overnight hours."""
    return _job(spark, root).weekly()


def all_airings(spark: SparkSession, root: str) -> DataFrame:
    """Every airing of the week, overnight included, with owner, zone, daypart and labels."""
    return _job(spark, root).all_airings()


def enriched_airings(spark: SparkSession, root: str) -> DataFrame:
    """Weekly airings labelled with zone, owner group, week part, daypart and designation."""
    return _job(spark, root).enriched()


def weekly_station_report(spark: SparkSession, root: str) -> DataFrame:
    """The weekly job: write the station report of the week as one CSV file, and read it back."""
    return read_report_csv(spark, S.run_weekly_job(AiringTables(spark, root), WEEK, new_work_dir(spark, "weekly_report")))


def station_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Master rows with their airing line counts for the week (0 for silent stations)."""
    job = _job(spark, root)
    return A.station_line_counts(job.t.station_master, job.weekly())


# ---------------------------------------------------------------- dashboard

def spot_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Report rows collapsed to aired spots across demos."""
    return D.spots(_job(spark, root).report())


def station_measures(spark: SparkSession, root: str) -> DataFrame:
    """Aired spots, minutes and rating points per station group."""
    return D.station_measures(_job(spark, root).report())


def show_summary(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard summary per station group and show."""
    return D.show_summary(_job(spark, root).report())


def designation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard summary per station group and creative designation."""
    return D.designation_summary(_job(spark, root).report())


# The example slicers of the dashboard extract.
EXTRACT_FILTERS = {"demo": ["HH"], "sta_type": ["Full Power"], "affiliation": ["PRM", "PRM Plus"]}
EXTRACT_DATES = (dt.date(2026, 2, 2), dt.date(2026, 2, 5))


def filtered_extract(spark: SparkSession, root: str) -> DataFrame:
    """Report rows passing the dashboard slicers, written as a CSV file and read back."""
    rows = D.slice_report(_job(spark, root).report(), EXTRACT_FILTERS, EXTRACT_DATES)
    return S.csv_round_trip(rows, new_work_dir(spark, "extract") + ".csv")


def filter_options(spark: SparkSession, root: str) -> DataFrame:
    """The values that each dashboard slicer offers, with the week's report rows behind each."""
    return D.filter_options(_job(spark, root).report())


def filtered_show_summary(spark: SparkSession, root: str) -> DataFrame:
    """Show summary of household-demo prime-time rows only."""
    rows = D.slice_report(_job(spark, root).report(), {"demo": ["HH"], "daypart": ["Prime"]})
    return D.show_summary(rows)


def show_pivot_wide(spark: SparkSession, root: str) -> DataFrame:
    """One row per station group with an aired/minutes/trp block per show."""
    return D.wide_pivot(D.show_summary(_job(spark, root).report()), "show")


def owner_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per station owner: listed stations, aired spots, minutes and rating points."""
    return D.owner_rollup(_job(spark, root).report())


def daypart_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of each station's spots per daypart."""
    return A.daypart_mix(D.spots(_job(spark, root).report()))


def demo_daypart_trp(spark: SparkSession, root: str) -> DataFrame:
    """Rating points and impressions per demo and daypart."""
    return A.demo_daypart_trp(_job(spark, root).report())


# ---------------------------------------------------------------- storage

def report_csv_write(spark: SparkSession, root: str) -> DataFrame:
    """The report written as one CSV file, read back with its types."""
    return S.csv_round_trip(_job(spark, root).report(), new_work_dir(spark, "report") + ".csv")


def report_publish(spark: SparkSession, root: str) -> DataFrame:
    """The report CSV published (twice, the second replacing the first) as JSON records."""
    base = new_work_dir(spark, "publish")
    csv = S.write_report_csv(_job(spark, root).report(), base + "/report.csv")
    S.publish_report(spark, csv, base + "/current")
    return S.publish_report(spark, csv, base + "/current")


def report_week_upsert(spark: SparkSession, root: str) -> DataFrame:
    """A stored by-week report after runs for 2026-01-26, 2026-02-02 and 2026-01-26 again."""
    runs = [dt.date(2026, 1, 26), dt.date(2026, 2, 2), dt.date(2026, 1, 26)]
    return S.upsert_weeks(AiringTables(spark, root), runs, new_work_dir(spark, "report_by_week"))


def report_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The station report of every week of the feed's span, in one pass."""
    return S.report_backfill(AiringTables(spark, root), BACKFILL_FIRST_MONDAY, BACKFILL_LAST_MONDAY)


def weekly_report_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the station report of every week to its own file, named after its dates, and list the files."""
    return S.write_week_files(report_backfill(spark, root), new_work_dir(spark, "week_files"))


def report_week_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per week, listed and silent stations, aired spots and rating points."""
    return A.report_week_summary(report_backfill(spark, root))


def feed_archive(spark: SparkSession, root: str) -> DataFrame:
    """The conformed feed stored partitioned by parsed air date, read back."""
    return S.archive_feed(_job(spark, root).unified(), new_work_dir(spark, "feed_archive"))


def feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Store the valid lines of usable files and those that fail a parse check in a table each; the latter are returned."""
    t = AiringTables(spark, root)
    flags = usable_files(t.feed_files).select("file_id")
    lines = t.airing_feed.join(flags, "file_id", "left_semi")
    valid, bad = A.split_quarantine(lines)
    valid.write.parquet(new_work_dir(spark, "valid_lines"))
    return S.store_quarantine(bad, new_work_dir(spark, "quarantine"))


# ---------------------------------------------------------------- files

def feed_manifest(spark: SparkSession, root: str) -> DataFrame:
    return FL.feed_manifest(AiringTables(spark, root).feed_files)


def size_gate(spark: SparkSession, root: str) -> DataFrame:
    return FL.size_gate(AiringTables(spark, root).feed_files)


def stub_file_audit(spark: SparkSession, root: str) -> DataFrame:
    t = AiringTables(spark, root)
    return FL.stub_files(t.feed_files, t.airing_feed)


def header_conform_audit(spark: SparkSession, root: str) -> DataFrame:
    return FL.header_conform_audit(AiringTables(spark, root).feed_files)


def rejected_feed_files(spark: SparkSession, root: str) -> DataFrame:
    return FL.rejected_files(AiringTables(spark, root).feed_files)


def header_groups(spark: SparkSession, root: str) -> DataFrame:
    return FL.header_groups(AiringTables(spark, root).feed_files)


def latest_batch(spark: SparkSession, root: str) -> DataFrame:
    return FL.latest_batch(AiringTables(spark, root).feed_files)


def new_or_changed_files(spark: SparkSession, root: str) -> DataFrame:
    t = AiringTables(spark, root)
    return FL.new_or_changed(t.feed_files, t.local_files)


def feed_sync(spark: SparkSession, root: str) -> DataFrame:
    t = AiringTables(spark, root)
    return FL.feed_sync(t.feed_files, t.local_files, t.airing_feed)


def rows_per_file(spark: SparkSession, root: str) -> DataFrame:
    t = AiringTables(spark, root)
    return FL.rows_per_file(t.feed_files, t.airing_feed, tracked_codes(t.products), t.products)


def duplicate_delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    t = AiringTables(spark, root)
    return FL.duplicate_delivery_audit(t.feed_files, t.airing_feed)


def redelivery_dedup(spark: SparkSession, root: str) -> DataFrame:
    t = AiringTables(spark, root)
    return FL.redelivered_files(t.feed_files, t.airing_feed)


def sync_then_report(spark: SparkSession, root: str) -> DataFrame:
    """Copy the latest batch into the local folder, then report over complete local copies."""
    t = AiringTables(spark, root)
    local = FL.synced_local_listing(t.feed_files, t.local_files)
    present = t.feed_files.join(local.select("file_name", F.col("size_bytes").alias("_ls")), "file_name").where(
        F.col("_ls") == F.col("size_bytes")).drop("_ls")
    return WeeklyJob(t, WEEK, files=present).report()


# ---------------------------------------------------------------- rules and lookups

def daypart_rule_load(spark: SparkSession, root: str) -> DataFrame:
    return load_rules(AiringTables(spark, root).daypart_rules)


def daypart_rule_audit(spark: SparkSession, root: str) -> DataFrame:
    return A.daypart_rule_audit(load_rules(AiringTables(spark, root).daypart_rules))


def daypart_rule_usage(spark: SparkSession, root: str) -> DataFrame:
    """How many airings of the backfill's span each daypart rule fits, and how many it labels."""
    job = _job(spark, root, SPAN)
    airings = with_time_zone(job.in_window(), job.t.markets, trimmed=True)
    return rule_usage(airings, load_rules(job.t.daypart_rules), air_seconds("AirTime"))


def daypart_rule_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per network, time zone and weekday, the seconds of the day that no usable rule covers."""
    return rule_gaps(load_rules(AiringTables(spark, root).daypart_rules))


def station_onboarding(spark: SparkSession, root: str) -> DataFrame:
    """Add the requested stations to the lists, rerun the week, and show what each request brings."""
    return onboard_stations(AiringTables(spark, root), read_table(spark, root, "new_stations"), WEEK, new_work_dir(spark, "onboarding"))


def product_onboarding(spark: SparkSession, root: str) -> DataFrame:
    """Track the show codes that the product list knows but does not track, and compare all weeks' reports."""
    t = AiringTables(spark, root)
    tracked = t.products.where("tracked").select("product")
    return onboard_products(t, t.products.join(tracked, "product", "left_anti"), BACKFILL_MONDAYS, new_work_dir(spark, "product_onboarding"))


def extend_daypart_rules(spark: SparkSession, root: str) -> DataFrame:
    """Add an after-midnight band for both networks, four zones and seven days."""
    return A.extend_rules(
        AiringTables(spark, root).daypart_rules, daypart="After Midnight", start_time="00:00:00",
        end_time="01:59:59", networks=["PRM", "PRX"], zones=["ET", "CT", "MT", "PT"],
        days=["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"])


def missing_lookup_audit(spark: SparkSession, root: str) -> DataFrame:
    job = _job(spark, root)
    t = job.t
    return A.missing_lookup_audit(job.weekly(), t.markets, t.group_owners, t.week_parts, t.products,
                                  t.station_master)


def lookup_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    t = AiringTables(spark, root)
    return A.lookup_key_conflicts(t.markets, t.group_owners, t.week_parts, t.products)


def owner_group_lookup(spark: SparkSession, root: str) -> DataFrame:
    job = _job(spark, root)
    return A.owner_group_resolution(job.weekly(), job.t.group_owners)


def time_zone_lookup(spark: SparkSession, root: str) -> DataFrame:
    job = _job(spark, root)
    return A.time_zone_resolution(job.in_window(), job.t.markets)


def week_part_lookup(spark: SparkSession, root: str) -> DataFrame:
    job = _job(spark, root)
    return A.week_part_resolution(job.weekly(), job.t.week_parts)


def product_name_lookup(spark: SparkSession, root: str) -> DataFrame:
    job = _job(spark, root)
    return A.product_name_resolution(job.report(), job.t.products)


def owner_mismatch_audit(spark: SparkSession, root: str) -> DataFrame:
    t = AiringTables(spark, root)
    return A.owner_mismatch_audit(t.station_master, t.group_owners)


def station_market_mismatch(spark: SparkSession, root: str) -> DataFrame:
    job = _job(spark, root)
    return A.station_market_mismatch(job.weekly(), job.t.station_master)


# ---------------------------------------------------------------- run checks

def stage_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows after each stage; the five feed stages come from a single pass over the lines."""
    job = _job(spark, root)
    t = job.t
    flags = usable_files(t.feed_files).withColumn("_usable", F.lit(True))
    codes = tracked_codes(t.products)
    lines = t.airing_feed.join(bounded_broadcast(flags), "file_id", "left")

    def field(conf: str, raw: str):
        return F.when(F.col(f"has_{conf}"), F.col(raw)).otherwise(F.lit(""))

    usable = F.coalesce(F.col("_usable"), F.lit(False))
    if codes is not None:
        is_code = field("Product", "product").isin(codes)
    else:
        listed = t.products.where("tracked").select(F.col("product").alias("_tracked")).distinct()
        lines = lines.join(listed, field("Product", "product") == F.col("_tracked"), "left")
        is_code = F.col("_tracked").isNotNull()
    tracked = usable & is_code
    window = tracked & F.coalesce(within_days(parse_air_date(field("AirDate", "air_date")), WEEK.start, WEEK.end),
                                  F.lit(False))
    weekly = window & outside_blackout(air_seconds(field("AirTime", "air_time")))
    feed_counts = lines.agg(
        F.count("*").alias("feed"), F.count_if(usable).alias("usable"), F.count_if(tracked).alias("tracked"),
        F.count_if(window).alias("window"), F.count_if(weekly).alias("weekly"))
    report = job.report().agg(F.count("*").alias("report"),
                              F.count_if(F.col("Product").isNull()).alias("placeholder"))
    def as_rows(df: DataFrame, stages: list[str]) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(s).alias("stage"), F.col(s).cast("bigint").alias("rows")) for s in stages
        ])).alias("r")).select("r.*")

    return as_rows(feed_counts, ["feed", "usable", "tracked", "window", "weekly"]).unionByName(
        as_rows(report, ["report", "placeholder"]))


def run_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per product, report rows with files delivered before 2026-02-11 versus all files."""
    t = AiringTables(spark, root)
    cut = F.lit("2026-02-11 00:00:00").cast(t.feed_files.schema["modified_at"].dataType)
    old = WeeklyJob(t, WEEK, files=t.feed_files.where(F.col("modified_at") < cut)).report()
    return A.run_reconciliation(old, WeeklyJob(t, WEEK).report())


def feed_value_audit(spark: SparkSession, root: str) -> DataFrame:
    return A.feed_value_audit(_job(spark, root).unified())


def weekday_mismatch_audit(spark: SparkSession, root: str) -> DataFrame:
    return A.weekday_mismatch_audit(_job(spark, root).unified())


def unmatched_daypart_audit(spark: SparkSession, root: str) -> DataFrame:
    return A.unmatched_daypart_audit(_job(spark, root).enriched(keep_rule=True))


def late_line_audit(spark: SparkSession, root: str) -> DataFrame:
    job = _job(spark, root)
    return A.late_line_audit(job.unified(keep=["file_id", "modified_at"]), dt.date(2025, 12, 29),
                             dt.date(2026, 3, 29))


def station_week_trend(spark: SparkSession, root: str) -> DataFrame:
    return A.station_week_trend(_job(spark, root, SPAN).weekly())


def time_zone_daypart_counts(spark: SparkSession, root: str) -> DataFrame:
    return A.time_zone_daypart_counts(_job(spark, root).enriched())


def product_week_counts(spark: SparkSession, root: str) -> DataFrame:
    return A.product_week_counts(_job(spark, root).unified())


def isci_rotation(spark: SparkSession, root: str) -> DataFrame:
    return A.isci_rotation(_job(spark, root).enriched())


def demo_coverage_audit(spark: SparkSession, root: str) -> DataFrame:
    return A.demo_coverage_audit(_job(spark, root).weekly())


def approx_spots_by_market(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_spots_by_market(_job(spark, root).unified())


def approx_rating_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_rating_quantiles(_job(spark, root).enriched())


def airing_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return A.airing_volume_anomalies(_job(spark, root).unified(), BACKFILL_FIRST_MONDAY, BACKFILL_LAST_MONDAY)


def buy_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Per buy and audience demo, what was bought against what aired."""
    return A.buy_delivery(_job(spark, root).unified())


def off_schedule_airings(spark: SparkSession, root: str) -> DataFrame:
    """Per buy, the spots that aired outside the hours and days that were bought."""
    return A.off_schedule_airings(_job(spark, root).unified())


def market_rank_labels(spark: SparkSession, root: str) -> DataFrame:
    return A.market_rank_labels(_job(spark, root).in_window())


def silent_stations(spark: SparkSession, root: str) -> DataFrame:
    job = _job(spark, root)
    return A.silent_stations(job.t.station_master, job.active_stations())


def unlisted_station_airings(spark: SparkSession, root: str) -> DataFrame:
    job = _job(spark, root)
    return A.unlisted_station_airings(job.enriched(), job.t.station_master)


def market_coverage(spark: SparkSession, root: str) -> DataFrame:
    job = _job(spark, root)
    return A.market_coverage(job.t.station_master, job.enriched())


def overnight_airings(spark: SparkSession, root: str) -> DataFrame:
    return A.overnight_airings(_job(spark, root).in_window())


def hour_profile(spark: SparkSession, root: str) -> DataFrame:
    return A.hour_profile(_job(spark, root).unified())
