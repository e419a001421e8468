"""Jobs that store results: report files, the published dataset and stored tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlog.config import FEED_COLUMNS, REPORT_COLUMNS, REPORT_SCHEMA, ReportWeek
from airlog.functions.labels import monday_of
from airlog.functions.text import parse_air_date
from airlog.plans.weekly import (
    _master,
    active_stations,
    enriched_airings,
    station_report,
    unified_feed,
    weekly_airings,
)
from airlog.sinks.files import (
    publish_json,
    read_partitioned,
    read_published,
    read_report_csv,
    write_csv_files,
    write_partitions,
    write_report_csv,
)

WEEK_REPORT_COLUMNS = ["report_week", *REPORT_COLUMNS]
WEEK_REPORT_DDL = "report_week date, " + ", ".join(f"`{n}` {t}" for n, t in REPORT_SCHEMA)


def multi_week_report(tables, mondays: Sequence[dt.date], *, with_product_names: bool = True,
                      unified: DataFrame | None = None) -> DataFrame:
    """Station reports for several weeks in one pass over the feed, tagged ``report_week``.

    Lines are read once for the whole span and assigned to the week of their own air
    date; every master row is expanded over the weeks (a generator, not a join), so
    each listed station appears in every week, as a placeholder where silent.
    """
    mondays = sorted(mondays)
    span = ReportWeek(mondays[0], mondays[-1] + dt.timedelta(days=6))
    u = unified if unified is not None else unified_feed(tables.airing_feed, tables.feed_files, tables.products,
                                                           window=span)
    weekly = weekly_airings(u, span).withColumn("report_week", monday_of("AirDate"))
    weekly = weekly.where(F.col("report_week").isin(mondays))
    enriched = enriched_airings(weekly.drop("report_week"), tables.group_owners, tables.markets,
                                tables.week_parts, tables.daypart_rules).withColumn("report_week", monday_of("AirDate"))
    active = active_stations(u, span, by_week=True).where(F.col("report_week").isin(mondays))
    master_weeks = _master(tables.station_master).withColumn(
        "report_week", F.explode(F.array(*[F.lit(m) for m in mondays])))
    products = tables.products if with_product_names else None
    report = station_report(enriched, tables.station_master, products, active,
                            extra_keys=["report_week"], master_rows=master_weeks)
    return report.select(*WEEK_REPORT_COLUMNS)


def report_backfill(tables, first_monday: dt.date, last_monday: dt.date) -> DataFrame:
    """The station report of every week from ``first_monday`` to ``last_monday``."""
    n = (last_monday - first_monday).days // 7
    return multi_week_report(tables, [first_monday + dt.timedelta(days=7 * i) for i in range(n + 1)])


def upsert_weeks(tables, mondays_in_run_order: Sequence[dt.date], path: str) -> DataFrame:
    """Run the weekly report for each Monday in turn, replacing only that week's partition."""
    spark: SparkSession = tables.spark
    for monday in mondays_in_run_order:
        write_partitions(multi_week_report(tables, [monday]), path, "report_week")
    return read_partitioned(spark, path, WEEK_REPORT_DDL, WEEK_REPORT_COLUMNS)


def csv_round_trip(report: DataFrame, path: str) -> DataFrame:
    """Write the report as one CSV file and read it back with the report's types."""
    write_report_csv(report, path)
    return read_report_csv(report.sparkSession, path)


WEEK_FILE_GLOB = "station_report_*.csv"


def write_week_files(reports: DataFrame, folder: str) -> DataFrame:
    """Write the report of every ``report_week`` to a CSV file of its own, and list what the files hold.

    Files of an earlier run over the same weeks are replaced.  The list is made from the
    files as read back: rows, distinct stations (NULL is one) and rating points.
    """
    spark = reports.sparkSession
    weeks = [row.report_week for row in reports.select("report_week").distinct().collect()]
    names = F.broadcast(spark.createDataFrame([(week, ReportWeek.of_monday(week).file_name) for week in weeks], "report_week date, file_name string"))
    write_csv_files(reports.join(names, "report_week").select(*REPORT_COLUMNS, "file_name"), folder, "file_name")
    rows = read_report_csv(spark, f"{folder}/{WEEK_FILE_GLOB}").select("Station", "TRP", F.col("_metadata.file_name").alias("file_name"))
    stations = rows.groupBy("file_name", "Station").agg(F.count("*").alias("rows"), F.sum("TRP").alias("trp"))
    files = stations.groupBy("file_name").agg(F.sum("rows").alias("rows"), F.count("*").alias("stations"), F.sum("trp").alias("trp"))
    return files.join(names, "file_name").select("file_name", "report_week", "rows", "stations", "trp")


def publish_report(spark: SparkSession, csv_path: str, dataset_path: str) -> DataFrame:
    """Publish a report CSV as the current JSON dataset; the previous one stays readable until the new one is complete."""
    publish_json(read_report_csv(spark, csv_path), dataset_path)
    return read_published(spark, dataset_path)


ARCHIVE_DDL = ", ".join(f"`{c}` string" for c in FEED_COLUMNS) + ", air_day_date date"


def archive_feed(unified: DataFrame, path: str) -> DataFrame:
    """Store the conformed feed partitioned by parsed air date and read it back.

    Later runs filter on ``air_day_date`` and read only their week's folders;
    lines whose date does not parse are kept in the default partition.
    """
    write_partitions(unified.withColumn("air_day_date", parse_air_date("AirDate")), path, "air_day_date")
    return read_partitioned(unified.sparkSession, path, ARCHIVE_DDL, [*FEED_COLUMNS, "air_day_date"])


def store_quarantine(quarantined: DataFrame, path: str) -> DataFrame:
    """Write quarantined lines to their own table and read them back."""
    quarantined.write.mode("overwrite").parquet(path)
    return quarantined.sparkSession.read.parquet(path)


def run_weekly_job(tables, week: ReportWeek, folder: str, *, file_name: str | None = None, with_product_names: bool = True) -> str:
    """The weekly job end to end: feed files and lookups in, one report CSV in ``folder`` out, named after the week's dates by default.

    Raises :class:`airlog.plans.weekly.NoUsableFeedError` before any work when no feed
    file is usable.  Returns the CSV path.
    """
    from airlog.plans.weekly import WeeklyJob

    report = WeeklyJob(tables, week, with_product_names=with_product_names).report()
    return write_report_csv(report, f"{folder.rstrip('/')}/{file_name or week.file_name}")
