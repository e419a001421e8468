"""Taking a new delivery into the stored report: only the weeks that its lines fall in are rebuilt."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlog.config import ReportWeek
from airlog.functions.labels import monday_of
from airlog.plans.storage import WEEK_REPORT_COLUMNS, WEEK_REPORT_DDL, multi_week_report
from airlog.plans.weekly import NoUsableFeedError, unified_feed, weekly_airings
from airlog.sinks.files import read_partitioned, write_partitions
from airlog.sources.tables import AiringTables


def lines_per_week(tables: AiringTables, files: DataFrame, mondays: Sequence[dt.date]) -> dict[dt.date, int]:
    """How many weekly airings ``files`` give for each of the weeks; weeks without any are left out."""
    span = ReportWeek(min(mondays), max(mondays) + dt.timedelta(days=6))
    try:
        lines = unified_feed(tables.airing_feed, files, tables.products, window=span)
    except NoUsableFeedError:
        return {}
    weeks = weekly_airings(lines, span).groupBy(monday_of("AirDate").alias("week")).count()
    return {row.week: row["count"] for row in weeks.where(F.col("week").isin(list(mondays))).collect()}


def take_in_delivery(tables: AiringTables, delivery: DataFrame, mondays: Sequence[dt.date], path: str) -> DataFrame:
    """Bring the report that is stored by week at ``path`` up to date with the files of ``delivery``.

    ``tables`` list all files, the delivery's included.  Weeks that get a line, also late
    ones, are rebuilt from all files in one pass and replace their partitions; the others
    are not touched.  Taking the same delivery in again gives the same report.  Returns
    one row per week of ``mondays`` with its new lines and its rows before and after.
    """
    spark = tables.spark

    def stored_rows() -> DataFrame:
        report = read_partitioned(spark, path, WEEK_REPORT_DDL, WEEK_REPORT_COLUMNS)
        return report.groupBy("report_week").agg(F.count("*").alias("rows"), F.sum("TRP").alias("trp"))

    new_lines = lines_per_week(tables, delivery, mondays)
    before = {row.report_week: row.rows for row in stored_rows().collect()}
    if new_lines:
        write_partitions(multi_week_report(tables, sorted(new_lines)), path, "report_week")
    weeks = spark.createDataFrame([(week, new_lines.get(week, 0), week in new_lines, before.get(week, 0)) for week in mondays],
                                  "report_week date, new_lines long, refreshed boolean, rows_before long")
    # The files of the table have changed since it was read.
    after = stored_rows().select("report_week", F.col("rows").alias("rows_after"), "trp")
    return weeks.join(after, "report_week", "left").fillna(0, ["rows_after", "trp"])
