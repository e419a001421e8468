"""Intake of a vendor's feed folder: its tracked lines, and a report of what was left out."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlog.plans.weekly import NoUsableFeedError, only_tracked, tracked_codes
from airlog.session import new_work_dir
from airlog.sources.feed_folder import feed_lines, file_report


def take_in_folder(spark: SparkSession, folder: str, products: DataFrame, report_path: str | None = None) -> DataFrame:
    """The tracked lines of a feed folder in the 38-column layout, with their ``file_name``.

    The report of the folder's files, with the reason for each that is not read, is
    written as Parquet to ``report_path``, or to a new folder in the shared work folder.
    Warns of files that are damaged, and raises :class:`NoUsableFeedError` if no file is usable.
    """
    report_path = report_path or new_work_dir(spark, "feed-file-report")
    file_report(spark, folder).write.parquet(report_path)
    files = spark.read.parquet(report_path)
    reasons = {row.reason: row["count"] for row in files.groupBy("reason").count().collect()}
    if not reasons.get(None):
        raise NoUsableFeedError(f"no feed file in {folder} is usable; see {report_path}")
    if "damaged" in reasons:
        warnings.warn(f"{reasons['damaged']} damaged feed files in {folder} are left out; see {report_path}", stacklevel=2)
    lines = feed_lines(spark, folder, files)
    codes = tracked_codes(products)
    return lines.where(F.col("Product").isin(codes)) if codes is not None else only_tracked(lines, products)
