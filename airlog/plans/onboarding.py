"""Adding stations and products to the hand-kept lists, and what they bring to the report."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlog.config import ReportWeek
from airlog.plans.audits import run_reconciliation
from airlog.plans.storage import multi_week_report
from airlog.plans.weekly import WeeklyJob, owner_lookup, zone_lookup
from airlog.operators.joins import left_lookup
from airlog.sources.tables import AiringTables

#: The columns of the three lists, by the names that a request gives them.
LISTS = {
    "station_master": {c: c for c in ["market_rank", "market_name", "call_sign", "affiliation", "owner", "mkt_type", "sta_type"]},
    "markets": {"market_code": "market_code", "time_zone": "time_zone"},
    "group_owners": {"call_sign": "ono_station", "group_owner": "group_owner"},
}


def accepted_requests(requests: DataFrame, station_master: DataFrame) -> DataFrame:
    """Requests with ``added``: true unless the call sign is missing, listed already, or asked for by an earlier request."""
    listed = station_master.select("call_sign").distinct().withColumn("listed", F.lit(True))
    first = F.min("request_no").over(Window.partitionBy("call_sign"))
    added = F.col("call_sign").isNotNull() & F.col("listed").isNull() & (F.col("request_no") == first)
    return requests.join(listed, "call_sign", "left").select(*requests.columns, added.alias("added"))


def extended_list(current: DataFrame, accepted: DataFrame, columns: dict[str, str]) -> DataFrame:
    """A list with a line for each accepted request behind its own lines, in the order of the requests."""
    last = current.agg(F.max("line_no")).first()[0] or 0
    first = accepted.agg(F.min("request_no")).first()[0] or 0
    line = (F.col("request_no") - first + last + 1).cast(current.schema["line_no"].dataType)
    return current.unionByName(accepted.select(line.alias("line_no"), *[F.col(a).alias(b) for a, b in columns.items()]), allowMissingColumns=True)


def onboard_products(tables: AiringTables, codes: DataFrame, mondays: Sequence[dt.date], folder: str) -> DataFrame:
    """Track the product ``codes`` as well, and compare every product's report rows with those before.

    The extended product list is written to ``products`` below ``folder``, and earlier
    products whose rows changed to ``changed_products``.  Returns one row per new code and
    per product of either report, NULL standing for placeholder rows.
    """
    spark = tables.spark
    new = codes.select(F.col("product").alias("code")).dropna().distinct()
    known = tables.products.join(new, F.col("product") == F.col("code"), "left")
    tracked = (F.col("tracked") | F.col("code").isNotNull()).alias("tracked")
    known.select(*[tracked if c == "tracked" else c for c in tables.products.columns]).write.parquet(f"{folder}/products")

    def rows(t: AiringTables, old: int) -> DataFrame:
        counts = multi_week_report(t, mondays).groupBy(F.col("Product").alias("product")).count()
        return counts.select("product", F.lit(False).alias("added"), (F.col("count") * old).alias("old_rows"), (F.col("count") * (1 - old)).alias("new_rows"))

    none = F.lit(0).cast("long")
    parts = rows(tables, 1).unionByName(rows(tables.replaced(products=spark.read.parquet(f"{folder}/products")), 0)).unionByName(
        new.select(F.col("code").alias("product"), F.lit(True).alias("added"), none.alias("old_rows"), none.alias("new_rows")))
    parts.groupBy("product").agg(F.max("added").alias("added"), F.sum("old_rows").alias("old_rows"), F.sum("new_rows").alias("new_rows")).write.parquet(f"{folder}/product_rows")
    result = spark.read.parquet(f"{folder}/product_rows")
    result.where("NOT added AND old_rows != new_rows").write.parquet(f"{folder}/changed_products")
    return result


def onboard_stations(tables: AiringTables, requests: DataFrame, week: ReportWeek, folder: str) -> DataFrame:
    """Extend the station, market and owner lists by ``requests``, and show what each adds to the week's report.

    The extended lists are written below ``folder`` under the lists' names, and the
    products' report rows before and after as ``report_changes``.  Lines that the lists
    had stay as they are and win over new ones.  Returns one row per request: whether it
    was ``added``, the ``time_zone`` and ``group_owner`` that the extended lists give,
    and the new report's rows of the station.
    """
    spark = tables.spark
    decided = accepted_requests(requests, tables.station_master)
    accepted = decided.where("added")
    lists = {}
    for name, columns in LISTS.items():
        extended_list(getattr(tables, name), accepted, columns).write.parquet(f"{folder}/{name}")
        lists[name] = spark.read.parquet(f"{folder}/{name}")
    report = WeeklyJob(tables.replaced(**lists), week).report()
    run_reconciliation(WeeklyJob(tables, week).report(), report).write.parquet(f"{folder}/report_changes")

    rows = report.groupBy(F.col("Station").alias("station")).agg(F.count("*").alias("report_rows"))
    known = left_lookup(decided.drop("time_zone", "group_owner"), zone_lookup(lists["markets"], trimmed=True), "market_code", key_name="_tz_key")
    known = left_lookup(known, owner_lookup(lists["group_owners"]), "call_sign", key_name="_go_key")
    return known.join(rows, F.col("call_sign") == F.col("station"), "left").select(
        "request_no", "call_sign", "added", F.col("TimeZone").alias("time_zone"), F.col("Group_Owners").alias("group_owner"),
        F.coalesce("report_rows", F.lit(0)).alias("report_rows"))
