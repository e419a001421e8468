"""Dashboard queries over the station report: slicers, spot de-duplication and pivots.

The feed repeats each aired spot once per audience demo.  Counting aired spots and
minutes must therefore count each spot once; rating points are summed over every
row (filter to one demo for a meaningful total).  Every summary is two partial
aggregations: report rows -> spots within a cell -> cells, so even a station holding
a large share of the rows is combined on the map side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlog.config import DASHBOARD_FILTERS, NO_VALUE, SPOT_KEY

STATION_GROUP = ["Rank", "Market", "Station", "Affiliation"]


def slice_report(
    report: DataFrame,
    filters: Mapping[str, Sequence[str]] | None = None,
    dates: tuple | None = None,
) -> DataFrame:
    """Rows passing every set slicer (AND); unset slicers pass all rows.

    ``filters`` maps slicer names (see ``DASHBOARD_FILTERS``) to allowed values;
    ``dates`` is an inclusive (start, end) on ``AirDate``.  NULL passes no set filter.
    """
    cond: Column = F.lit(True)
    for name, values in (filters or {}).items():
        if values is None:
            continue
        cond = cond & F.coalesce(F.col(DASHBOARD_FILTERS[name]).isin(list(values)), F.lit(False))
    if dates is not None:
        lo, hi = dates
        cond = cond & F.coalesce(F.col("AirDate").between(F.lit(lo), F.lit(hi)), F.lit(False))
    return report.where(cond)


def filter_options(report: DataFrame) -> DataFrame:
    """The values that each slicer offers, with the report rows behind each: ``filter`` (a column), ``value`` and ``rows``.

    All slicers are counted in one pass over the report; NULL is no option.
    """
    columns = list(DASHBOARD_FILTERS.values())
    values = report.select(*columns).unpivot([], columns, "filter", "value").where("value IS NOT NULL")
    return values.groupBy("filter", "value").agg(F.count("*").alias("rows"))


def spots(report: DataFrame) -> DataFrame:
    """One row per aired spot (station, date, raw time text, product) across its demos."""
    return (
        report.where(F.col("Product").isNotNull())
        .groupBy(*SPOT_KEY)
        .agg(
            F.count("*").alias("demos"),
            F.max("Length_in_Min").alias("minutes"),
            F.sum("TRP").alias("trp"),
            F.when(F.min("Daypart") == F.max("Daypart"), F.min("Daypart")).alias("daypart"),
        )
    )


def _label(c: str) -> Column:
    return F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(NO_VALUE)).otherwise(F.col(c))


def cell_measures(report: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Aired spots, minutes (largest per spot) and rating points per cell of ``keys``.

    Rows without a product (placeholder rows of silent stations) add zeros.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    named = report.select(*key_cols, *[F.col(c).alias(f"_s_{c}") for c in SPOT_KEY], "Length_in_Min", "TRP")
    names = [c for c in named.columns[: len(key_cols)]]
    spot_cols = [f"_s_{c}" for c in SPOT_KEY]
    per_spot = named.groupBy(*names, *spot_cols).agg(
        F.max(F.when(F.col("_s_Product").isNotNull(), F.col("Length_in_Min"))).alias("_m"),
        F.sum("TRP").alias("_t"),
        F.max(F.col("_s_Product").isNotNull().cast("int")).alias("_is_spot"),
    )
    return per_spot.groupBy(*names).agg(
        F.sum("_is_spot").cast("bigint").alias("aired"),
        F.coalesce(F.sum("_m"), F.lit(0.0)).alias("minutes"),
        F.coalesce(F.sum("_t"), F.lit(0.0)).alias("trp"),
    )


def station_measures(report: DataFrame) -> DataFrame:
    """Aired spots, minutes and rating points per station group."""
    return cell_measures(report, STATION_GROUP)


def show_summary(report: DataFrame) -> DataFrame:
    """Measures per station group and show name, ``(none)`` for a missing name."""
    return cell_measures(report, [*STATION_GROUP, _label("Translation").alias("show")])


def designation_summary(report: DataFrame) -> DataFrame:
    """Measures per station group and creative designation, ``(none)`` when missing."""
    return cell_measures(report, [*STATION_GROUP, _label("Designation").alias("designation")])


def owner_rollup(report: DataFrame) -> DataFrame:
    """Per owner: listed stations, aired spots, minutes and rating points."""
    measures = cell_measures(report, ["Owner"])
    stations = report.groupBy("Owner").agg(F.countDistinct("Station").alias("stations"))
    return stations.join(measures, stations["Owner"].eqNullSafe(measures["Owner"]), "inner").select(
        stations["Owner"], F.col("stations").cast("bigint"), "aired", "minutes", "trp")


def pivot_values(summary: DataFrame, column: str) -> list[str]:
    """The distinct values of a pivot column, sorted; each becomes a block of columns."""
    return sorted(r[0] for r in summary.select(column).distinct().collect())


def wide_pivot(summary: DataFrame, column: str, values: Sequence[str] | None = None) -> DataFrame:
    """One row per station group, one block of aired/minutes/trp columns per value.

    Passing ``values`` fixes the columns and skips the job that finds them.  Empty
    cells are 0.
    """
    vals = list(values) if values is not None else pivot_values(summary, column)
    wide = summary.groupBy(*STATION_GROUP).pivot(column, vals).agg(
        F.first("aired").alias("aired"), F.first("minutes").alias("minutes"), F.first("trp").alias("trp"))
    fills = {c: 0 for c in wide.columns if c not in STATION_GROUP}
    return wide.fillna(fills)
