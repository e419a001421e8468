"""The weekly job's stages, each a lazy DataFrame built on the previous one.

    feed lines -> conform by header -> tracked products             = unified feed
      |-> air-date window -> owner, raw zone, daypart, rank labels  = all airings
      '-> air-date window -> drop 02:00-05:59                       = weekly airings
            -> zone, owner, week part, daypart, labels              = enriched airings
            -> station master coverage, show name, measures         = station report

Lookups are broadcast after a size check and the daypart range lookup is one join on
equality keys, so the feed is never shuffled until the station coverage step, and
that step too is a broadcast join whenever the station master is of bounded size.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlog.config import (
    BLACKOUT_SECONDS,
    BROADCAST_MAX_ROWS,
    FEED_COLUMNS,
    MIN_READ_BYTES,
    NUMERIC_FEED_COLUMNS,
    PLACEHOLDER_MEASURES,
    REPORT_SCHEMA,
    ReportWeek,
)
from airlog.functions.labels import designation, monday_of, owner_flag, padded_rank, rank_integer
from airlog.functions.text import air_seconds, parse_air_date, parse_number, parse_whole_number, strip
from airlog.operators.conform import conform_lines, usable_files
from airlog.operators.daypart import apply_daypart, load_rules, rules_by_key
from airlog.operators.joins import (
    first_per_key,
    is_in_small_set,
    left_lookup,
    salted_inner_join,
)


_MAX_WINDOW_DAYS = 3_660


class NoUsableFeedError(RuntimeError):
    """Raised when no feed file is large enough and free of colliding header names."""


def tracked_codes(products: DataFrame) -> list[str] | None:
    """Product codes of the promo report, or None when the list is too long to inline."""
    return is_in_small_set(products.where(F.col("tracked")), "product")


def only_tracked(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Conformed lines whose product is tracked, however many products there are."""
    tracked = products.where("tracked").select(F.col("product").alias("_tracked")).distinct()
    return lines.join(tracked, lines["Product"] == tracked["_tracked"], "left_semi")


def unified_feed(
    lines: DataFrame,
    files: DataFrame,
    products: DataFrame,
    *,
    keep: Sequence[str] = (),
    min_bytes: int = MIN_READ_BYTES,
    allowlist: bool = True,
    window: ReportWeek | None = None,
) -> DataFrame:
    """Feed lines of usable files, conformed to the 38-column layout, tracked products only.

    ``keep`` names file columns to carry along (``file_id``, ``file_name``,
    ``modified_at``).  With ``window``, lines whose raw air date cannot fall in it
    are dropped before the header join, so conforming and parsing touch only the
    window's lines; callers still apply :func:`in_window`, which also drops lines
    whose file has no air-date column.  Raises :class:`NoUsableFeedError` when no
    file is usable.
    """
    flags = usable_files(files, min_bytes)
    n = flags.count()
    if n == 0:
        raise NoUsableFeedError("no feed file is larger than %d bytes with a readable header" % min_bytes)
    flags = F.broadcast(flags) if n <= BROADCAST_MAX_ROWS else flags
    if window is not None and (window.end - window.start).days <= _MAX_WINDOW_DAYS:
        lines = lines.where(strip("air_date").isin(window_date_texts(window.start, window.end)))
    if not allowlist:
        return conform_lines(lines, flags, keep=list(keep))
    codes = tracked_codes(products)
    if codes is not None:
        # The raw-field filter reaches the Parquet scan; the conformed one then drops
        # lines whose file has no Product column (their Product is '').
        pre = lines if "" in codes else lines.where(F.col("product").isin(codes))
        return conform_lines(pre, flags, keep=list(keep)).where(F.col("Product").isin(codes))
    return only_tracked(conform_lines(lines, flags, keep=list(keep)), products)


def within_days(d: Column, start, end) -> Column:
    """``start <= d <= end`` written with a single use of ``d``.

    The optimizer inlines a parsed column into every place a filter uses it; one
    use keeps the date parsed once per row.
    """
    span = (end - start).days
    return F.abs(F.datediff(d, F.lit(start)) * 2 - F.lit(span)) <= F.lit(span)


def window_date_texts(start: dt.date, end: dt.date) -> list[str]:
    """Every text that parses as an air date inside the inclusive window.

    Air dates are ``M/D/YYYY`` with one- or two-digit month and day, so each day has
    at most four spellings (``2/3/2026``, ``02/3/2026``, ``2/03/2026``, ``02/03/2026``).
    """
    out: list[str] = []
    d = start
    while d <= end:
        for m in dict.fromkeys([str(d.month), f"{d.month:02d}"]):
            for day in dict.fromkeys([str(d.day), f"{d.day:02d}"]):
                out.append(f"{m}/{day}/{d.year:04d}")
        d += dt.timedelta(days=1)
    return out


def in_window(df: DataFrame, week: ReportWeek, date_col: str = "AirDate") -> DataFrame:
    """Keep rows whose air date parses into the inclusive window; the date is parsed in place.

    Membership of the trimmed text in the window's spellings is the same test as
    parsing and comparing, at the cost of one hash lookup, so the date parser only
    runs on rows that are kept.
    """
    if (week.end - week.start).days <= _MAX_WINDOW_DAYS:
        kept = df.where(strip(date_col).isin(window_date_texts(week.start, week.end)))
        return kept.withColumn(date_col, parse_air_date(date_col))
    return df.withColumn(date_col, parse_air_date(date_col)).where(
        within_days(F.col(date_col), week.start, week.end)
    )


def outside_blackout(seconds: Column) -> Column:
    """True unless the seconds lie in the overnight blackout; NULL seconds pass.

    Written with one use of ``seconds`` (see :func:`within_days`).
    """
    lo, hi = BLACKOUT_SECONDS
    return F.coalesce(F.abs(seconds * 2 - F.lit(lo + hi)) > F.lit(hi - lo), F.lit(True))


def weekly_airings(unified: DataFrame, week: ReportWeek) -> DataFrame:
    """Unified lines aired in the window, minus 02:00:00-05:59:59; unparseable times stay."""
    return in_window(unified, week).where(outside_blackout(air_seconds("AirTime")))


def active_stations(unified: DataFrame, week: ReportWeek, *, by_week: bool = False) -> DataFrame:
    """Distinct stations (and weeks) with at least one weekly airing.

    Whether a line is weekly depends only on its station, air-date text and air-time
    text, so those triples are de-duplicated first (map-side combined; the feed
    repeats each spot per demo) and only the distinct triples are parsed.
    """
    triples = unified.select("Station", "AirDate", "AirTime").distinct()
    kept = weekly_airings(triples, week)
    if by_week:
        return kept.select("Station", monday_of("AirDate").alias("report_week")).distinct()
    return kept.select("Station").distinct()


def _numbers(df: DataFrame) -> DataFrame:
    return df.withColumns({c: parse_number(c) for c in NUMERIC_FEED_COLUMNS})


def owner_lookup(group_owners: DataFrame) -> DataFrame:
    """Station -> trimmed owner group, first line wins."""
    return first_per_key(group_owners, "ono_station", ["group_owner"],
                         value_names=["Group_Owners"], key_name="_go_key")


def zone_lookup(markets: DataFrame, *, trimmed: bool) -> DataFrame:
    """Market code -> time zone, first line wins; trimmed or exactly as given."""
    return first_per_key(markets, "market_code", ["time_zone"], trim_key=trimmed,
                         trim_values=trimmed, value_names=["TimeZone"], key_name="_tz_key")


def with_time_zone(airings: DataFrame, markets: DataFrame, *, trimmed: bool) -> DataFrame:
    """Add ``TimeZone`` by market code; it is ``''`` everywhere if the markets have no time zones."""
    if "time_zone" not in markets.columns:
        return airings.withColumn("TimeZone", F.lit(""))
    return left_lookup(airings, zone_lookup(markets, trimmed=trimmed), "MarketCode", key_name="_tz_key")


def week_part_lookup(week_parts: DataFrame) -> DataFrame:
    """Weekday -> week part and weekday flag (as text), first line wins; a column that the table lacks is NULL."""
    for column in {"weekbreak", "day_num"} - set(week_parts.columns):
        week_parts = week_parts.withColumn(column, F.lit(None).cast("string"))
    return first_per_key(week_parts, "day", ["weekbreak", "day_num"],
                         value_names=["Weekbreak", "DayNum"], key_name="_wp_key")


def product_name_lookup(products: DataFrame) -> DataFrame:
    """Product code -> trimmed show name, first line wins."""
    return first_per_key(products, "product", ["translation"],
                         value_names=["Translation"], key_name="_pn_key")


def all_airings(
    unified: DataFrame,
    week: ReportWeek,
    group_owners: DataFrame,
    markets: DataFrame,
    daypart_rules: DataFrame,
) -> DataFrame:
    """Every airing of the window, overnight included, with owner, raw zone, daypart and labels."""
    df = _numbers(in_window(unified, week))
    df = left_lookup(df, owner_lookup(group_owners), "Station", key_name="_go_key")
    df = with_time_zone(df, markets, trimmed=False)
    df = apply_daypart(df, rules_by_key(load_rules(daypart_rules), daypart_rules))
    r = rank_integer("MktRank").cast("string")
    market = F.coalesce(F.col("Market"), F.lit(""))
    return df.select(
        *FEED_COLUMNS, "Group_Owners", "TimeZone", "Daypart",
        owner_flag("Group_Owners").alias("TEST"),
    ).select(
        "*",
        F.concat(F.col("TEST"), F.coalesce(F.col("Group_Owners"), F.lit(""))).alias("GroupOwners"),
        (F.coalesce(F.col("AirCount"), F.lit(0.0)) / 7).alias("Avg_Day"),
        F.concat(market, F.lit(" "), r).alias("Mkt_Rk"),
        F.concat(F.lit("00"), r).alias("MktRank00"),
        padded_rank("MktRank").alias("MktRankRight"),
        F.concat(padded_rank("MktRank"), F.lit(" -"), market).alias("Rk_Mkt"),
    )


def enriched_airings(
    weekly: DataFrame,
    group_owners: DataFrame,
    markets: DataFrame,
    week_parts: DataFrame,
    daypart_rules: DataFrame,
    *,
    keep_rule: bool = False,
) -> DataFrame:
    """Weekly airings with trimmed zone, owner group, week part, daypart and labels."""
    df = _numbers(weekly)
    df = with_time_zone(df, markets, trimmed=True)
    df = left_lookup(df, owner_lookup(group_owners), "Station", key_name="_go_key")
    df = left_lookup(df, week_part_lookup(week_parts), "AirDay", key_name="_wp_key")
    df = apply_daypart(df, rules_by_key(load_rules(daypart_rules), daypart_rules), keep_rule=keep_rule)
    extra = ["_dp_rule_no"] if keep_rule else []
    return df.select(
        *FEED_COLUMNS, "TimeZone", "Group_Owners", "Weekbreak", "DayNum", "Daypart",
        owner_flag("Group_Owners").alias("TEST"),
        F.concat(owner_flag("Group_Owners"), F.coalesce(F.col("Group_Owners"), F.lit(""))).alias("GroupOwners"),
        F.concat(rank_integer("MktRank").cast("string"), F.lit("-"),
                 F.coalesce(F.col("Market"), F.lit(""))).alias("Rk_Mkt"),
        designation("AirISCI").alias("Designation"),
        (F.coalesce(F.col("AirCount"), F.lit(0.0)) / 7).alias("Avg_Day"),
        *extra,
    )


_MASTER_COLUMNS = {
    "market_rank": "Rank", "market_name": "Market", "call_sign": "Station",
    "affiliation": "Affiliation", "owner": "Owner", "mkt_type": "MKT_Type", "sta_type": "STA_Type",
}


def _master(station_master: DataFrame) -> DataFrame:
    return station_master.select("line_no", *[F.col(a).alias(b) for a, b in _MASTER_COLUMNS.items()])


def _report_line_columns(df: DataFrame) -> list[Column]:
    zero = F.lit(0.0)
    dur = F.coalesce(F.col("DurationCml"), zero)
    day_num = F.coalesce(parse_whole_number("DayNum"), F.lit(0))
    exprs = {
        "DEMO": F.col("demo"),
        "ActRatings": F.coalesce(F.col("ActRatings"), zero),
        "ActImpression": F.coalesce(F.col("ActImpression"), zero),
        "DurationCml": dur,
        "AirCount": F.coalesce(F.col("AirCount"), zero),
        "DayNum": day_num,
        "M_F_length": F.when(day_num == 1, dur).otherwise(zero),
        "TIMP": F.coalesce(F.col("ActImpression"), zero),
        "Length_in_Min": dur / 60.0,
        "TRP": F.coalesce(F.col("ActRatings"), zero),
    }
    out = []
    for n, t in REPORT_SCHEMA:
        if n in PLACEHOLDER_MEASURES:
            out.append(F.expr(f"CAST(0 AS {t}) AS `{n}`"))
        elif n in exprs:
            out.append(exprs[n].cast(t).alias(n))
        else:
            out.append(F.col(n))
    return out


def _placeholder_columns() -> list[Column]:
    master = set(_MASTER_COLUMNS.values())
    cols = []
    for n, t in REPORT_SCHEMA:
        if n in master:
            cols.append(F.col(n))
        elif t in ("double", "bigint"):
            cols.append(F.expr(f"CAST(0 AS {t}) AS `{n}`"))
        else:
            cols.append(F.expr(f"CAST(NULL AS {t}) AS `{n}`"))
    return cols


def station_report(
    enriched: DataFrame,
    station_master: DataFrame,
    products: DataFrame | None,
    active_stations: DataFrame,
    *,
    extra_keys: Sequence[str] = (),
    master_rows: DataFrame | None = None,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """The 43-column station report: every master row with its airings, or one placeholder.

    ``active_stations`` holds the distinct ``Station`` values (plus ``extra_keys``)
    that have airings; master rows without any become placeholder rows.  A repeated
    master station repeats its airings.  ``extra_keys`` (such as a report week) are
    carried through and must be columns of ``enriched``, ``active_stations`` and
    ``master_rows`` (the master expanded over those keys).
    """
    if products is not None and "translation" not in products.columns:
        products = None
    master = _master(station_master) if master_rows is None else master_rows
    if products is not None:
        lines = left_lookup(enriched, product_name_lookup(products), "Product", key_name="_pn_key")
    else:
        lines = enriched.withColumn("Translation", F.lit(""))
    lines = lines.drop("Market")
    # The plain master is bounded by its table; an expanded one is counted.
    rows = (station_master if master_rows is None else master).count()
    fits = rows <= max_broadcast_rows
    small = F.broadcast(master) if fits else master
    # Join on the station (and extra keys); the master side's Station is kept.
    renamed = lines.withColumnRenamed("Station", "_line_station")
    for k in extra_keys:
        renamed = renamed.withColumnRenamed(k, f"_line_{k}")
    if fits:
        cond = small["Station"] == renamed["_line_station"]
        for k in extra_keys:
            cond = cond & (small[k] == renamed[f"_line_{k}"])
        matched = renamed.join(small, cond, "inner")
    else:
        # A master too big to broadcast: shuffle join with busy stations split.
        matched = salted_inner_join(renamed, master, "_line_station", "Station", also=[(f"_line_{k}", k) for k in extra_keys])
    report = matched.select(*[F.col(k) for k in extra_keys], *_report_line_columns(matched))
    silent = master.join(active_stations, ["Station", *extra_keys], "left_anti")
    placeholders = silent.select(*[F.col(k) for k in extra_keys], *_placeholder_columns())
    if products is None:
        placeholders = placeholders.withColumn("Translation", F.lit(""))
    return report.unionByName(placeholders)


class WeeklyJob:
    """The weekly report's stages over one set of tables, built lazily and shared."""

    def __init__(self, tables, week: ReportWeek, *, with_product_names: bool = True,
                 files: DataFrame | None = None):
        self.t = tables
        self.week = week
        self.with_product_names = with_product_names
        self.files = files if files is not None else tables.feed_files

    def unified(self, keep: Sequence[str] = ()) -> DataFrame:
        if not keep:
            return self._unified
        return unified_feed(self.t.airing_feed, self.files, self.t.products, keep=keep)

    @cached_property
    def _unified(self) -> DataFrame:
        return unified_feed(self.t.airing_feed, self.files, self.t.products)

    @cached_property
    def _unified_in_week(self) -> DataFrame:
        return unified_feed(self.t.airing_feed, self.files, self.t.products, window=self.week)

    def weekly(self) -> DataFrame:
        return self._weekly

    @cached_property
    def _weekly(self) -> DataFrame:
        return weekly_airings(self._unified_in_week, self.week)

    def in_window(self) -> DataFrame:
        """Unified lines of the window with the air date parsed (no blackout)."""
        return in_window(self._unified_in_week, self.week)

    def all_airings(self) -> DataFrame:
        t = self.t
        return all_airings(self._unified_in_week, self.week, t.group_owners, t.markets, t.daypart_rules)

    def enriched(self, keep_rule: bool = False) -> DataFrame:
        if not keep_rule:
            return self._enriched
        t = self.t
        return enriched_airings(self.weekly(), t.group_owners, t.markets, t.week_parts,
                                t.daypart_rules, keep_rule=True)

    @cached_property
    def _enriched(self) -> DataFrame:
        t = self.t
        return enriched_airings(self.weekly(), t.group_owners, t.markets, t.week_parts, t.daypart_rules)

    def active_stations(self) -> DataFrame:
        return active_stations(self._unified_in_week, self.week)

    def report(self) -> DataFrame:
        return self._report

    @cached_property
    def _report(self) -> DataFrame:
        products = self.t.products if self.with_product_names else None
        return station_report(self.enriched(), self.t.station_master, products, self.active_stations())
