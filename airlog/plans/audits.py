"""Data-quality audits and profiles around the weekly job.

Each audit is a small aggregate over one stage of the job: it reports, it never
stops the run and never changes the report.  Aggregations are partial (map-side
combined) and lookups join by size-checked broadcast; the few joins between two
aggregates join results that are already small.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlog.config import BLACKOUT_SECONDS, LINE_FIELDS, SPOT_KEY
from airlog.functions.labels import monday_of, padded_rank, rank_integer, weekday_name
from airlog.functions.text import air_seconds, is_blank, parse_air_date, parse_number, parse_whole_number, strip
from airlog.operators.joins import bounded_broadcast, first_per_key, left_lookup
from airlog.plans.weekly import owner_lookup, product_name_lookup, week_part_lookup, zone_lookup


def distinct_of(*cols: str | Column) -> Column:
    """Distinct count of a combination of columns with NULL equal to NULL.

    Wrapping the columns in a struct keeps rows that hold a NULL, which a
    multi-argument ``count(DISTINCT ...)`` would skip.
    """
    return F.countDistinct(F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols]))


# ---------------------------------------------------------------- lookups

def missing_lookup_audit(weekly: DataFrame, markets: DataFrame, group_owners: DataFrame,
                         week_parts: DataFrame, products: DataFrame, station_master: DataFrame) -> DataFrame:
    """Per lookup, the week's keys that find no row, with how many lines each affects.

    The lines are read once: each line yields its five (lookup, key) pairs, which are
    counted with map-side combining and then anti-joined against all lookup keys.
    """
    pairs = weekly.select(F.explode(F.array(
        F.struct(F.lit("markets").alias("lookup"), F.col("MarketCode").alias("key")),
        F.struct(F.lit("group_owners").alias("lookup"), F.col("Station").alias("key")),
        F.struct(F.lit("week_parts").alias("lookup"), F.col("AirDay").alias("key")),
        F.struct(F.lit("products").alias("lookup"), F.col("Product").alias("key")),
        F.struct(F.lit("station_master").alias("lookup"), F.col("Station").alias("key")),
    )).alias("p")).select("p.*")
    counted = pairs.groupBy("lookup", "key").agg(F.count("*").alias("lines"))

    def keys(df: DataFrame, name: str, col: str, trim: bool) -> DataFrame:
        k = strip(col) if trim else F.col(col)
        return df.select(F.lit(name).alias("_lk"), k.alias("_lk_key")).where(F.col("_lk_key").isNotNull())

    known = (keys(markets, "markets", "market_code", True)
             .unionByName(keys(group_owners, "group_owners", "ono_station", True))
             .unionByName(keys(week_parts, "week_parts", "day", True))
             .unionByName(keys(products, "products", "product", True))
             .unionByName(keys(station_master, "station_master", "call_sign", False))
             .distinct())
    small = bounded_broadcast(known)
    cond = (counted["lookup"] == small["_lk"]) & (counted["key"] == small["_lk_key"])
    return counted.join(small, cond, "left_anti").select("lookup", "key", F.col("lines").cast("bigint"))


def lookup_key_conflicts(markets: DataFrame, group_owners: DataFrame, week_parts: DataFrame,
                         products: DataFrame) -> DataFrame:
    """Lookup keys held by two or more lines after trimming, with the winning line."""

    def one(df: DataFrame, name: str, key: str, values: Sequence[str]) -> DataFrame:
        return (
            df.select(strip(key).alias("key"), "line_no", F.struct(*[strip(v) for v in values]).alias("_v"))
            .where(F.col("key").isNotNull())
            .groupBy("key")
            .agg(F.count("*").alias("lines"), F.min("line_no").alias("winner"),
                 (F.countDistinct("_v") > 1).alias("differ"))
            .where(F.col("lines") >= 2)
            .select(F.lit(name).alias("lookup"), "key", F.col("lines").cast("bigint"), "winner", "differ")
        )

    return (one(markets, "markets", "market_code", ["time_zone"])
            .unionByName(one(group_owners, "group_owners", "ono_station", ["group_owner"]))
            .unionByName(one(week_parts, "week_parts", "day", ["weekbreak", "day_num"]))
            .unionByName(one(products, "products", "product", ["translation"])))


def owner_group_resolution(weekly: DataFrame, group_owners: DataFrame) -> DataFrame:
    """Each aired station of the week with its owner group and the report's owner label."""
    per = weekly.groupBy("Station").agg(F.count("*").alias("lines"))
    out = left_lookup(per, owner_lookup(group_owners), "Station", key_name="_go_key")
    return out.select("Station", F.col("Group_Owners").alias("group_owner"),
                      F.coalesce(F.col("Group_Owners"), F.lit("Unassigned")).alias("GroupOwners"),
                      F.col("lines").cast("bigint"))


def time_zone_resolution(window_lines: DataFrame, markets: DataFrame) -> DataFrame:
    """Each market code of the week with its zone as given and as trimmed."""
    per = window_lines.groupBy("MarketCode").agg(F.count("*").alias("lines"))
    raw = zone_lookup(markets, trimmed=False).withColumnRenamed("TimeZone", "raw_zone")
    trimmed = zone_lookup(markets, trimmed=True).withColumnRenamed("TimeZone", "trimmed_zone")
    out = left_lookup(per, raw, "MarketCode", key_name="_tz_key")
    out = left_lookup(out, trimmed, "MarketCode", key_name="_tz_key")
    return out.select("MarketCode", "raw_zone", "trimmed_zone", F.col("lines").cast("bigint"))


def week_part_resolution(weekly: DataFrame, week_parts: DataFrame) -> DataFrame:
    """Each vendor weekday of the week with its week part and weekday flag."""
    per = weekly.groupBy("AirDay").agg(F.count("*").alias("lines"))
    out = left_lookup(per, week_part_lookup(week_parts), "AirDay", key_name="_wp_key")
    return out.select("AirDay", "Weekbreak", F.col("DayNum").alias("day_text"),
                      F.coalesce(parse_whole_number("DayNum"), F.lit(0)).alias("DayNum"),
                      F.col("lines").cast("bigint"))


def product_name_resolution(report: DataFrame, products: DataFrame | None) -> DataFrame:
    """Each product code of the report with its show name (``''`` with no name table)."""
    per = report.groupBy("Product").agg(F.count("*").alias("rows"))
    if products is None:
        return per.select("Product", F.lit("").alias("Translation"), F.col("rows").cast("bigint"))
    out = left_lookup(per, product_name_lookup(products), "Product", key_name="_pn_key")
    return out.select("Product", "Translation", F.col("rows").cast("bigint"))


def owner_mismatch_audit(station_master: DataFrame, group_owners: DataFrame) -> DataFrame:
    """Master stations whose owner differs from their group owner (trimmed, case-sensitive)."""
    owners = owner_lookup(group_owners)
    matched = station_master.join(owners, station_master["call_sign"] == owners["_go_key"], "inner")
    owner = strip("owner")
    return matched.where(~owner.eqNullSafe(F.col("Group_Owners"))).select(
        "line_no", "call_sign", owner.alias("owner"), F.col("Group_Owners").alias("group_owner"))


def station_market_mismatch(weekly: DataFrame, station_master: DataFrame) -> DataFrame:
    """Feed lines whose market name differs from the master's market for their station."""
    first = first_per_key(station_master, "call_sign", ["market_name"], trim_key=False, trim_values=False,
                          key_name="_sm_key")
    small = bounded_broadcast(first)
    per = weekly.groupBy("Station", "Market").agg(F.count("*").alias("lines"))
    j = per.join(small, per["Station"] == small["_sm_key"], "inner")
    return j.where(~F.col("Market").eqNullSafe(F.col("market_name"))).select(
        "Station", "Market", "market_name", F.col("lines").cast("bigint"))


# ---------------------------------------------------------------- values

def _value_checks() -> list[tuple[str, Column, Column]]:
    def num(c):
        return c, F.col(c), parse_number(c)
    return [
        ("AirDate", F.col("AirDate"), parse_air_date("AirDate")),
        ("AirTime", F.col("AirTime"), air_seconds("AirTime")),
        num("ActRatings"), num("ActImpression"), num("DurationCml"), num("AirCount"), num("MktRank"),
    ]


def feed_value_audit(unified: DataFrame) -> DataFrame:
    """Per checked field: lines, empty values, and non-empty values that fail to parse."""
    aggs = [F.count("*").alias("_lines")]
    for name, raw, parsed in _value_checks():
        aggs.append(F.count_if(is_blank(raw)).alias(f"{name}__empty"))
        aggs.append(F.count_if(~is_blank(raw) & parsed.isNull()).alias(f"{name}__bad"))
    row = unified.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(n).alias("field"), F.col("_lines").alias("lines"),
                 F.col(f"{n}__empty").alias("empty"), F.col(f"{n}__bad").alias("bad"))
        for n, _, _ in _value_checks()
    ])
    return row.select(F.explode(rows).alias("r")).select(
        "r.field", F.col("r.lines").cast("bigint"), F.col("r.empty").cast("bigint"), F.col("r.bad").cast("bigint"))


def quarantine_reason() -> Column:
    """The first failed check of a raw feed line: date, time, rating or impression."""
    return (
        F.when(parse_air_date("air_date").isNull(), F.lit("date"))
        .when(~is_blank("air_time") & air_seconds("air_time").isNull(), F.lit("time"))
        .when(~is_blank("act_ratings") & parse_number("act_ratings").isNull(), F.lit("rating"))
        .when(~is_blank("act_impression") & parse_number("act_impression").isNull(), F.lit("impression"))
    )


def split_quarantine(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw lines split into (valid, quarantined with ``reason``); valid lines are unchanged."""
    tagged = lines.withColumn("reason", quarantine_reason())
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull()).select("file_id", *LINE_FIELDS, "reason")
    return valid, bad


def weekday_mismatch_audit(unified: DataFrame) -> DataFrame:
    """Lines whose vendor weekday differs from their air date's weekday, with early ones."""
    d = parse_air_date("AirDate")
    df = unified.select(strip("AirDay").alias("air_day"), weekday_name(d).alias("weekday"),
                        air_seconds("AirTime").alias("_sec"), d.alias("_d"), "AirDay")
    df = df.where(F.col("_d").isNotNull() & F.col("AirDay").isNotNull() & (F.col("air_day") != F.col("weekday")))
    return df.groupBy("air_day", "weekday").agg(
        F.count("*").cast("bigint").alias("lines"),
        F.count_if(F.col("_sec") < 21600).cast("bigint").alias("early"),
    )


def unmatched_daypart_audit(enriched_with_rule: DataFrame) -> DataFrame:
    """Why lines got an empty daypart: time, zone, label (winning rule unlabelled) or rule."""
    reason = (
        F.when(air_seconds("AirTime").isNull(), F.lit("time"))
        .when(F.col("TimeZone").isNull(), F.lit("zone"))
        .when(F.col("_dp_rule_no").isNotNull(), F.lit("label"))
        .otherwise(F.lit("rule"))
    )
    return (enriched_with_rule.where(F.col("Daypart") == "")
            .groupBy(reason.alias("reason")).agg(F.count("*").cast("bigint").alias("lines")))


def daypart_rule_audit(loaded_rules: DataFrame) -> DataFrame:
    """Rules that can never match, and rules whose seconds earlier rules already cover.

    Overlapping earlier rules are found with a range join inside each (network, zone,
    weekday) key; their clipped intervals are merged per rule with a running maximum,
    so each covered second is counted once.
    """
    r = loaded_rules
    usable = r.where("usable").select(
        F.col("rule_no").alias("_e_no"), F.col("ntwrk").alias("_e_n"), F.col("time_zone").alias("_e_z"),
        F.col("dow").alias("_e_d"), F.col("start_sec").alias("_e_s"), F.col("end_sec").alias("_e_e"))
    me = r.where("usable")
    cond = ((me["ntwrk"] == usable["_e_n"]) & (me["time_zone"] == usable["_e_z"]) & (me["dow"] == usable["_e_d"])
            & (usable["_e_no"] < me["rule_no"]) & (usable["_e_s"] <= me["end_sec"]) & (usable["_e_e"] >= me["start_sec"]))
    ov = me.join(usable, cond, "inner").select(
        "rule_no", F.greatest("_e_s", "start_sec").alias("s"), F.least("_e_e", "end_sec").alias("e"))
    w = Window.partitionBy("rule_no").orderBy("s", "e").rowsBetween(Window.unboundedPreceding, -1)
    merged = ov.withColumn("_prev_end", F.max("e").over(w)).withColumn(
        "_from", F.greatest(F.col("s"), F.coalesce(F.col("_prev_end") + 1, F.col("s"))))
    covered = merged.groupBy("rule_no").agg(
        F.sum(F.greatest(F.col("e") - F.col("_from") + 1, F.lit(0))).cast("bigint").alias("shadowed_sec"))
    shadowed = covered.join(r.select("rule_no", "usable"), "rule_no").select("rule_no", "usable", "shadowed_sec")
    unusable = r.where(~F.col("usable")).select("rule_no", "usable", F.lit(0).cast("bigint").alias("shadowed_sec"))
    return shadowed.unionByName(unusable)


def extend_rules(rules: DataFrame, *, daypart: str, start_time: str, end_time: str,
                 networks: Sequence[str], zones: Sequence[str], days: Sequence[str]) -> DataFrame:
    """Append one band for every network, zone and weekday after the existing rules.

    New rule numbers continue from the largest one, in network, zone, weekday order.
    """
    base = rules.agg(F.max("rule_no").alias("_max"))
    combos = base.select(
        "_max",
        F.posexplode(F.array(*[
            F.struct(F.lit(n).alias("ntwrk"), F.lit(z).alias("time_zone"), F.lit(d).alias("dow"))
            for n in networks for z in zones for d in days
        ])).alias("_i", "_c"),
    )
    added = combos.select(
        (F.coalesce(F.col("_max"), F.lit(0)) + F.col("_i") + 1).cast("bigint").alias("rule_no"),
        "_c.ntwrk", "_c.time_zone", "_c.dow",
        F.lit(start_time).alias("start_time"), F.lit(end_time).alias("end_time"), F.lit(daypart).alias("daypart"),
    )
    cols = ["rule_no", "ntwrk", "time_zone", "dow", "start_time", "end_time", "daypart"]
    return rules.select(*cols).unionByName(added)


# ---------------------------------------------------------------- timing and volume

def late_line_audit(unified_with_time: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per air week, lines that arrived on or after the Tuesday after the week (report day)."""
    d = parse_air_date("AirDate")
    df = unified_with_time.select(d.alias("_d"), "modified_at", "file_id").where(
        F.col("_d").between(F.lit(first), F.lit(last))).withColumn("week", monday_of("_d"))
    due = F.to_timestamp_ntz(F.date_add("week", 8).cast("string"))
    late = F.col("modified_at").cast("timestamp_ntz") >= due
    return df.groupBy("week").agg(
        F.count("*").cast("bigint").alias("lines"),
        F.count_if(late).cast("bigint").alias("late_lines"),
        F.countDistinct(F.when(late, F.col("file_id"))).cast("bigint").alias("late_files"),
    )


def station_week_trend(span_weekly: DataFrame) -> DataFrame:
    """Weekly distinct spots and rating points per station over a span of weeks."""
    df = span_weekly.withColumn("week", monday_of("AirDate"))
    return df.groupBy("Station", "week").agg(
        distinct_of(*SPOT_KEY).cast("bigint").alias("spots"),
        F.coalesce(F.sum(F.coalesce(parse_number("ActRatings"), F.lit(0.0))), F.lit(0.0)).alias("trp"),
    )


def report_week_summary(reports: DataFrame) -> DataFrame:
    """Per ``report_week``: listed and silent stations, aired spots and rating points.

    Rows are first combined to spots and then to stations, so a busy station is counted
    on the map side.  A station is silent in a week in which it has placeholder rows only.
    """
    spots = reports.groupBy("report_week", *SPOT_KEY).agg(F.sum("TRP").alias("trp"))
    stations = spots.groupBy("report_week", "Station").agg(F.count_if(F.col("Product").isNotNull()).alias("aired"), F.sum("trp").alias("trp"))
    return stations.groupBy("report_week").agg(
        F.count("*").alias("listed"), F.count_if(F.col("aired") == 0).alias("silent"), F.sum("aired").alias("aired"), F.sum("trp").alias("trp"))


def buy_delivery(unified: DataFrame) -> DataFrame:
    """Per buy and audience demo, estimated against actual rating points, and lines aired with another creative than bought.

    Only lines with both ratings count towards the points; ``delivery`` is NULL where
    nothing was estimated.
    """
    bought, aired = F.col("BuyCommercial"), F.col("AirISCI")
    lines = unified.select("Estimate", "demo", parse_number("EstRatings").alias("est"), parse_number("ActRatings").alias("act"),
                           ((bought != "") & (aired != "") & (bought != aired)).alias("other"))
    rated = F.col("est").isNotNull() & F.col("act").isNotNull()
    sums = lines.groupBy("Estimate", "demo").agg(
        F.count("*").alias("lines"), F.count_if(rated).alias("rated"),
        *[F.coalesce(F.sum(F.when(rated, F.col(c))), F.lit(0.0)).alias(f"{c}_trp") for c in ("est", "act")],
        F.count_if("other").alias("other_creative"))
    return sums.select("Estimate", "demo", "lines", "rated", "est_trp", "act_trp",
                       F.when(F.col("est_trp") != 0, F.col("act_trp") / F.col("est_trp")).alias("delivery"), "other_creative")


#: Weekdays (Monday is 0) that a buy's rotation names.
BUY_DAYS = {"M-F": range(5), "M-Su": range(7), "Sa-Su": range(5, 7), "ROS": range(7)}
_BUY_HOURS = r"^(0?[1-9]|1[0-2]):([0-5][0-9])([AP])-(0?[1-9]|1[0-2]):([0-5][0-9])([AP])$"


def off_schedule_airings(unified: DataFrame) -> DataFrame:
    """Per buy (estimate, rotation and hours), its aired spots and how many ran outside the hours and days that were bought.

    Hours such as ``8:00P-2:00A`` may pass midnight; their end is excluded, and equal
    times mean the whole day.  What airs after midnight within such hours belongs to the
    day before.  A count is NULL where the buy's hours or days cannot be read.
    """
    def clock(first: int) -> Column:
        hour, minute, half = (F.regexp_extract("BuyFm_To", _BUY_HOURS, first + i) for i in range(3))
        return hour.try_cast("int") % 12 * 3600 + minute.try_cast("int") * 60 + F.when(half == "P", 43_200).otherwise(0)

    buy = ["Estimate", "BuyRotation", "BuyFm_To"]
    spots = unified.select(*buy, "Station", parse_air_date("AirDate").alias("date"), "AirTime", "Product").where("date IS NOT NULL").distinct()
    timed = spots.select(*buy, "date", air_seconds("AirTime").alias("sec"), clock(1).alias("from"), clock(4).alias("to"))
    late, early = F.col("sec") >= F.col("from"), F.col("sec") < F.col("to")
    overnight = F.col("to") <= F.col("from")
    in_hours = F.when(overnight, late | early).otherwise(late & early)
    day_before = F.coalesce(overnight & early, F.lit(False)).cast("int")
    days = F.create_map(*[x for name, days in BUY_DAYS.items() for x in (F.lit(name), F.array(*map(F.lit, days)))])
    bought_days = F.try_element_at(days, F.substring_index("BuyRotation", " ", 1))
    flagged = timed.select(*buy, "from", bought_days.alias("days"), (~in_hours).alias("off_hours"),
                           (~F.array_contains(bought_days, F.weekday(F.date_sub("date", day_before)))).alias("off_days"))
    return flagged.groupBy(*buy).agg(
        F.count("*").alias("spots"), F.when(F.max("from").isNotNull(), F.count_if("off_hours")).alias("off_hours"),
        F.when(F.max("days").isNotNull(), F.count_if("off_days")).alias("off_days"))


def daypart_mix(spot_rows: DataFrame) -> DataFrame:
    """Share of each station's spots per daypart; shares of a station sum to 1."""
    per = spot_rows.groupBy("Station", "daypart").agg(F.count("*").alias("spots"))
    total = F.sum("spots").over(Window.partitionBy("Station"))
    return per.select("Station", "daypart", F.col("spots").cast("bigint"), (F.col("spots") / total).alias("share"))


def time_zone_daypart_counts(enriched: DataFrame) -> DataFrame:
    """Lines and distinct spots per time zone and daypart."""
    return enriched.groupBy("TimeZone", "Daypart").agg(
        F.count("*").cast("bigint").alias("lines"), distinct_of(*SPOT_KEY).cast("bigint").alias("spots"))


def product_week_counts(unified: DataFrame) -> DataFrame:
    """Lines, spots and stations per product and air week across the whole feed."""
    df = unified.withColumn("AirDate", parse_air_date("AirDate")).where(F.col("AirDate").isNotNull())
    return df.groupBy("Product", monday_of("AirDate").alias("week")).agg(
        F.count("*").cast("bigint").alias("lines"),
        distinct_of("Station", "AirDate", "AirTime").cast("bigint").alias("spots"),
        F.countDistinct("Station").cast("bigint").alias("stations"),
    )


def isci_rotation(enriched: DataFrame) -> DataFrame:
    """Per product and creative: designation, distinct spots and stations."""
    return enriched.groupBy("Product", "AirISCI").agg(
        F.first("Designation").alias("designation"),
        distinct_of("Station", "AirDate", "AirTime").cast("bigint").alias("spots"),
        F.countDistinct("Station").cast("bigint").alias("stations"),
    )


def demo_coverage_audit(weekly: DataFrame) -> DataFrame:
    """Per product: spots, spots with no household (``HH``) line, most demos of a spot."""
    per_spot = weekly.groupBy(*SPOT_KEY).agg(
        F.max(F.coalesce(strip("demo") == F.lit("HH"), F.lit(False)).cast("int")).alias("_hh"),
        F.countDistinct("demo").alias("_demos"),
    )
    return per_spot.groupBy("Product").agg(
        F.count("*").cast("bigint").alias("spots"),
        F.count_if(F.col("_hh") == 0).cast("bigint").alias("without_hh"),
        F.max("_demos").cast("bigint").alias("max_demos"),
    )


def demo_daypart_trp(report: DataFrame) -> DataFrame:
    """Rows, rating points and impressions per demo and daypart (aired rows only)."""
    return report.where(F.col("Product").isNotNull()).groupBy("DEMO", "Daypart").agg(
        F.count("*").cast("bigint").alias("rows"), F.sum("TRP").alias("trp"), F.sum("TIMP").alias("impressions"))


def _spot_hash() -> Column:
    return F.xxhash64(*[F.struct(F.col(c).isNull(), F.col(c)) for c in SPOT_KEY])


def approx_spots_by_market(unified: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct spots per market code (HyperLogLog++, relative error ``rsd``)."""
    return unified.groupBy("MarketCode").agg(
        F.approx_count_distinct(_spot_hash(), rsd=rsd).cast("double").alias("spots"))


def approx_rating_quantiles(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of rating per daypart, with exact counts."""
    df = enriched.where(F.col("ActRatings").isNotNull())
    return df.groupBy("Daypart").agg(
        F.count("*").cast("bigint").alias("n"),
        F.percentile_approx("ActRatings", 0.5, accuracy).alias("p50"),
        F.percentile_approx("ActRatings", 0.9, accuracy).alias("p90"),
    )


def airing_volume_anomalies(unified: DataFrame, first_monday: dt.date, last_monday: dt.date,
                            low: float = 0.5, high: float = 2.0, min_usual: int = 4) -> DataFrame:
    """Station and product weeks whose distinct spots depart from the entity's median week.

    Every entity gets every week of the span (silent weeks count 0); a week is flagged
    when its spots fall below ``low`` or above ``high`` times the entity's median week,
    for entities whose median is at least ``min_usual`` spots.
    """
    weeks = [first_monday + dt.timedelta(days=7 * i) for i in range((last_monday - first_monday).days // 7 + 1)]
    d = parse_air_date("AirDate")
    df = unified.select(d.alias("AirDate"), "Station", "AirTime", "Product").where(
        F.col("AirDate").between(F.lit(weeks[0]), F.lit(weeks[-1] + dt.timedelta(days=6))))
    per_spot = df.select(
        monday_of("AirDate").alias("week"), "Station", "Product", "AirDate", "AirTime").distinct()
    ent = per_spot.select("week", F.explode(F.array(
        F.struct(F.lit("station").alias("kind"), F.col("Station").alias("key")),
        F.struct(F.lit("product").alias("kind"), F.col("Product").alias("key")),
    )).alias("e")).select("week", "e.kind", "e.key")
    counts = ent.groupBy("kind", "key", "week").agg(F.count("*").alias("spots"))
    keys = counts.select("kind", "key").distinct().withColumn(
        "week", F.explode(F.array(*[F.lit(w) for w in weeks])))
    full = keys.join(counts, ["kind", "key", "week"], "left").withColumn(
        "spots", F.coalesce(F.col("spots"), F.lit(0)).cast("bigint"))
    usual = F.percentile_approx("spots", 0.5, 10_000).over(Window.partitionBy("kind", "key"))
    scored = full.withColumn("usual", usual.cast("double")).withColumn(
        "ratio", F.when(F.col("usual") > 0, F.col("spots") / F.col("usual")))
    flagged = (F.col("usual") >= min_usual) & ((F.col("ratio") < low) | (F.col("ratio") > high))
    return scored.where(flagged).select("kind", "key", "week", "spots", "usual", "ratio")


# ---------------------------------------------------------------- coverage

def market_rank_labels(window_lines: DataFrame) -> DataFrame:
    """Both stages' market-rank labels for every (rank text, market) pair of the week."""
    per = window_lines.groupBy("MktRank", "Market").agg(F.count("*").alias("lines"))
    num = parse_number("MktRank")
    r = rank_integer(num).cast("string")
    market = F.coalesce(F.col("Market"), F.lit(""))
    return per.select(
        "MktRank", "Market",
        F.concat(market, F.lit(" "), r).alias("Mkt_Rk"),
        F.concat(padded_rank(num), F.lit(" -"), market).alias("Rk_Mkt_padded"),
        F.concat(r, F.lit("-"), market).alias("Rk_Mkt"),
        F.col("lines").cast("bigint"),
    )


def station_line_counts(station_master: DataFrame, weekly: DataFrame) -> DataFrame:
    """Every master row with its number of airing lines in the week (0 when silent)."""
    per = weekly.groupBy("Station").agg(F.count("*").alias("_n"))
    j = station_master.join(per, station_master["call_sign"] == per["Station"], "left")
    return j.select("line_no", "call_sign", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("lines"))


def silent_stations(station_master: DataFrame, active_stations: DataFrame) -> DataFrame:
    """Master rows whose call sign, as given, aired nothing tracked in the week."""
    return station_master.join(active_stations, station_master["call_sign"] == active_stations["Station"],
                               "left_anti").select("line_no", "call_sign", "market_name", "owner", "sta_type")


def unlisted_station_airings(enriched: DataFrame, station_master: DataFrame) -> DataFrame:
    """The week's airings on stations missing from the master (NULL stations included)."""
    listed = bounded_broadcast(station_master.select(F.col("call_sign").alias("_cs")).where("_cs IS NOT NULL")
                               .distinct())
    off = enriched.join(listed, enriched["Station"] == listed["_cs"], "left_anti")
    return off.groupBy("Station").agg(
        F.count("*").cast("bigint").alias("lines"),
        distinct_of("AirDate", "AirTime", "Product").cast("bigint").alias("spots"),
        F.countDistinct("MarketCode").cast("bigint").alias("markets"),
        F.sum(F.coalesce(F.col("ActRatings"), F.lit(0.0))).alias("trp"),
    )


def market_coverage(station_master: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per master market: listed stations, those airing, and their distinct spots."""
    listed = station_master.select("market_name", "call_sign").distinct()
    spot_keys = enriched.select(*SPOT_KEY).distinct()
    pairs = bounded_broadcast(listed.where(F.col("call_sign").isNotNull()))
    aired = spot_keys.join(pairs, spot_keys["Station"] == pairs["call_sign"], "inner")
    per_market = aired.groupBy("market_name").agg(
        F.countDistinct("call_sign").alias("airing"), distinct_of(*SPOT_KEY).alias("spots"))
    listed_n = listed.groupBy("market_name").agg(F.countDistinct("call_sign").alias("listed"))
    j = listed_n.join(per_market, listed_n["market_name"].eqNullSafe(per_market["market_name"]), "left")
    return j.select(listed_n["market_name"], F.col("listed").cast("bigint"),
                    F.coalesce(F.col("airing"), F.lit(0)).cast("bigint").alias("airing"),
                    F.coalesce(F.col("spots"), F.lit(0)).cast("bigint").alias("spots"))


def overnight_airings(window_lines: DataFrame) -> DataFrame:
    """Per station, the week's airings that the overnight blackout removes."""
    lo, hi = BLACKOUT_SECONDS
    sec = air_seconds("AirTime")
    df = window_lines.where(F.abs(sec * 2 - F.lit(lo + hi)) <= F.lit(hi - lo))
    return df.groupBy("Station").agg(
        F.count("*").cast("bigint").alias("lines"),
        distinct_of("AirDate", "AirTime", "Product").cast("bigint").alias("spots"))


def hour_profile(unified: DataFrame) -> DataFrame:
    """Lines and distinct spots per network and clock hour over the whole feed."""
    hour = F.floor(air_seconds("AirTime") / 3600).cast("bigint")
    return unified.groupBy("Network", hour.alias("hour")).agg(
        F.count("*").cast("bigint").alias("lines"), distinct_of(*SPOT_KEY).cast("bigint").alias("spots"))


def run_reconciliation(old_report: DataFrame, new_report: DataFrame) -> DataFrame:
    """Per product, report rows of an earlier run and of a rerun, and their difference."""
    o = old_report.groupBy(F.col("Product").alias("_po")).agg(F.count("*").alias("old_rows"))
    n = new_report.groupBy(F.col("Product").alias("_pn")).agg(F.count("*").alias("new_rows"))
    j = o.join(n, o["_po"].eqNullSafe(n["_pn"]), "full_outer")
    old_rows = F.coalesce(F.col("old_rows"), F.lit(0)).cast("bigint")
    new_rows = F.coalesce(F.col("new_rows"), F.lit(0)).cast("bigint")
    return j.select(F.coalesce("_po", "_pn").alias("product"), old_rows.alias("old_rows"),
                    new_rows.alias("new_rows"), (new_rows - old_rows).alias("delta"))
