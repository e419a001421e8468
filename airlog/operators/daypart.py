"""Daypart rules: loading and the first-match range lookup.

A rule gives a label to airings of one network, time zone and weekday whose clock
time lies within inclusive bounds.  The lowest rule number wins; a band that crosses
midnight (start after end) never matches.  The rules are grouped per key into a
sorted array and joined by the three equality keys, so the range test and the
first-match choice happen inside one projection with no fact shuffle and no row ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlog.functions.text import air_seconds, strip
from airlog.operators.joins import bounded_broadcast


def load_rules(rules: DataFrame) -> DataFrame:
    """Rules with trimmed keys, bounds in seconds and a ``usable`` flag; label kept as given."""
    return rules.select(
        F.col("rule_no"),
        strip("ntwrk").alias("ntwrk"),
        strip("time_zone").alias("time_zone"),
        strip("dow").alias("dow"),
        air_seconds("start_time").alias("start_sec"),
        air_seconds("end_time").alias("end_sec"),
        F.col("daypart"),
    ).withColumn(
        "usable",
        F.coalesce(F.col("start_sec") <= F.col("end_sec"), F.lit(False)),
    )


def rules_by_key(loaded: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Usable rules per (network, zone, weekday) as an array sorted by rule number.

    With ``source`` (the stored rule table) the result is marked for broadcast when
    the table's row count is within the broadcast limit.
    """
    keyed = (
        loaded.where("usable")
        .groupBy(F.col("ntwrk").alias("_dp_ntwrk"), F.col("time_zone").alias("_dp_zone"),
                 F.col("dow").alias("_dp_dow"))
        .agg(F.array_sort(F.collect_list(F.struct("rule_no", "start_sec", "end_sec", "daypart")))
             .alias("_dp_rules"))
    )
    return bounded_broadcast(keyed, bound_by=source) if source is not None else keyed


def first_rule(rules: Column, seconds: Column) -> Column:
    """The first rule of a sorted rule array whose bounds hold ``seconds``, or NULL."""
    return F.get(F.filter(rules, lambda r: (r["start_sec"] <= seconds) & (seconds <= r["end_sec"])), 0)


def apply_daypart(
    facts: DataFrame,
    keyed_rules: DataFrame,
    *,
    network: str = "Network",
    zone: str = "TimeZone",
    day: str = "AirDay",
    seconds: Column | None = None,
    out: str = "Daypart",
    keep_rule: bool = False,
) -> DataFrame:
    """Add the daypart label; no match, a NULL input or a NULL label give ``''``.

    ``keyed_rules`` comes from :func:`rules_by_key`, which decides on broadcasting.

    With ``keep_rule`` the matched rule number is kept in ``_dp_rule_no`` (NULL when
    no rule matches) for audits.
    """
    secs = seconds if seconds is not None else air_seconds("AirTime")
    small = keyed_rules
    # The seconds are a column of their own so that the rule test reads them, not the parser.
    facts_s = facts.withColumn("_dp_sec", secs)
    joined = facts_s.join(
        small,
        (F.col(network) == small["_dp_ntwrk"]) & (F.col(zone) == small["_dp_zone"])
        & (F.col(day) == small["_dp_dow"]),
        "left",
    )
    hit = first_rule(F.col("_dp_rules"), F.col("_dp_sec"))
    extra = [hit["rule_no"].alias("_dp_rule_no")] if keep_rule else []
    return joined.select(
        *[F.col(c) for c in facts.columns],
        F.coalesce(hit["daypart"], F.lit("")).alias(out),
        *extra,
    )


def first_rule_by_window(facts: DataFrame, loaded: DataFrame, *, seconds: Column,
                         network: str = "Network", zone: str = "TimeZone",
                         day: str = "AirDay", out: str = "Daypart") -> DataFrame:
    """The same lookup as :func:`apply_daypart`, as a range join and a window.

    Each fact gets a row id, joins every usable rule of its key whose bounds hold its
    seconds, and keeps the lowest rule number.  It serves rule tables too large to
    broadcast and as an independent check of the array form.
    """
    from pyspark.sql import Window

    ided = facts.withColumn("_row_id", F.monotonically_increasing_id()).withColumn("_sec", seconds)
    r = loaded.where("usable")
    cond = ((ided[network] == r["ntwrk"]) & (ided[zone] == r["time_zone"]) & (ided[day] == r["dow"])
            & (ided["_sec"] >= r["start_sec"]) & (ided["_sec"] <= r["end_sec"]))
    joined = ided.join(r, cond, "left")
    w = Window.partitionBy("_row_id").orderBy(F.col("rule_no").asc_nulls_last())
    best = joined.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return best.select(*[F.col(c) for c in facts.columns], F.coalesce(F.col("daypart"), F.lit("")).alias(out))
