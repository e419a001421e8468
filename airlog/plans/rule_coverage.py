"""What the daypart rules do for the feed: which of them are used, and which times none covers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86_400
RULE_KEY = ["ntwrk", "time_zone", "dow"]


def rule_usage(airings: DataFrame, loaded: DataFrame, seconds: Column) -> DataFrame:
    """Per rule, how many airings it fits and how many it labels, because no earlier rule fits them.

    ``airings`` have ``Network``, ``TimeZone`` and ``AirDay``; ``loaded`` comes from
    :func:`airlog.operators.daypart.load_rules`.  Airings are first counted per key and
    clock second, so rules are matched with seconds of the day rather than with airings,
    however many of those there are.
    """
    counts = airings.select(F.col("Network").alias("ntwrk"), F.col("TimeZone").alias("time_zone"), F.col("AirDay").alias("dow"),
                            seconds.alias("sec")).where("sec IS NOT NULL").groupBy(*RULE_KEY, "sec").count()
    rules = loaded.where("usable").select(*RULE_KEY, "rule_no", "start_sec", "end_sec")
    fitting = counts.join(rules, RULE_KEY).where("sec BETWEEN start_sec AND end_sec")
    first = F.min("rule_no").over(Window.partitionBy(*RULE_KEY, "sec"))
    used = fitting.withColumn("first", first).groupBy("rule_no").agg(
        F.sum("count").alias("fits"), F.sum(F.when(F.col("rule_no") == F.col("first"), F.col("count")).otherwise(0)).alias("labels"))
    return loaded.select("rule_no").join(used, "rule_no", "left").fillna(0, ["fits", "labels"])


def rule_gaps(loaded: DataFrame) -> DataFrame:
    """Per network, time zone and weekday of the rules, the longest runs of seconds that no usable rule covers.

    The rules of a key are swept by their start: a gap lies before every rule that starts
    later than all earlier ones have ended, and before the end of the day.  A key without
    a usable rule has one gap, the whole day; keys with a NULL part are left out.
    """
    keyed = loaded.dropna(subset=RULE_KEY)
    bands = keyed.where("usable").select(*RULE_KEY, F.col("start_sec").alias("start"), F.col("end_sec").alias("end"))
    midnight = F.lit(DAY_SECONDS).cast("long")
    ends_of_day = keyed.select(*RULE_KEY).distinct().select(*RULE_KEY, midnight.alias("start"), midnight.alias("end"))
    earlier = Window.partitionBy(*RULE_KEY).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    free = F.coalesce(F.max("end").over(earlier) + 1, F.lit(0).cast("long"))
    return bands.unionByName(ends_of_day).withColumn("from_sec", free).where("from_sec < start").select(
        *RULE_KEY, "from_sec", (F.col("start") - 1).alias("to_sec"))
