"""Use and gaps of daypart rules, against checks of every airing and every second.

The rules and airings are made up for the test.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from airlog.plans.rule_coverage import rule_gaps, rule_usage

RULES = "rule_no long, ntwrk string, time_zone string, dow string, start_sec long, end_sec long, daypart string, usable boolean"


def _rules(rng: random.Random, number: int) -> list[tuple]:
    rules = []
    for rule_no in range(number):
        start, end = rng.choice([(rng.randrange(86_400), rng.randrange(86_400)), (0, 86_399), (3_600, 7_199), (7_200, 7_200), (None, 5)])
        rules.append((rule_no, rng.choice(["N1", "n1", None]), rng.choice(["ET", ""]), rng.choice(["Mon", "Tue"]), start, end,
                      rng.choice(["Prime", None]), start is not None and start <= end))
    return rules


def test_usage_equals_a_check_of_every_airing(spark):
    rng = random.Random(1)
    rules = _rules(rng, 60)
    airings = [(rng.choice(["N1", "n1", "N2", None]), rng.choice(["ET", "", None]), rng.choice(["Mon", "Tue", "Sun"]),
                rng.choice([None, 0, 7_199, 7_200, 86_399, rng.randrange(86_400)])) for _ in range(3_000)]
    expected = {rule[0]: [0, 0] for rule in rules}
    for network, zone, day, sec in airings:
        fitting = [r[0] for r in rules if r[7] and sec is not None and None not in (network, zone) and (network, zone, day) == r[1:4] and r[4] <= sec <= r[5]]
        for place, rule_no in enumerate(sorted(fitting)):
            expected[rule_no][0] += 1
            expected[rule_no][1] += place == 0
    found = rule_usage(spark.createDataFrame(airings, "Network string, TimeZone string, AirDay string, sec long"), spark.createDataFrame(rules, RULES), F.col("sec"))
    assert {r.rule_no: [r.fits, r.labels] for r in found.collect()} == expected


def test_gaps_equal_a_check_of_every_second(spark):
    rng = random.Random(2)
    for number in (0, 7, 25):
        rules = _rules(rng, number)
        rules += rules[:3]
        expected = set()
        for key in {r[1:4] for r in rules if r[1] is not None}:
            covered = {sec for r in rules if r[7] and r[1:4] == key for sec in range(r[4], r[5] + 1)} | {-1, 86_400}
            starts = [sec for sec in range(86_400) if sec not in covered and sec - 1 in covered]
            ends = [sec for sec in range(86_400) if sec not in covered and sec + 1 in covered]
            expected |= {(*key, start, end) for start, end in zip(starts, ends)}
        found = [tuple(r) for r in rule_gaps(spark.createDataFrame(rules, RULES)).collect()]
        assert len(found) == len(expected) and set(found) == expected
