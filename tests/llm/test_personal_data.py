"""Personal data against regular expressions and checksums in Python; all values are made up for the test."""

import re

from pyspark.sql import SparkSession

from airlog.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _passes(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    return {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in value.split(".")),
            "card": lambda: 12 <= len(digits) <= 19 and _luhn(digits), "phone": lambda: 9 <= len(digits) <= 15}[kind]()


def test_base_spans_equal_plain_patterns(spark: SparkSession):
    texts = [
        None, "", "😀 write to a.b@example.com, or x@y or @z.com a@b.c@d.ef", "1.2.3.4.5 256.1.1.1 010.0.0.1 1.2.3", "4111 1111 1111 1111",
        "4111-1111-1111-1112 00000000000000000000", "call +49 (30) 123-4567 or +1 2", "+1 4111 1111 1111 1111.", "a" * 50_000 + "@" + "b." * 20_000,
        "9" * 60_000, "1.1.1.1 " * 3000, "x@y.z\n" * 700]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id int, text string, spans string")
    found = {r.doc_id: [(s.start, s.kind, s.end) for s in r.spans if s.kind in PATTERNS] for r in personal_data.personal_data(rows).collect()}
    for i, text in enumerate(texts[:8] + [None] + texts[9:]):
        if i != 8:  # plain patterns take quadratic time on this one
            spans = [(m.start(), n, kind, m.end()) for n, (kind, p) in enumerate(PATTERNS.items()) for m in re.finditer(p, text or "") if _passes(kind, m[0])]
            assert found[i] == [(s, k, e) for s, _, k, e in sorted(spans)], i
    assert found[8] == [(0, "email", 50_001 + 39_999)]


def test_check_digits_and_context(spark: SparkSession):
    texts = ["IBAN DE89 3704 0044 0532 0130 00", "IBAN DE89 3704 0044 0532 0130 01", "SSN 123-45-6789", "part 123-45-6789"]
    found = personal_data.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {r.doc_id: [s.kind for s in r.spans if s.kind not in PATTERNS] for r in found} == {0: ["iban"], 1: [], 2: ["ssn"], 3: []}
