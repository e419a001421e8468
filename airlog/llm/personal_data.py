"""Personal data in texts: patterns propose spans, checksums confirm them, context words score them.

E-mail and IP addresses, card numbers and international phone numbers are always
reported once they pass their checks.  Bank accounts (IBAN) and social security
numbers are reported when check digits and nearby words make them likely enough.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters on each side of a span in which context words count.
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.4
MIN_SCORE = 0.6
#: Prefix sums run in blocks of this length, so that long lists take no quadratic time.
BLOCK = 256


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """12 to 19 digits whose Luhn sum is a multiple of 10."""
    digits = F.reverse(_digits(value))

    def weight(i: Column) -> Column:
        d = F.substring(digits, i + 1, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, d).otherwise(F.when(d > 4, 2 * d - 9).otherwise(2 * d))

    total = F.aggregate(F.transform(F.sequence(F.lit(0), F.length(digits) - 1), weight), F.lit(0), lambda a, b: a + b)
    return F.length(digits).between(12, 19) & (total % 10 == 0)


def _iban(value: Column) -> Column:
    """Country code and check digits moved to the end, letters as 10 to 35: the number must be 1 modulo 97."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.left(plain, F.lit(4)))

    def step(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(moved, i, F.lit(1)))
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.length(plain).between(15, 34) & (F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), step) == 1)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data; possessive parts keep its pattern linear on long runs of characters."""

    name: str
    pattern: str
    #: A cheap test that every text with a match passes.
    hint: Callable[[Column], Column]
    confirm: Callable[[Column], Column]
    score: float
    context: str
    always: bool = True


def _has_digit(text: Column) -> Column:
    return text.rlike("[0-9]")


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda t: t.contains("@"), lambda v: F.lit(True), 0.9, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_digit,
         lambda v: v.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|$)){4}"), 0.7, "ip|host|server|address"),
    Kind("card", r"[0-9](?:[\x20-]?+[0-9])++", _has_digit, _luhn, 0.8, "card|credit|visa|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: t.contains("+"),
         lambda v: F.length(_digits(v)).between(9, 15), 0.7, "phone|call|tel|mobile|fax"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         _has_digit, _iban, 0.8, "iban|account|bank", always=False),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda t: t.contains("-"),
         lambda v: ~v.rlike("^(?:000|666|9)|-00-|-0000$"), 0.3, "ssn|social security", always=False),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a + b)


def _running_totals(values: Column) -> Column:
    """Prefix sums of a non-empty array of longs, block by block."""
    def with_blocks(v: Column) -> Column:
        last = F.floor((F.size(v) - 1) / BLOCK).cast("int")
        sums = F.transform(F.sequence(F.lit(0), last), lambda b: _total(F.slice(v, b * BLOCK + 1, F.lit(BLOCK))))

        def with_sums(s: Column) -> Column:
            before = F.transform(F.sequence(F.lit(0), last), lambda b: _total(F.slice(s, F.lit(1), b)))

            def within(base: Column) -> Column:
                def at(i: Column) -> Column:
                    b = F.floor(i / BLOCK).cast("int")
                    return F.get(base, b) + _total(F.slice(v, b * BLOCK + 1, i % BLOCK + 1))
                return F.transform(F.sequence(F.lit(0), F.size(v) - 1), at)

            return _let(before, within)

        return _let(sums, with_sums)

    return _let(values, with_blocks)


def _spans(order: int, kind: Kind, found: str, gaps: str) -> Column:
    """The accepted matches of one kind as structs, from the matched strings and the text between them."""
    skipped = F.transform(found, lambda m, i: (
        F.length(F.get(gaps, i)) + F.when(i > 0, F.length(F.get(found, i - 1))).otherwise(F.lit(0))).cast("long"))

    def span(starts: Column) -> Column:
        def one(value: Column, i: Column) -> Column:
            near = F.concat_ws(" ", F.right(F.get(gaps, i), F.lit(CONTEXT_CHARS)), F.left(F.get(gaps, i + 1), F.lit(CONTEXT_CHARS)))
            score = F.lit(kind.score) + F.when(near.rlike(rf"(?i)\b(?:{kind.context})"), F.lit(CONTEXT_SCORE)).otherwise(F.lit(0.0))
            return F.when(kind.confirm(value), F.struct(
                F.get(starts, i).alias("start"), F.lit(order).alias("order"), F.lit(kind.name).alias("kind"),
                (F.get(starts, i) + F.length(value)).alias("end"), F.least(score, F.lit(1.0)).alias("score")))
        return F.filter(F.transform(found, one), lambda s: s.isNotNull() & (F.lit(kind.always) | (s["score"] >= MIN_SCORE)))

    return F.when(F.size(gaps) > 0, _let(_running_totals(skipped), span))


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The personal data in every text.

    Columns: the id and ``spans``, an array of (``start``, ``order``, ``kind``, ``end``,
    ``score``) sorted by start and then by kind, in code points, the end exclusive.
    Matches of one kind never overlap; those of two kinds may.  A NULL text counts as
    empty and gives an empty array; each row of ``docs`` gives one row.
    """
    rows = docs.select(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")).alias("text_"))
    none = F.array().cast("array<string>")
    found = rows.select(id_column, "text_", *[
        F.when(k.hint(F.col("text_")), F.regexp_extract_all("text_", F.lit(k.pattern), F.lit(0))).otherwise(none).alias(f"found_{k.name}")
        for k in KINDS])
    gaps = found.select(id_column, *[f"found_{k.name}" for k in KINDS], *[
        F.when(F.size(f"found_{k.name}") > 0, F.split("text_", k.pattern, -1)).otherwise(none).alias(f"gaps_{k.name}") for k in KINDS])
    empty = F.array().cast("array<struct<start:bigint,order:int,kind:string,end:bigint,score:double>>")
    spans = [F.coalesce(_spans(n, k, f"found_{k.name}", f"gaps_{k.name}"), empty) for n, k in enumerate(KINDS)]
    return gaps.select(id_column, F.array_sort(F.concat(*spans)).alias("spans"))


def describe(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
