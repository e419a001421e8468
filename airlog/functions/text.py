"""Parsing of the vendor's text fields into dates, clock seconds and numbers.

All functions return Column expressions, so they run inside whole-stage codegen and
never call back into Python.  Unparseable text becomes NULL instead of failing, which
keeps them safe under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# The characters that count as white space when trimming: ASCII white space, the
# information separators, next line, no-break space and the Unicode space separators.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Air dates: M/D/YYYY with one- or two-digit month and day.
_DATE_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

# Clock text: 24-hour H:M:S or H:M, or 12-hour h:M:S followed by AM or PM.
_CLOCK_24 = r"^([01]?[0-9]|2[0-3]):[0-5]?[0-9](:[0-5]?[0-9])?$"
_CLOCK_12 = r"(?i)^(0?[1-9]|1[0-2]):[0-5]?[0-9]:[0-5]?[0-9]\s+[AP]M$"

# Numbers: optional sign, digits, optional fraction.
_NUMBER_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_WHOLE_TEXT = r"^[+-]?[0-9]+$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space, including tabs and no-break spaces."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def is_blank(c: ColumnOrName) -> Column:
    """True when the value is NULL or only white space."""
    return F.coalesce(strip(c) == F.lit(""), F.lit(True))


def parse_air_date(c: ColumnOrName) -> Column:
    """Trimmed ``M/D/YYYY`` text as a date; anything else, or an impossible date, is NULL."""
    t = strip(c)
    return F.when(t.rlike(_DATE_TEXT), F.try_to_date(t, "M/d/yyyy"))


def air_seconds(c: ColumnOrName) -> Column:
    """Seconds since midnight of clock text, or NULL when it is not a valid clock time.

    Accepted, after trimming: 24-hour ``H:M:S`` or ``H:M``, and 12-hour ``h:M:S AM``
    or ``PM`` (any case, white space before the marker; 12 AM is hour 0).
    """
    t = strip(c)
    is24 = t.rlike(_CLOCK_24)
    is12 = t.rlike(_CLOCK_12)
    valid = is24 | is12
    # Splitting on one plain character avoids compiling a pattern per row.  Parts are
    # cast only for valid text, so the casts never fail (failed casts are costly).
    parts = F.split(t, ":")

    def part(i: int, text: Column | None = None) -> Column:
        return F.when(valid, text if text is not None else F.get(parts, i)).try_cast("bigint")

    h = part(0)
    m = part(1)
    s = F.coalesce(part(2, F.btrim(F.translate(F.get(parts, 2), "AaPpMm", ""), F.lit(WHITE_SPACE))), F.lit(0))
    pm = F.upper(F.right(t, F.lit(2))) == F.lit("PM")
    h12 = h % 12 + F.when(pm, F.lit(12)).otherwise(F.lit(0))
    return F.when(is24, h * 3600 + m * 60 + s).when(is12, h12 * 3600 + m * 60 + s)


def parse_number(c: ColumnOrName) -> Column:
    """Trimmed decimal text as a double; commas, hex, ``NaN``, ``n/a`` and blanks are NULL."""
    t = strip(c)
    return F.when(t.rlike(_NUMBER_TEXT), t.try_cast("double"))


def parse_whole_number(c: ColumnOrName) -> Column:
    """Trimmed integer text as a bigint; fractions, out-of-range values and text are NULL."""
    t = strip(c)
    return F.when(t.rlike(_WHOLE_TEXT), t.try_cast("bigint"))
