"""Report labels derived from feed fields: rank labels, designation, owner flag, weeks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airlog.functions.text import ColumnOrName, _col


def rank_integer(rank: ColumnOrName) -> Column:
    """Integer part of a numeric market rank, NULL (or out of range) as 0."""
    return F.coalesce(F.coalesce(_col(rank), F.lit(0.0)).try_cast("bigint"), F.lit(0))


def padded_rank(rank: ColumnOrName) -> Column:
    """The last three characters of ``'00' + rank``: 7 gives ``007`` and 1234 gives ``234``."""
    return F.right(F.concat(F.lit("00"), rank_integer(rank).cast("string")), F.lit(3))


def designation(isci: ColumnOrName) -> Column:
    """The 12th character of the creative ID; ``''`` when shorter, NULL when NULL."""
    return F.substring(_col(isci), 12, 1)


def owner_flag(owner: ColumnOrName) -> Column:
    """``'Unassigned'`` for a station without an owner group, else ``''``."""
    return F.when(_col(owner).isNull(), F.lit("Unassigned")).otherwise(F.lit(""))


def monday_of(d: ColumnOrName) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", _col(d)).cast("date")


def weekday_name(d: ColumnOrName) -> Column:
    """English three-letter weekday (``Mon`` .. ``Sun``) of a date."""
    return F.date_format(_col(d), "EEE")
