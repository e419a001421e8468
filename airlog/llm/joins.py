"""Joins with tables of ids whose size depends on the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest number of rows to broadcast; more are joined by a shuffle.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_short(table: DataFrame) -> DataFrame:
    """``table``, marked for broadcast if it is short; it is counted, so it should be stored or cheap."""
    return F.broadcast(table) if table.count() <= MAX_BROADCAST_ROWS else table
