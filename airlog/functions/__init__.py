"""Native column expressions: text cleaning, parsing and report labels."""

from airlog.functions.text import (
    air_seconds,
    is_blank,
    parse_air_date,
    parse_number,
    parse_whole_number,
    strip,
)
from airlog.functions.labels import (
    designation,
    monday_of,
    owner_flag,
    padded_rank,
    rank_integer,
    weekday_name,
)

__all__ = [
    "air_seconds", "is_blank", "parse_air_date", "parse_number", "parse_whole_number",
    "strip", "designation", "monday_of", "owner_flag", "padded_rank", "rank_integer",
    "weekday_name",
]
