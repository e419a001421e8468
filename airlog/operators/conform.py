"""Header profiling and conforming of feed lines to the 38-column layout.

Vendor files carry their own header: columns may be reordered, padded, prefixed by a
byte-order mark, missing or extra, and two names may map to one conformed column.
The header of each file is profiled once with array expressions (no shuffle): which
conformed columns it provides, which names are extra, and whether names collide.
Lines then take ``''`` for every column their file's header lacks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlog.config import (
    FEED_COLUMNS,
    LINE_TO_FEED,
    MIN_READ_BYTES,
    OPTIONAL_FEED_COLUMNS,
    HEADER_MAP,
)
from airlog.functions.text import strip


def _header_map() -> Column:
    return F.create_map(*[F.lit(x) for kv in HEADER_MAP.items() for x in kv])


def header_names(header_line: str | Column = "header_line") -> Column:
    """Trimmed header names, with a leading byte-order mark dropped."""
    h = F.col(header_line) if isinstance(header_line, str) else header_line
    return F.transform(F.split(F.regexp_replace(h, "^\ufeff", ""), "\t", -1), lambda x: strip(x))


def header_profile(files: DataFrame) -> DataFrame:
    """Add ``names``, ``conformed``, ``missing``, ``extra`` and ``collision`` per file.

    ``missing`` lists layout columns the header lacks, in layout order; ``extra`` lists
    unknown names in header order; ``collision`` is true when two names map to one
    conformed column (for example ``Market Code`` and ``MarketCode``).
    """
    hmap = _header_map()
    layout = F.array(*[F.lit(c) for c in FEED_COLUMNS])
    names = header_names()
    return (
        files.withColumn("names", names)
        .withColumn(
            "conformed",
            F.filter(F.transform("names", lambda x: F.try_element_at(hmap, x)), lambda x: x.isNotNull()),
        )
        .withColumn("missing", F.filter(layout, lambda c: ~F.array_contains(F.col("conformed"), c)))
        .withColumn("extra", F.filter("names", lambda x: ~F.map_contains_key(hmap, x)))
        .withColumn("collision", F.size("conformed") > F.size(F.array_distinct("conformed")))
    )


def usable_condition(min_bytes: int = MIN_READ_BYTES) -> Column:
    """Files read by the report job: larger than ``min_bytes`` and without colliding names."""
    return (F.col("size_bytes") > F.lit(min_bytes)) & ~F.coalesce(F.col("collision"), F.lit(False))


def usable_files(files: DataFrame, min_bytes: int = MIN_READ_BYTES) -> DataFrame:
    """Usable files with one boolean ``has_<column>`` per conformed column of the layout."""
    prof = header_profile(files).where(usable_condition(min_bytes))
    flags = [f"array_contains(conformed, '{c}') AS `has_{c}`" for c in FEED_COLUMNS]
    return prof.selectExpr("file_id", "file_name", "modified_at", "size_bytes", *flags)


def conform_lines(lines: DataFrame, files_flags: DataFrame, *, keep: list[str] | None = None) -> DataFrame:
    """Lines of usable files in the 38-column layout.

    ``files_flags`` is the output of :func:`usable_files` (possibly broadcast); lines of
    other files are dropped by the inner join.  A field whose column the file's header
    lacks becomes ``''``; the optional columns are always ``''``.
    """
    keep = keep or []
    joined = lines.join(files_flags, "file_id", "inner")
    # Written as SQL text: one call per column keeps planning cheap for 38 columns.
    cols = [f"CASE WHEN `has_{conf}` THEN `{field}` ELSE '' END AS `{conf}`" for field, conf in LINE_TO_FEED.items()]
    cols += [f"'' AS `{c}`" for c in OPTIONAL_FEED_COLUMNS]
    return joined.selectExpr(*[f"`{k}`" for k in keep], *cols)
