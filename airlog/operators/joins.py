"""Lookup joins that never multiply facts, with a size-checked broadcast.

Lookups are hand-kept tables (markets, owners, week parts, product names, station
master).  They are reduced to one row per key before joining, so a left join keeps
the fact row count.  A lookup is broadcast only after its row count has been checked
against a limit; a bigger lookup falls back to a shuffle join that adaptive query
execution may still convert or split for skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlog.config import BROADCAST_MAX_ROWS
from airlog.functions.text import strip


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, *,
                      bound_by: DataFrame | None = None, rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows, else return it as is.

    ``bound_by`` names a stored table whose row count bounds ``df``'s (a lookup reduced
    from it), and ``rows`` a bound already known; either avoids counting ``df`` itself.
    """
    if rows is None:
        rows = (df if bound_by is None else bound_by).count()
    return F.broadcast(df) if rows <= max_rows else df


def first_per_key(
    lookup: DataFrame,
    key: str,
    values: Sequence[str],
    *,
    order: str = "line_no",
    trim_key: bool = True,
    trim_values: bool = True,
    key_name: str = "_key",
    value_names: Sequence[str] | None = None,
) -> DataFrame:
    """One row per (optionally trimmed) key: the values of its lowest ``order`` row.

    NULL keys are dropped, so they never match.  ``min_by`` aggregates partially on the
    map side, so a heavily repeated key costs one row per task before the shuffle.
    """
    value_names = list(value_names or values)
    k = strip(key) if trim_key else F.col(key)
    vals = [(strip(v) if trim_values else F.col(v)).alias(n) for v, n in zip(values, value_names)]
    first = (
        lookup.select(k.alias(key_name), F.col(order).alias("_order"), *vals)
        .where(F.col(key_name).isNotNull())
        .groupBy(key_name)
        .agg(F.min_by(F.struct(*value_names), "_order").alias("_first"))
        .select(key_name, *[F.col("_first")[n].alias(n) for n in value_names])
    )
    # The reduced lookup has at most as many rows as its source table.
    fits = lookup.count() <= BROADCAST_MAX_ROWS
    out = F.broadcast(first) if fits else first
    out.broadcastable = fits
    return out


def left_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    fact_key: str | Column,
    *,
    key_name: str = "_key",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Left join a one-row-per-key lookup onto the facts and drop the lookup key.

    Lookups from :func:`first_per_key` already carry their broadcast decision; one
    too big to broadcast is joined with busy keys split (:func:`salted_inner_join`).
    """
    if isinstance(fact_key, str) and not getattr(lookup, "broadcastable", True):
        return salted_inner_join(facts, lookup, fact_key, key_name, how="left").drop(key_name)
    fk = F.col(fact_key) if isinstance(fact_key, str) else fact_key
    return facts.join(lookup, fk == lookup[key_name], "left").drop(lookup[key_name])


def is_in_small_set(
    values: DataFrame,
    column: str,
    *,
    max_values: int = 10_000,
) -> list[str] | None:
    """The distinct values of a small parameter table, or None when there are too many.

    A short literal list lets the filter reach the Parquet scan as a pushed predicate.
    """
    head = values.select(column).distinct().limit(max_values + 1).collect()
    return None if len(head) > max_values else sorted(r[0] for r in head if r[0] is not None)


def hot_keys(facts: DataFrame, key: str, *, share: float = 0.01) -> list:
    """Keys holding more than ``share`` of the rows (at most ``1 / share`` can).

    The count is a partial aggregation on one column, so it costs a narrow scan and
    a shuffle of one row per key and task.
    """
    total = facts.count()
    if total == 0:
        return []
    heavy = facts.groupBy(key).count().where(F.col("count") > total * share)
    return [r[0] for r in heavy.collect() if r[0] is not None]


def salted_inner_join(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    *,
    salts: int = 64,
    share: float = 0.01,
    how: str = "inner",
    also: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Equi-join (inner or left) with a dimension too big to broadcast, safe against hot keys.

    Lines of a hot key are spread over ``salts`` sub-keys by a hash of the whole
    line, and only the dimension rows of hot keys are repeated once per sub-key, so
    no task receives all lines of one key.  Other keys join as usual.  ``also`` names
    further pairs of equal columns.  The output is the same as that of a plain join.
    """
    hot = hot_keys(facts, fact_key, share=share)
    # NULL keys match nothing, but a left join keeps their lines, so they are spread too.
    is_hot = F.col(fact_key).isNull() | F.col(fact_key).isin(hot)
    salt = F.when(is_hot, F.pmod(F.xxhash64(*[F.col(c) for c in facts.columns]), F.lit(salts))).otherwise(F.lit(0))
    f = facts.withColumn("_salt", salt.cast("int"))
    d = dim.withColumn(
        "_salt",
        F.explode(F.when(F.col(dim_key).isin(hot), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))),
    )
    cond = (f[fact_key] == d[dim_key]) & (f["_salt"] == d["_salt"])
    for fact_column, dim_column in also:
        cond &= f[fact_column] == d[dim_column]
    joined = f.join(d, cond, how)
    return joined.drop(f["_salt"]).drop(d["_salt"])
