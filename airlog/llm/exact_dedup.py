"""Exact deduplication by sorting the texts themselves.

The texts are range-partitioned by their leading characters and a content hash, with
splitters that Spark samples, and sorted inside each partition, so that equal texts
lie side by side.  Neighbours are then compared in full.  A text with more copies
than one partition should hold is dealt into several runs; the few survivors of
those runs are compared once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Leading characters that a range splitter looks at before the content hash.
PREFIX_CHARS = 24


def _runs_per_text(docs: DataFrame, content: Column) -> DataFrame:
    """Content hashes that hold more than one partition's share of the rows, with their number of runs.

    At most one hash per shuffle partition can hold such a share, so the table is
    small whatever the size of ``docs``.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = max(1, docs.count() // parts)
    counts = docs.groupBy(F.xxhash64(content).alias("hot_hash")).count()
    return counts.where(F.col("count") > share).select(
        "hot_hash", F.ceil(F.lit(2) * F.col("count") / share).cast("int").alias("runs"))


def _sorted_runs(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Each row (``row``) with its id, text, and the largest id, size and own place in its run of equal texts."""
    # The caller's columns travel inside one struct, so their names cannot clash.
    content = F.coalesce(F.col(text_column), F.lit(""))
    hot = F.broadcast(_runs_per_text(docs, content))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), content.alias("content"),
                       F.xxhash64(content).alias("hash"))
    rows = rows.join(hot, F.col("hash") == F.col("hot_hash"), "left").select(
        "row", "id", "content", "hash", F.col("runs").isNotNull().alias("hot"),
        F.left("content", F.lit(PREFIX_CHARS)).alias("prefix"),
        F.pmod(F.xxhash64("id"), F.coalesce("runs", F.lit(1))).alias("run"))
    rows = rows.repartitionByRange("prefix", "hash", "run")
    same = Window.partitionBy("prefix", "hash", "run", "content")
    return (rows.withColumn("run_keep", F.max("id").over(same))
            .withColumn("run_size", F.count(F.lit(1)).over(same))
            .withColumn("place", F.row_number().over(same.orderBy(F.col("id").desc_nulls_last()))))


def _with_decisions(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    runs = (_sorted_runs(docs, id_column, text_column)
            .withColumn("sha", F.sha2(F.encode("content", "utf-8"), 256)))
    # One survivor per run of a hot text; there are at most a few per partition.
    survivors = (runs.where(F.col("hot") & (F.col("place") == 1)).groupBy("sha")
                 .agg(F.max("run_keep").alias("all_keep"), F.sum("run_size").alias("all_size"))
                 .withColumnRenamed("sha", "hot_sha"))
    joined = runs.join(F.broadcast(survivors), F.col("hot") & F.col("sha").eqNullSafe(F.col("hot_sha")), "left")
    keep = F.coalesce("all_keep", "run_keep")
    return joined.select(
        "row", "id", keep.alias("keep"), F.coalesce("all_size", "run_size").alias("size"), "sha",
        ((F.col("place") == 1) & F.col("id").eqNullSafe(keep)).alias("kept"))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row of ``docs``, which row of equal text stays.

    Columns: the id, ``keep_id`` (the largest id among equal texts), ``group_size``,
    ``kept`` and ``text_sha256``.  A NULL text counts as empty.  Rows that repeat both
    id and text are equal like any others, and one of them stays; NULL ids lose to all
    others.  An empty table gives an empty result.
    """
    return _with_decisions(docs, id_column, text_column).select(
        F.col("id").alias(id_column), F.col("keep").alias("keep_id"), F.col("size").alias("group_size"),
        "kept", F.col("sha").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, of which one per distinct text stays."""
    return _with_decisions(docs, id_column, text_column).where("kept").select("row.*")
