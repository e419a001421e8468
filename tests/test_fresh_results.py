"""Jobs in one session see tables that changed between them, and long lists of tracked products."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from airlog.plans import jobs
from airlog.sources.tables import TABLE_NAMES
from tests.conftest import data_dir


def _copy(spark: SparkSession, root: str) -> None:
    for name in TABLE_NAMES:
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")


def test_a_new_delivery_and_new_products_show(spark: SparkSession, tmp_path):
    root = str(tmp_path)
    _copy(spark, root)
    before = jobs.unified_feed(spark, root).count()
    spark.read.parquet(f"{data_dir('sf0.001')}/airing_feed.parquet").write.mode("append").parquet(f"{root}/airing_feed.parquet")
    assert jobs.unified_feed(spark, root).count() == 2 * before

    # Made-up codes make the list of tracked products too long for a filter by value.
    products = spark.read.parquet(f"{data_dir('sf0.001')}/products.parquet")
    extra = spark.range(11_000).select(F.col("id").alias("line_no"), F.concat(F.lit("made-up-"), "id").alias("product"),
                                       F.lit("").alias("translation"), F.lit(True).alias("tracked"))
    products.unionByName(extra).select(*products.columns).write.mode("append").parquet(f"{root}/products.parquet")
    assert jobs.unified_feed(spark, root).count() == 2 * before
    counts = {r.stage: r.rows for r in jobs.stage_row_counts(spark, root).collect()}
    assert counts["tracked"] == 2 * before
