"""The stored tables of an airing-log dataset, one Parquet table per name under a root."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "feed_files", "airing_feed", "local_files", "station_master", "group_owners",
    "markets", "week_parts", "daypart_rules", "products",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class AiringTables:
    """Lazily opened tables of one dataset root, for one run of a job.

    A new object lists the files anew, so it sees deliveries and lookups that changed.

    ``feed_files`` lists the vendor's feed files (with their header lines),
    ``airing_feed`` holds one row per data line of those files, ``local_files`` the
    local copy of the feed folder, and the rest are the hand-kept lookups.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def replaced(self, **tables: DataFrame) -> AiringTables:
        """The same dataset with some tables replaced by others, given by name."""
        other = AiringTables(self.spark, self.root)
        other.__dict__.update({name: table for name, table in self.__dict__.items() if name in TABLE_NAMES} | tables)
        return other

    def _t(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def feed_files(self) -> DataFrame:
        return self._t("feed_files")

    @cached_property
    def airing_feed(self) -> DataFrame:
        return self._t("airing_feed")

    @cached_property
    def local_files(self) -> DataFrame:
        return self._t("local_files")

    @cached_property
    def station_master(self) -> DataFrame:
        return self._t("station_master")

    @cached_property
    def group_owners(self) -> DataFrame:
        return self._t("group_owners")

    @cached_property
    def markets(self) -> DataFrame:
        return self._t("markets")

    @cached_property
    def week_parts(self) -> DataFrame:
        return self._t("week_parts")

    @cached_property
    def daypart_rules(self) -> DataFrame:
        return self._t("daypart_rules")

    @cached_property
    def products(self) -> DataFrame:
        return self._t("products")
