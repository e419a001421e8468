"""Session helpers: a shared work folder for stored tables and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that store tables or cut lineage write below it, so the folder must be on a
    file system that every executor can reach.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stored jobs")
        # A single-machine session without a setting: use a fresh folder of its own.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="airlog-"))
        d = sc.getCheckpointDir()
    return d.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below the work root for one run of a job."""
    return f"{work_root(spark)}/airlog/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared work folder and read it back.

    The written table cuts the lineage: later jobs read it instead of recomputing
    it, also after the loss of an executor.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
