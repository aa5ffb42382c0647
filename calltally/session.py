"""Session settings and shared storage locations for the jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = "local[*]", shuffle_partitions: int = 8, app: str = "calltally",
                  driver_memory: str = "8g") -> SparkSession:
    """Create or reuse a session with the settings the jobs assume (UTC, AQE on).

    ``master=None`` leaves the master and driver memory to ``spark-submit``.
    """
    builder = SparkSession.builder.appName(app)
    if master is not None:
        builder = builder.master(master).config("spark.driver.memory", driver_memory)
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job-owned tables.

    Reads ``spark.checkpoint.dir`` from the session; the jobs never invent a
    machine-local folder, so a session without the setting is an error.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; the jobs need a shared folder for their tables")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/calltally/{name}/{uuid.uuid4().hex}"


def read_parquet_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored table, or an empty one of the same schema if it was never written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in any store that Spark reads."""
    try:
        spark.read.text(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def last_existing(spark: SparkSession, path: Callable[[int], str]) -> int:
    """The last number whose ``path`` exists, where those of 0 up to it do; -1 if there is none.

    It doubles a bound and then halves the gap, so thousands of folders take some twenty looks and no listing.
    """
    end = 1
    while path_exists(spark, path(end - 1)):
        end *= 2
    start = end // 2 - 1
    end -= 1
    while end - start > 1:
        middle = (start + end) // 2
        start, end = (middle, end) if path_exists(spark, path(middle)) else (start, middle)
    return start
