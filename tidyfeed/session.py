"""Spark session defaults and the shared folder for materialized intermediate data."""

from __future__ import annotations

import os
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


#: How tables stored between steps are compressed: they hold texts, which other codecs leave much larger.
STORED_AS = "zstd"


def get_spark(app: str = "tidyfeed", master: str | None = None,
              conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs rely on (UTC time zone, adaptive execution)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    when neither is set, a ``tidyfeed`` folder under the SQL warehouse is used.
    """
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "tidyfeed")
    return found


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under :func:`shared_dir` for one run of one job."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex}")


#: ``tables``: folders that :func:`materialize` wrote in this thread, in order.
_written = threading.local()


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Compute ``df`` once, store it as Parquet under :func:`shared_dir`, and read it back.

    Later jobs re-read the files instead of recomputing the plan, the lineage
    is cut, and a lost executor only costs a re-read.  (An eager
    ``checkpoint()`` would compute an unpersisted plan twice.)
    """
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    df.write.option("compression", STORED_AS).parquet(path)
    _written.tables = [*getattr(_written, "tables", []), path]
    return spark.read.parquet(path)


def materialize_alone(spark: SparkSession, build: Callable[[], DataFrame], purpose: str = "stage") -> DataFrame:
    """Store what ``build`` returns and delete the tables that :func:`materialize` wrote for it on the way."""
    before = len(getattr(_written, "tables", []))
    result = materialize(build(), purpose)
    spare = _written.tables[before:-1]
    _written.tables = _written.tables[:before] + _written.tables[-1:]
    for folder in spare:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return result
