"""Feed sources: tables of delivered lines, and raw JSON Lines files.

A feed is always handed on as a DataFrame of lines with the columns
``seq`` (arrival order, unique), ``source_file``, ``delivered_at`` and
``line``.  Parquet line tables already carry these columns.  Raw JSON Lines
files (gzip or plain) are read as text and given an arrival order from the
file path, the split inside the file and the row inside the split; a listing
of the files is enough for that.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

POST_LINES = "post_lines"
AUTHOR_LINES = "author_lines"
AUTHOR_STORE = "author_store"
PARTNER_LINES = "partner_lines"
RECHECK_LINES = "recheck_lines"
TOPIC_LINES = "topic_lines"

LINE_SCHEMA = "seq bigint, source_file string, delivered_at timestamp, line string"

# Rows inside one input split are numbered in the low 33 bits of
# monotonically_increasing_id(); the split's place fills the bits above.
_ROW_BITS = 33


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def spread(df: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Spread ``df`` over all cores when its ``scan`` (itself, if not given) yields fewer splits than there are cores.

    Parsing costs far more per line than a shuffle of the raw line, so a
    table stored in a few large row groups is redistributed once; a scan
    that already has enough splits is left alone.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if (scan or df).rdd.getNumPartitions() < cores else df


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of feed lines, projected to the four line columns."""
    return spread(spark.read.parquet(path).select("seq", "source_file", "delivered_at", "line"))


def read_post_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines(spark, table_path(tables_dir, POST_LINES))


def read_author_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines(spark, table_path(tables_dir, AUTHOR_LINES))


def read_partner_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the second post feed."""
    return read_lines(spark, table_path(tables_dir, PARTNER_LINES))


def read_recheck_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that tell how posts stood when they were looked up again."""
    return read_lines(spark, table_path(tables_dir, RECHECK_LINES))


def read_topic_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the post feed found by searching for topics."""
    return read_lines(spark, table_path(tables_dir, TOPIC_LINES))


def one_after_the_other(first: DataFrame, second: DataFrame) -> DataFrame:
    """Two feeds as one, in which every line of ``second`` arrives after those of ``first``."""
    last, start = first.agg(F.max("seq")).first()[0], second.agg(F.min("seq")).first()[0]
    shift = 0 if last is None or start is None else last + 1 - start
    return first.unionByName(second.withColumn("seq", F.col("seq") + F.lit(shift)))


def read_author_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, AUTHOR_STORE))


def _shortest_split(spark: SparkSession) -> int:
    """Splits of one file begin at least so many bytes apart."""
    size = lambda name: spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(f"spark.sql.files.{name}"))
    return max(1, min(size("openCostInBytes"), size("maxPartitionBytes")))


def read_jsonl(spark: SparkSession, path: str, delivered_at: str | None = None) -> DataFrame:
    """JSON Lines files (any glob or directory, gzip allowed) as a line table.

    Lines are ordered by file path, then by their position in the file.  A
    gzip file is one split; plain files may be split, and splits of one file
    are ordered by their start offset.  ``delivered_at`` defaults to the file's
    modification time.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    # Names and lengths of the files, without their content: each file has room
    # for as many splits as it could be cut into.
    step = _shortest_split(spark)
    files = spark.read.format("binaryFile").load(path).select(F.col("_metadata.file_path").alias("source_file"), "length")
    before = Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    places = files.select("source_file", F.coalesce(F.sum(F.floor(F.col("length") / step) + 1).over(before), F.lit(0)).alias("_first"))
    seq = (F.shiftleft(F.col("_first") + F.floor(F.col("_block") / step), _ROW_BITS)
           + F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
    when = F.lit(delivered_at).cast("timestamp") if delivered_at else F.col("_mtime")
    # One short row a file is sent to all tasks, as many as Spark's own listing
    # holds.  ``seq`` is fixed before any shuffle; a gzip file is one split, so
    # the lines of a few large files are then spread over all cores for parsing.
    return spread(raw.join(F.broadcast(places), "source_file").select(
        seq.alias("seq"), "source_file", when.alias("delivered_at"),
        F.regexp_replace("line", "\r$", "").alias("line")), raw)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """A feed from a Parquet line table (``….parquet``) or from JSON Lines files."""
    return read_lines(spark, path) if path.rstrip("/").endswith(".parquet") else read_jsonl(spark, path)
