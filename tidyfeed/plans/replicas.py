"""Keep a copy of the ten tables in another database: files for a bulk load, then only the changes.

:func:`write_bulk_files` writes each table as text in the format that
PostgreSQL's COPY reads.  :func:`table_changes` compares two states of the
tables, and :func:`apply_changes` turns the old state into the new one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.functions.scalars import strip_nul, utc_day
from tidyfeed.operators.checks import union_all
from tidyfeed.plans import staging
from tidyfeed.plans.pipeline import (TABLE_NAMES, normalize_feeds, normalize_feeds_to_new_dir, parsed_lines,
                                     published_dir)
from tidyfeed.plans.publish import PARENTS_FIRST
from tidyfeed.plans.upkeep import refresh_counters, take_down
from tidyfeed.session import materialize, new_run_dir
from tidyfeed.sources import feeds

#: Changes in this order always find the rows that they refer to.
CHANGE_ORDER = [*(("insert", t) for t in PARENTS_FIRST), *(("update", t) for t in PARENTS_FIRST),
                *(("delete", t) for t in reversed(PARENTS_FIRST))]


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: spark.read.parquet(os.path.join(root, t)) for t in TABLE_NAMES}


# bulk load --------------------------------------------------------------------------------
def _copy_text(column: str, kind: str) -> Column:
    """A value as COPY reads it, null as ``\\N``."""
    c = F.col(column)
    if kind == "string":
        c = strip_nul(c)
        for sign, escape in (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
            c = F.replace(c, F.lit(sign), F.lit(escape))
    elif kind == "boolean":
        c = F.when(c, "t").when(~c, "f")
    elif kind == "timestamp":
        micros = F.pmod(F.unix_micros(c), F.lit(86_400_000_000))
        part = lambda size, of, width: F.lpad((F.floor(micros / size) % of).cast("string"), width, "0")
        c = F.concat(utc_day(c).cast("string"), F.lit(" "), part(3_600_000_000, 24, 2), F.lit(":"), part(60_000_000, 60, 2),
                     F.lit(":"), part(1_000_000, 60, 2), F.lit("."), part(1, 1_000_000, 6), F.lit("+00"))
    return F.coalesce(c.cast("string"), F.lit("\\N"))


def copy_lines(table: DataFrame) -> DataFrame:
    """``id, line``: each row of ``table`` as one line, columns separated by tabs."""
    return table.select("id", F.concat_ws("\t", *[_copy_text(c, kind) for c, kind in table.dtypes]).alias("line"))


def write_bulk_files(tables: dict[str, DataFrame], target: str) -> None:
    """Write a folder of text files for each table, and ``load_order`` with the COPY commands, parents first."""
    for name, table in tables.items():
        copy_lines(table).select("line").write.text(os.path.join(target, name))
    spark = next(iter(tables.values())).sparkSession
    commands = [(f"COPY {t} ({', '.join(tables[t].columns)}) FROM STDIN; -- each file in {t}/",) for t in PARENTS_FIRST]
    spark.createDataFrame(commands, "line string").coalesce(1).write.text(os.path.join(target, "load_order"))


def write_bulk_load_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalize the feeds and write the tables for a bulk load; returns every line with its table and id."""
    tables = _tables(spark, normalize_feeds_to_new_dir(spark, tables_dir))
    write_bulk_files(tables, new_run_dir(spark, "bulk-load"))
    return union_all([copy_lines(tables[t]).select(F.lit(t).alias("table_name"), "id", "line") for t in PARENTS_FIRST])


# changes ----------------------------------------------------------------------------------
def table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``operation, changed`` and the new values for each ``id`` whose row differs between two states of a table.

    ``changed`` names the columns that an update touches.  Nulls are equal, and
    text is compared exactly.
    """
    own = new.columns
    was = old.select(F.col("id").alias("_id"), *[F.col(c).alias(f"_{c}") for c in own if c != "id"])
    both = new.join(was, F.col("id") == F.col("_id"), "full")
    differing = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_{c}")), F.lit(c)) for c in own if c != "id"],
                                 F.lit(None).cast("string")), lambda c: c.isNotNull())
    operation = F.when(F.col("_id").isNull(), "insert").when(F.col("id").isNull(), "delete").when(F.size(differing) > 0, "update")
    return both.select(operation.alias("operation"), differing.alias("changed"), F.coalesce("id", "_id").alias("id"), *[
        c for c in own if c != "id"]).where("operation is not null").withColumn(
        "changed", F.when(F.col("operation") == "update", F.col("changed")))


def apply_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """``table`` after ``changes``; applying them again changes nothing."""
    kept = table.join(changes.select("id"), "id", "left_anti").select(table.columns)
    return kept.unionByName(changes.where("operation <> 'delete'").select(table.columns))


def replica_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a copy of the tables must change after the partner feed, takedowns and fresh counters.

    The changes are written with their new values, a folder for each operation
    and table, numbered in the order in which they must be applied.
    """
    posts, authors = feeds.read_post_lines(spark, tables_dir), feeds.read_author_lines(spark, tables_dir)
    rechecks = feeds.read_recheck_lines(spark, tables_dir)
    first, grown, kept = (new_run_dir(spark, name) for name in ("normalized", "normalized", "after-takedowns"))
    normalize_feeds(spark, posts, authors, first)
    old = _tables(spark, published_dir(spark, first))
    # Parsing costs most of a load, so the second one parses only the lines that are new.
    own, known_authors = parsed_lines(spark, first)
    partner = materialize(staging.stage_posts(feeds.read_partner_lines(spark, tables_dir)), "parsed-partner-lines")
    both = feeds.one_after_the_other(own, partner)
    normalize_feeds(spark, both, authors, grown, parsed=(both, known_authors))
    take_down(spark, published_dir(spark, grown), rechecks, kept)
    new = _tables(spark, published_dir(spark, kept))
    new["conversations"] = refresh_counters(new["conversations"], rechecks)
    changes = {t: materialize(table_changes(old[t], new[t]), f"changes-{t}") for t in TABLE_NAMES}
    target = new_run_dir(spark, "replica-changes")
    for place, (operation, table) in enumerate(CHANGE_ORDER, 1):
        changes[table].where(F.col("operation") == operation).write.parquet(os.path.join(target, f"{place:02d}-{operation}-{table}"))
    return union_all([changes[t].select(F.lit(t).alias("table_name"), "id", "operation", "changed") for t in TABLE_NAMES])
