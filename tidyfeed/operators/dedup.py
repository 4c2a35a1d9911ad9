"""Keep the first whole row of each key, where "first" is an explicit order.

The survivor is chosen with a ``min`` over a struct that starts with the
ordering columns.  That is an ordinary aggregate, so Spark combines it on the
map side before the shuffle: however hot a key is, each map task sends one
row for it.  ``dropDuplicates`` is not used because its survivor is arbitrary.

Where most keys have one row and rows are wide, :func:`drop_later_copies` looks
for the losers instead, and long texts are neither sorted nor aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list[str],
                  columns: list[str] | None = None) -> DataFrame:
    """One row per distinct ``keys``: the whole row that is smallest by ``order``.

    Later rows never fill NULLs of the first.  ``order`` must break all ties
    within a key for the result to be deterministic.  Rows whose key holds a
    NULL are grouped like any other value.
    """
    cols = columns if columns is not None else [c for c in df.columns if c not in keys]
    payload = [c for c in cols if c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("_first")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_first.{c}").alias(c) for c in cols])


def later_copies(df: DataFrame, key: str, order: str) -> DataFrame:
    """``order`` of the rows whose ``key`` another row has with a smaller ``order`` (unique in ``df``)."""
    keyed = df.select(key, order)
    first = keyed.groupBy(key).agg(F.min(order).alias("_first"), F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    return keyed.join(first, key).where(F.col(order) > F.col("_first")).select(order)


def drop_later_copies(df: DataFrame, key: str, order: str) -> DataFrame:
    """``df`` without the rows whose ``key`` another row has with a smaller ``order`` (unique in ``df``).

    Only the two columns are aggregated.  The losers are then taken out by an
    anti-join, which adaptive execution turns into a broadcast while they are
    few.  Rows without a key all stay.
    """
    return df.join(later_copies(df, key, order), order, "left_anti").select(df.columns)
