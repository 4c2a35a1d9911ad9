"""Gap-free surrogate keys in arrival order, without moving all rows to one task.

Child rows (hashtag uses, links, ...) are numbered 1..n by the arrival order
of their line and their position inside the line's array.  A global
``row_number()`` would funnel every row through a single task, so the
numbering is split into three distributed steps instead:

1. lines are cut into buckets of consecutive ``seq`` values;
2. per bucket, the number of children is summed (a partial aggregate, so
   only one row per bucket and map task crosses the shuffle), and a running
   sum over those few bucket totals gives each bucket's starting offset;
3. inside each bucket a windowed running sum gives each line's offset, and
   a child's id is bucket offset + line offset + position + 1.

Only the bucket totals (one row per ``bucket_lines`` lines) meet in a single
partition.  Several child kinds are numbered in the same pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_LINES = 1 << 17


def with_arrival_offsets(lines: DataFrame, counts: dict[str, Column], order_col: str = "seq",
                         bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """Add ``<name>_base`` = children of kind ``name`` on all earlier lines, for each count.

    ``counts`` maps a kind to the number of children a line contributes
    (NULL counts as 0).  ``order_col`` must be unique per line.
    """
    bucket = F.floor(F.col(order_col) / F.lit(bucket_lines)).alias("_bucket")
    sized = lines.select("*", bucket, *[F.coalesce(c, F.lit(0)).cast("long").alias(f"_n_{k}")
                                        for k, c in counts.items()])
    totals = sized.groupBy("_bucket").agg(*[F.sum(f"_n_{k}").alias(f"_t_{k}") for k in counts])
    # One row per bucket: a bounded table whatever the feed size.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", *[F.coalesce(F.sum(f"_t_{k}").over(before), F.lit(0))
                                         .alias(f"_o_{k}") for k in counts])
    within = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = sized.select("*", *[F.coalesce(F.sum(f"_n_{k}").over(within), F.lit(0)).alias(f"_l_{k}")
                                for k in counts])
    joined = local.join(offsets, "_bucket")
    return joined.select(
        *[c for c in lines.columns],
        *[(F.col(f"_o_{k}") + F.col(f"_l_{k}")).alias(f"{k}_base") for k in counts])


def explode_numbered(df: DataFrame, array_col: str, base_col: str, keep: list[str],
                     element_alias: str = "element") -> DataFrame:
    """One row per array element with ``id`` = base + position + 1; NULL or empty arrays give none."""
    exploded = df.select(*keep, base_col, F.posexplode(array_col).alias("_pos", element_alias))
    return exploded.select(
        (F.col(base_col) + F.col("_pos") + F.lit(1)).alias("id"), *keep, element_alias)
