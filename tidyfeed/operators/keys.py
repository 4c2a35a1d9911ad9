"""Dictionary encoding and key-based set operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dictionary_by_first_use(uses: DataFrame, value: str, id_col: str = "id") -> DataFrame:
    """One entry per distinct non-null ``value``, identified by the smallest use id.

    Every use with a NULL value becomes an entry of its own, since NULLs never
    compare equal.  The grouping is a partial aggregate, so popular values are
    reduced on the map side before the shuffle.
    """
    named = uses.where(F.col(value).isNotNull()).groupBy(value).agg(F.min(id_col).alias(id_col))
    unnamed = uses.where(F.col(value).isNull()).select(id_col, value)
    return named.select(id_col, value).unionByName(unnamed)


def resolve_to_dictionary(uses: DataFrame, dictionary: DataFrame, value: str,
                          key_col: str, dict_id: str = "id") -> DataFrame:
    """Add ``key_col``: the id of the dictionary entry equal to the use's value (NULL stays NULL).

    A plain equi-join: adaptive execution broadcasts the dictionary when its
    measured size is small and otherwise splits skewed (hot-value) partitions.
    """
    entries = dictionary.where(F.col(value).isNotNull()).select(
        F.col(value).alias("_v"), F.col(dict_id).alias(key_col))
    return uses.join(entries, uses[value] == entries["_v"], "left").drop("_v")


def missing_keys(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Distinct non-null ``fk`` values of ``child`` that ``parent`` lacks (anti-join)."""
    refs = child.where(F.col(fk).isNotNull()).select(F.col(fk).alias("_k")).distinct()
    return refs.join(parent.select(F.col(pk).alias("_k")), "_k", "left_anti").withColumnRenamed("_k", fk)


def absent_from(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Incoming rows whose key ``existing`` lacks."""
    return incoming.join(existing.select(key), key, "left_anti")
