"""A join for tables in which single keys may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys with at least this share of all rows are joined by broadcast: there are at
#: most ``1 / HOT_SHARE`` of them at any size of the input.
HOT_SHARE = 0.001


def join_hot_keys(rows: DataFrame, groups: DataFrame, key: str, size: str, n_rows: int) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has each key once and its number of rows in ``size``."""
    hot_size = F.lit(n_rows * HOT_SHARE)
    hot = F.broadcast(groups.filter(F.col(size) >= hot_size))
    rare = groups.filter(F.col(size) < hot_size)
    others = rows.join(hot.select(key), key, "left_anti")
    return rows.join(hot, key).unionByName(others.join(rare.hint("merge"), key))
