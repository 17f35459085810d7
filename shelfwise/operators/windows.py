"""Window helpers: last rows of a period and whole-partition totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_in_period(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Rows ranked first by descending ``order_col`` within ``keys``; ties all survive.

    The same rows as ``rank() == 1`` over a window, computed as the latest
    ``order_col`` per key (a partial aggregate) joined back on key and value.
    A window would sort every tied copy of a hot key in one task; the join
    lets adaptive execution split such a partition. Keys compare NULL-safely,
    so a NULL key is one group, as in a window.
    """
    renamed = {k: f"_key_{i}" for i, k in enumerate(keys)}
    latest = (df.groupBy(*keys).agg(F.max(order_col).alias("_last"))
              .select(*[F.col(k).alias(v) for k, v in renamed.items()], "_last"))
    cond = [df[k].eqNullSafe(latest[v]) for k, v in renamed.items()] + [
        df[order_col] == latest["_last"]]
    return df.join(latest, cond, "left_semi")


def partition_total(df: DataFrame, keys: list[str], col: str, name: str) -> DataFrame:
    """Adds the sum of ``col`` over all rows sharing ``keys`` to every row."""
    return df.withColumn(name, F.sum(col).over(Window.partitionBy(*keys)))
