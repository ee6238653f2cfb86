"""Global orderings without a single-task window.

A window with no partition key sorts the whole input in one task. For inputs
above ``rows_per_bucket`` these helpers split the order column into ranges
(from approximate quantiles), run the window inside each range and add the
range's offset, taken from a table with one row per range.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1_000_000


def _range_bucket(col: str, bounds: list[float]) -> Column:
    arr = F.array(*[F.lit(float(b)) for b in bounds])
    return F.aggregate(
        arr, F.lit(0), lambda acc, b: acc + F.when(b < F.col(col).cast("double"), 1).otherwise(0)
    )


def exclusive_prefix_sum(
    df: DataFrame,
    order_col: str,
    weight: Column | None = None,
    out: str = "lo",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over all rows before this one.

    Rows are ordered by ``order_col``, whose values must be unique. With no
    weight the result is the 0-based position of the row.
    """
    w = F.lit(1).cast("long") if weight is None else weight.cast("long")
    df = df.withColumn("_w", w)
    n = df.count()
    buckets = max(1, math.ceil(n / rows_per_bucket))
    before = Window.unboundedPreceding, -1
    if buckets == 1:
        win = Window.orderBy(order_col).rowsBetween(*before)
        return df.withColumn(out, F.coalesce(F.sum("_w").over(win), F.lit(0).cast("long"))).drop("_w")
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(df.approxQuantile(order_col, probs, 1.0 / (10 * buckets))))
    df = df.withColumn("_b", _range_bucket(order_col, bounds))
    totals = df.groupBy("_b").agg(F.sum("_w").alias("_t"))
    offsets = totals.select(
        "_b",
        F.coalesce(F.sum("_t").over(Window.orderBy("_b").rowsBetween(*before)), F.lit(0)).alias("_off"),
    )
    inner = Window.partitionBy("_b").orderBy(order_col).rowsBetween(*before)
    df = df.join(F.broadcast(offsets), "_b").withColumn(
        out, F.col("_off") + F.coalesce(F.sum("_w").over(inner), F.lit(0).cast("long"))
    )
    return df.drop("_w", "_b", "_off", "_t")
