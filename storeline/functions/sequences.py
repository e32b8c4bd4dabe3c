"""The previous value within a key, in seq order, without putting a whole key in one task.

``lag`` over ``Window.partitionBy(key)`` sends every row of a key to one
task, so a key holding a large share of the rows becomes one long task.
Here rows are windowed per (key, seq block) instead, where a block is a
fixed range of seq values and so holds a bounded number of rows; the value
carried into a block from earlier blocks of the same key comes from a
one-row-per-(key, block) summary, windowed per key.  That summary has a row
only for the blocks a key actually touches, so it is far smaller than the
rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 20


def with_previous(df: DataFrame, key: str, seq: str, value: str, out: str,
                  ignore_nulls: bool = False, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out``: ``value`` of the latest earlier row (by ``seq``) with the same ``key``.

    With ``ignore_nulls`` the latest earlier non-null ``value`` is taken.
    Rows with a null ``key`` get null.
    """
    blocked = df.withColumn("_block", F.floor(F.col(seq) / F.lit(block)).cast("bigint"))
    inner = Window.partitionBy(key, "_block").orderBy(seq)
    if ignore_nulls:
        local = F.last(value, ignorenulls=True).over(inner.rowsBetween(Window.unboundedPreceding, -1))
        summary_value = F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(seq)))
    else:
        local = F.lag(value).over(inner)
        summary_value = F.max_by(F.col(value), F.col(seq))
    blocked = blocked.withColumn("_local", local).withColumn("_first", F.row_number().over(inner) == 1)

    summary = (blocked.filter(F.col(key).isNotNull()).groupBy(key, "_block")
               .agg(summary_value.alias("_last"), F.count(F.col(value)).alias("_nonnull")))
    outer = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        key, "_block",
        (F.last(F.when(F.col("_nonnull") > 0, F.col("_last")), ignorenulls=True).over(outer) if ignore_nulls
         else F.last("_last").over(outer)).alias("_carried"))
    joined = blocked.join(carried, [key, "_block"], "left")
    if ignore_nulls:
        result = F.coalesce(F.col("_local"), F.col("_carried"))
    else:
        result = F.when(F.col("_first"), F.col("_carried")).otherwise(F.col("_local"))
    return joined.withColumn(out, F.when(F.col(key).isNotNull(), result)).drop("_block", "_local", "_first", "_carried")
