"""Looking back in time within a group, in tasks of one day each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_latest(rows: DataFrame, name: str, value: Column, by: str, order: Sequence[str], itself: bool = True) -> DataFrame:
    """Adds ``name``: the newest non-NULL ``value`` among the rows of a group up to each row.

    ``order`` starts with a timestamp and gives every row of a group its own place. With
    ``itself=False`` a row sees only those before it. One group may hold a large part of all rows,
    so each of its days is searched alone, and what earlier days leave is carried over from one
    row per day.
    """
    valued = rows.withColumn("_value", value).withColumn("_day", F.to_date(order[0]))
    place = F.when(F.col("_value").isNotNull(), F.struct(*order))
    days = valued.groupBy(by, "_day").agg(F.max_by("_value", place).alias("_last"))
    earlier_days = Window.partitionBy(by).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(by, "_day", F.last("_last", ignorenulls=True).over(earlier_days).alias("_carried"))
    same_day = Window.partitionBy(by, "_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if itself else -1)
    found = valued.withColumn("_found", F.last("_value", ignorenulls=True).over(same_day)).join(carried, [by, "_day"])
    return found.select(*rows.columns, F.coalesce("_found", "_carried").alias(name))
