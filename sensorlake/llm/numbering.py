"""Running sums over keys that may hold most rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, key: str, group: Column, order: list[Column], size: Column, name: str) -> DataFrame:
    """Adds to each row the sum of `size` over the rows before it with the same key.

    Rows are summed in groups, whose own sums place them; so a key that holds most
    rows is spread over as many tasks as it has groups.
    """
    rows = rows.withColumn("group", group).withColumn("step", size)
    before = Window.partitionBy(key).orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(key, "group").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(key, "group").agg(F.sum("step").alias("sum")).select(key, "group", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("offset"))
    return (
        rows.withColumn("inside", F.coalesce(F.sum("step").over(inside), F.lit(0)))
        .join(offsets, [key, "group"])
        .withColumn(name, F.col("offset") + F.col("inside"))
        .drop("group", "step", "inside", "offset")
    )
