"""A key holding a third of all rows and a device holding most of the rest."""

from __future__ import annotations

from pyspark.sql import functions as F

from sensorlake.operators import averages, cleanse

REG = "code string, type string, area string, customer string"


def hot_readings(spark, n=9000):
    # Made-up readings: a third are copies of one key, most others come from one device.
    base = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 3 == 1, F.lit("busy"))
        .otherwise(F.concat(F.lit("d"), (F.col("id") % 50).cast("string"))).alias("device"),
        F.when(F.col("id") % 3 == 0, F.lit("2024-03-05T10:00:00.000Z"))
        .otherwise(F.date_format(F.timestamp_seconds(F.lit(1709596800) + F.col("id") * 7), "yyyy-MM-dd'T'HH:mm:ss'Z'"))
        .alias("timestamp"),
        (F.col("id") % 1000).alias("CO2_level"),
        (F.col("id") % 100).alias("humidity"),
        (F.col("id") % 40).alias("temperature"),
    )
    return base.select("CO2_level", "device", "humidity", "temperature", "timestamp",
                       F.to_date(F.lit("2024-03-05")).alias("received")).repartition(12)


def test_hot_key_dedups_to_one_row(spark):
    df = hot_readings(spark)
    cleansed = cleanse.cleanse_readings(df)
    hot = cleansed.filter(F.col("device") == "hot").collect()
    assert len(hot) == 1 and hot[0].CO2_level == 0
    rejected = cleanse.rejected_readings(df)
    assert rejected.count() + cleansed.count() == df.count()
    assert rejected.filter(F.col("reason") == "duplicate").count() == 2999


def test_hot_device_reports(spark):
    df = hot_readings(spark)
    reg = spark.createDataFrame([("busy", "t", "north", "x"), ("hot", "t", "south", "y")], REG)
    out = {r.area: r.mean_CO2_level for r in averages.averages_per_area(df, reg).collect()}
    busy = df.filter(F.col("device") == "busy").agg(F.avg("CO2_level")).first()[0]
    hot = df.filter(F.col("device") == "hot").agg(F.avg("CO2_level")).first()[0]
    assert out == {"north": busy, "south": hot}
    joined = averages.enrich_readings(df, reg)
    assert joined.count() == 6000
