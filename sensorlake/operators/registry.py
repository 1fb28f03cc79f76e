"""Audits of the device registry against itself and against the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.time import local_date
from sensorlake.schemas import SENTINELS


def registry_duplicate_codes(registry: DataFrame) -> DataFrame:
    """Codes listed more than once, with the row count and distinct non-NULL areas.

    Each extra listing multiplies that device's readings in the reports, so
    these are the codes to fix first.  Codes compare exactly.
    """
    return (
        registry.groupBy("code")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("area").alias("areas"))
        .filter(F.col("rows") >= 2)
        .select("code", F.col("rows").cast("bigint"), F.col("areas").cast("bigint"))
    )


def unregistered_device_readings(cleansed: DataFrame, registry: DataFrame) -> DataFrame:
    """Devices of cleansed readings that match no registry code, NULL included.

    readings counts the device's cleansed keys, first_instant and last_instant
    bound its event times.  Readings are summarised per device before the
    anti-join, so the join only sees one row per device.
    """
    per_device = cleansed.groupBy("device").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("timestamp").alias("first_instant"),
        F.max("timestamp").alias("last_instant"),
    )
    codes = registry.select(F.col("code")).distinct()
    unmatched = per_device.join(codes, per_device["device"] == codes["code"], "left_anti")
    return unmatched.select("device", F.col("readings").cast("bigint"), "first_instant", "last_instant")


def sentinel_readings(cleansed: DataFrame) -> DataFrame:
    """Per device, cleansed readings that carry a sentinel measure.

    A failed sensor reports CO2_level 0 or temperature -999; such values count
    in the means like real ones, so this lists where they come from.  One row
    per device (NULL included) with at least one sentinel: the readings with
    any sentinel, the count per measure and the first and last instant.
    """
    flags = {m: F.col(m) == F.lit(v) for m, v in SENTINELS.items()}
    any_flag = F.lit(False)
    for f in flags.values():
        any_flag = any_flag | F.coalesce(f, F.lit(False))
    hits = cleansed.filter(any_flag)
    aggs = [F.count(F.lit(1)).alias("readings")]
    aggs += [F.count(F.when(f, 1)).alias(f"{m}_sentinels") for m, f in flags.items()]
    aggs += [F.min("timestamp").alias("first_instant"), F.max("timestamp").alias("last_instant")]
    return hits.groupBy("device").agg(*aggs)


def device_gap_days(cleansed: DataFrame, registry: DataFrame, zone: str = "UTC") -> DataFrame:
    """Per registered device, each run of event dates without any cleansed reading.

    Returns device, first_missing and last_missing. Only dates between two of the
    device's readings count, so a device that has not started or has stopped
    reporting shows no gap. Readings are first reduced to distinct (device, day)
    pairs, so a device sending most readings costs no more than any other, and a
    gap is one row however long it is.
    """
    codes = registry.select(F.col("code").alias("device")).distinct()
    days = (cleansed.select("device", local_date("timestamp", zone).alias("day"))
            .filter(F.col("day").isNotNull()).distinct()
            .join(codes, "device", "left_semi"))
    following = F.lead("day").over(Window.partitionBy("device").orderBy("day"))
    return (days.withColumn("_next", following).filter(F.datediff("_next", "day") > 1)
            .select("device", F.date_add("day", 1).alias("first_missing"), F.date_sub("_next", 1).alias("last_missing")))
