"""Stretches of readings above a limit, per device."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.operators.cleanse import INSTANT, classify_readings

#: Readings of one device are searched in stretches of so many seconds.
PIECE_SECONDS = 3600


def co2_episodes(readings: DataFrame, limit: int = 1000, max_lateness_days: int = 1, zone: str = "UTC",
                 piece_seconds: int = PIECE_SECONDS) -> DataFrame:
    """Unbroken runs of a device's readings with CO2 above ``limit``: start, end, readings and peak.

    Takes raw readings.  Repeats of a (device, instant) count once, with the highest level
    of their on-time copies; readings without a level, device or readable time are left out.
    Time without readings does not end an episode, a level at the limit or below does.

    Each device's readings are cut into pieces of ``piece_seconds`` that are searched apart.
    Only what touches a border of its piece is joined with its neighbours, two rows a piece
    at most, so a device that sends a third of all readings does not fill one task.
    """
    timely = classify_readings(readings, max_lateness_days, zone).filter("_status = 'on_time'")
    levels = (
        timely.filter("device IS NOT NULL AND CO2_level IS NOT NULL")
        .groupBy("device", F.col(INSTANT).alias("instant")).agg(F.max("CO2_level").alias("level"))
        .withColumn("piece", F.expr(f"unix_seconds(instant) div {piece_seconds}"))
    )
    piece = Window.partitionBy("device", "piece")
    # Readings that end an episode number the runs between them; run 0 may continue the piece before.
    ends = F.sum(F.expr(f"if(level > {limit}, 0, 1)")).over(piece.orderBy("instant"))
    above = f"if(level > {limit}, %s, NULL)"
    runs = levels.withColumn("run", ends).groupBy("device", "piece", "run").agg(
        F.min(F.expr(above % "instant")).alias("started"),
        F.max(F.expr(above % "instant")).alias("ended"),
        F.count(F.expr(above % "1")).alias("readings"),
        F.max(F.expr(above % "level")).alias("peak"),
    ).withColumn("last_run", F.max("run").over(piece))
    whole = runs.filter("run > 0 AND run < last_run AND readings > 0")
    in_order = Window.partitionBy("device").orderBy("piece", "run")
    joined = (
        runs.filter("run = 0 OR run = last_run")
        .withColumn("episode", F.sum(F.expr("if(run > 0, 1, 0)")).over(in_order))
        .groupBy("device", "episode")
        .agg(F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("readings").alias("readings"), F.max("peak").alias("peak"))
        .filter("readings > 0")
    )
    columns = ("device", "started", "ended", "readings", "peak")
    return whole.select(*columns).unionByName(joined.select(*columns))
