"""Registry join and mean CO2, humidity and temperature reports.

Readings join the registry where ``device`` equals ``code`` exactly; readings
of unlisted or NULL devices count nowhere, and a code listed n times counts its
readings n times.  Each mean weighs joined rows equally, skips NULLs of that
measure and is not rounded.

The reports never join raw readings to the registry.  Readings are first
summed per device (and month) - a map-side combined aggregate that turns the
largest table into a dimension-sized one, so a device sending a third of all
readings costs no more than any other.  The registry is counted per (code,
area), and the join multiplies each device's sums by that listing count.  The
join therefore runs on two small tables, and sums of integers stay exact until
the single final division.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.time import month_label, parse_instant
from sensorlake.schemas import MEASURES


# Sums of 64-bit integers outgrow 64 bits.
WIDE_INTEGER = "decimal(19,0)"
# Rows behind a partial sum.
ROWS = "_cnt_rows"


def _sum_col(m: str) -> str:
    return f"_sum_{m}"


def _cnt_col(m: str) -> str:
    return f"_cnt_{m}"


def measure_partials(readings: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Per device and ``by`` keys: the rows, and sum and non-NULL count of each measure."""
    aggs = [F.count(F.lit(1)).alias(ROWS)]
    for m in MEASURES:
        aggs += [F.sum(F.col(m).cast(WIDE_INTEGER)).alias(_sum_col(m)), F.count(m).alias(_cnt_col(m))]
    return readings.groupBy(F.col("device"), *by).agg(*aggs)


def registry_listings(registry: DataFrame, by: Sequence[str] = ("area",)) -> DataFrame:
    """Registry rows counted per (code, ``by``): how often each listing repeats."""
    return registry.groupBy("code", *by).agg(F.count(F.lit(1)).alias("_listings"))


def weighted_partials(partials: DataFrame, listings: DataFrame) -> DataFrame:
    """Join device partial sums to registry listings, weighting by repeat count."""
    joined = partials.join(listings, partials["device"] == listings["code"], "inner")
    n = F.col("_listings")
    keep = [c for c in joined.columns if c not in ("device", "code", "_listings")
            and not c.startswith("_sum_") and not c.startswith("_cnt_")]
    weighted = [(F.col(ROWS) * n).alias(ROWS)]
    for m in MEASURES:
        weighted += [(F.col(_sum_col(m)) * n).cast("decimal(38,0)").alias(_sum_col(m)), (F.col(_cnt_col(m)) * n).alias(_cnt_col(m))]
    return joined.select(*keep, *weighted)


def finish_means(weighted: DataFrame, keys: Sequence[str], rows: str | None = None) -> DataFrame:
    """Group weighted partial sums and divide once: the unrounded means, after the number of rows if it is given a name."""
    aggs = [F.sum(ROWS).alias(rows)] if rows else []
    aggs += [F.sum(_sum_col(m)).alias(_sum_col(m)) for m in MEASURES]
    aggs += [F.sum(_cnt_col(m)).alias(_cnt_col(m)) for m in MEASURES]
    grouped = weighted.groupBy(*keys).agg(*aggs)
    means = [
        F.when(F.col(_cnt_col(m)) > 0, F.col(_sum_col(m)).cast("double") / F.col(_cnt_col(m)))
        .alias(f"mean_{m}")
        for m in MEASURES
    ]
    return grouped.select(*keys, *([rows] if rows else []), *means)


def _with_month(readings: DataFrame, zone: str) -> DataFrame:
    return readings.withColumn("_month", month_label(_instant(readings, zone), zone))


def _instant(readings: DataFrame, zone: str) -> Column:
    """The event instant, parsing the timestamp if it is still text."""
    if dict(readings.dtypes)["timestamp"] == "string":
        return parse_instant("timestamp", zone)
    return F.col("timestamp")


def monthly_weighted(readings: DataFrame, registry: DataFrame, zone: str = "UTC") -> DataFrame:
    """Weighted per-(area, month) partial sums, shared by every report."""
    partials = measure_partials(_with_month(readings, zone), ["_month"])
    return weighted_partials(partials, registry_listings(registry, ["area"])).withColumnRenamed("_month", "month")


def averages_per_area(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Mean of each measure per device area; NULL area is its own row."""
    w = weighted_partials(measure_partials(readings), registry_listings(registry, ["area"]))
    return finish_means(w, ["area"])


def averages_per_month(readings: DataFrame, registry: DataFrame, zone: str = "UTC") -> DataFrame:
    """Mean of each measure per 'yyyy-MM' of event time in ``zone``, across areas.

    Readings whose time cannot be read form the NULL month row.  Text without
    a zone is read in ``zone`` too.
    """
    partials = measure_partials(_with_month(readings, zone), ["_month"])
    w = weighted_partials(partials, registry_listings(registry, []))
    return finish_means(w.withColumnRenamed("_month", "month"), ["month"])


def averages_per_registry_column(readings: DataFrame, registry: DataFrame, column: str) -> DataFrame:
    """Mean of each measure per value of a registry column, such as the sensor type."""
    w = weighted_partials(measure_partials(readings), registry_listings(registry, [column]))
    return finish_means(w, [column])


def averages_per_area_month(readings: DataFrame, registry: DataFrame, zone: str = "UTC") -> DataFrame:
    """Mean of each measure per (area, month) together."""
    return finish_means(monthly_weighted(readings, registry, zone), ["area", "month"])


def reports_from_weighted(weighted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(per-area report, per-month report) from weighted (area, month) sums."""
    return finish_means(weighted, ["area"]), finish_means(weighted, ["month"])


def both_reports(area_report: DataFrame, month_report: DataFrame) -> DataFrame:
    """Stack the two reports as (grain, bucket, means); grain is 'area' or 'month'."""
    means = [f"mean_{m}" for m in MEASURES]
    a = area_report.select(F.lit("area").alias("grain"), F.col("area").alias("bucket"), *means)
    m = month_report.select(F.lit("month").alias("grain"), F.col("month").alias("bucket"), *means)
    return a.unionByName(m)


def sensor_averages(readings: DataFrame, registry: DataFrame, zone: str = "UTC") -> DataFrame:
    """Both reports in one frame, from one pass over the readings.

    The per-(device, month) sums are computed once; Spark reuses that exchange
    for the area and month aggregates.
    """
    return both_reports(*reports_from_weighted(monthly_weighted(readings, registry, zone)))


def enrich_readings(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Each reading with the type, area and customer of every matching registry row.

    An inner equi-join on device = code: unlisted and NULL devices drop out and
    a code listed n times yields n rows.  The join is left to Spark: a registry
    below the broadcast threshold is broadcast (its size is checked by the
    planner and again at run time by adaptive execution); a larger one is
    sort-merge joined, where adaptive skew handling splits a hot device's
    partition across tasks.
    """
    reg = registry.select(F.col("code"), "type", "area", "customer")
    return readings.join(reg, readings["device"] == reg["code"], "inner").drop("code")


def averages_over_registry_history(readings: DataFrame, history: DataFrame, zone: str = "UTC") -> DataFrame:
    """Mean of each measure per area, and the readings behind it, by the registry of each reading's time.

    ``history`` holds registry rows with ``valid_from``, the instant (a timestamp, or text in
    ISO form) from which their version holds.  A reading joins the version that started last
    by its event time, and counts nowhere if there is none.  Versions are few, so their
    starts are compared in the plan; readings are summed per device and version before the join.
    """
    starts = history.select("valid_from").distinct().withColumn(
        "instant", parse_instant("valid_from") if dict(history.dtypes)["valid_from"] == "string" else F.col("valid_from"))
    known = sorted((r.instant_us, r.valid_from) for r in starts.select("valid_from", F.unix_micros("instant").alias("instant_us")).collect())
    at, version = F.unix_micros(_instant(readings, zone)), F.lit(None).cast(history.schema["valid_from"].dataType)
    for instant, start in known:
        version = F.when(at >= instant, F.lit(start)).otherwise(version)
    partials = measure_partials(readings.withColumn("valid_from", version), ["valid_from"]).withColumnRenamed("valid_from", "_version")
    listings = registry_listings(history, ["valid_from", "area"])
    joined = partials.join(listings, F.expr("device = code AND _version = valid_from"))
    weighted = joined.select("area", *[(F.col(c) * F.col("_listings")).alias(c) for c in partials.columns if c.startswith(("_sum_", "_cnt_"))])
    return finish_means(weighted, ["area"], "readings")
