"""Cleansing of raw readings: event-time parsing, the lateness rule and dedup.

A reading is identified by its device and its *parsed* event instant, so two
spellings of one instant are the same reading.  A reading is on time when it
arrived no later than ``max_lateness_days`` calendar days after the event's
date; readings whose time cannot be read are never on time.  Cleansing keeps
one on-time reading per key.

When copies of a key differ, the survivor is the copy with the earliest
arrival date, then the smallest CO2_level, humidity and temperature.  The rule
is deterministic, so a rerun, an incremental merge and a streaming run all
keep the same row.  It is evaluated with ``min(struct(...))`` in a grouped
aggregate, which Spark pre-aggregates on the map side: a key copied millions
of times leaves each map task as one row, so hot keys never land whole in one
reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions.time import as_date, computed_once, lag_days, local_date, month_label, parse_instant
from sensorlake.schemas import MEASURES, READING_COLUMNS

KEY = ("device", "timestamp")
INSTANT = "_instant"
#: Equal copies that one task writes out at a time.
COPIES_AT_ONCE = 1 << 16


def with_date_received(readings: DataFrame) -> DataFrame:
    """Accept ``received`` as text ('yyyy-MM-dd') as well as a DATE."""
    if isinstance(readings.schema["received"].dataType, T.StringType):
        return readings.withColumn("received", as_date("received"))
    return readings


def parse_reading_time(readings: DataFrame, zone: str = "UTC") -> DataFrame:
    """Replace ``timestamp`` text by the instant it spells, same name and position."""
    r = with_date_received(readings)
    instant = computed_once(parse_instant("timestamp", zone)).alias("timestamp")
    return r.select(*[instant if c == "timestamp" else F.col(f"`{c}`") for c in r.columns])


def on_time(received: Column | str, instant: Column | str, max_lateness_days: int = 1,
            zone: str = "UTC") -> Column:
    """True when the reading arrived at most ``max_lateness_days`` after the event's date.

    There is no lower bound, so events dated after their arrival are on time.
    A NULL instant or arrival date gives False.
    """
    return F.coalesce(lag_days(received, instant, zone) <= F.lit(max_lateness_days), F.lit(False))


def arrival_lag_days(readings: DataFrame, zone: str = "UTC") -> DataFrame:
    """device, timestamp text, received and the signed lag in calendar days."""
    r = with_date_received(readings)
    return r.select(
        "device", "timestamp", "received",
        lag_days("received", parse_instant("timestamp", zone), zone).cast("int").alias("lag_days"),
    )


def reading_month_label(readings: DataFrame, zone: str = "UTC") -> DataFrame:
    """device, timestamp text, received and the event's 'yyyy-MM' month."""
    r = with_date_received(readings)
    return r.select("device", "timestamp", "received",
                    month_label(parse_instant("timestamp", zone), zone).alias("month"))


def month_and_measures(readings: DataFrame, zone: str = "UTC") -> DataFrame:
    """The event's 'yyyy-MM' month and the three measures of each reading."""
    return readings.select(month_label(parse_instant("timestamp", zone), zone).alias("month"), *MEASURES)


def drop_late_readings(readings: DataFrame, max_lateness_days: int = 1, zone: str = "UTC") -> DataFrame:
    """Keep on-time readings unchanged (timestamp still text), repeats included."""
    r = with_date_received(readings)
    return r.filter(on_time("received", parse_instant("timestamp", zone), max_lateness_days, zone))


def _survivor_order(columns: list[str]) -> list[str]:
    """Columns that decide the survivor, most significant first."""
    rest = [c for c in columns if c not in KEY]
    head = [c for c in ("received", *MEASURES) if c in rest]
    return head + [c for c in rest if c not in head]


def keep_one_per_key(parsed: DataFrame) -> DataFrame:
    """One row per (device, timestamp) of readings whose timestamp is already parsed.

    NULL devices compare equal to each other, as do NULL instants.  The row
    kept is the smallest by (received, CO2_level, humidity, temperature, ...).
    """
    order = _survivor_order(parsed.columns)
    best = F.min(F.struct(*order)).alias("_best")
    kept = parsed.groupBy(*KEY).agg(best)
    return kept.select(*[F.col(c) if c in KEY else F.col("_best")[c].alias(c) for c in parsed.columns])


def dedup_readings(readings: DataFrame, zone: str = "UTC") -> DataFrame:
    """One reading per device and parsed instant, late readings included."""
    return keep_one_per_key(parse_reading_time(readings, zone))


def cleanse_readings(readings: DataFrame, max_lateness_days: int = 1, zone: str = "UTC") -> DataFrame:
    """Parse event times, drop unreadable and late readings, keep one per key.

    The lateness filter runs before dedup, so a late resend never displaces an
    on-time copy.  Applying the function to its own output changes nothing.
    """
    parsed = parse_reading_time(readings, zone)
    return keep_one_per_key(parsed.filter(on_time("received", "timestamp", max_lateness_days, zone)))


def classify_readings(readings: DataFrame, max_lateness_days: int = 1, zone: str = "UTC") -> DataFrame:
    """Raw readings plus their parsed instant and a status: unreadable_time, late or on_time."""
    r = with_date_received(readings)
    r = r.select("*", computed_once(parse_instant("timestamp", zone)).alias(INSTANT))
    status = (
        F.when(F.col(INSTANT).isNull(), F.lit("unreadable_time"))
        .when(on_time("received", INSTANT, max_lateness_days, zone), F.lit("on_time"))
        .otherwise(F.lit("late"))
    )
    return r.withColumn("_status", status)


def copies_per_key(classified: DataFrame) -> DataFrame:
    """Per (device, timestamp) of on-time readings: the smallest copy and how many there are.

    Takes the result of :func:`classify_readings`.  ``_best`` holds the columns of the copy
    that :func:`cleanse_readings` keeps, the spelling of its time in ``_text``.
    """
    copy = F.struct(*_copy_columns(classified)).alias("_best")
    timely = classified.filter(F.col("_status") == "on_time").select(F.col("device"), F.col(INSTANT).alias("timestamp"), copy)
    return timely.groupBy(*KEY).agg(F.min("_best").alias("_best"), F.count(F.lit(1)).alias("_copies"))


def _copy_columns(classified: DataFrame) -> list[Column]:
    cols = _survivor_order([c for c in classified.columns if c not in (INSTANT, "_status")])
    return [F.col(c) for c in cols] + [F.col("timestamp").alias("_text")]


def judged_copies(classified: DataFrame) -> DataFrame:
    """Every distinct reading, with the number of its copies and whether one of them is kept.

    Takes the result of :func:`classify_readings`.  ``_copies`` counts the equal rows and
    ``_kept`` is 1 for the reading that :func:`cleanse_readings` keeps for its key, else 0.
    Equal rows are counted before the shuffle, so a reading sent millions of times reaches
    its key as one row; readings that are not on time have no key and are spread.
    Instants come before devices, as they differ sooner in a sort.
    """
    out = [c for c in classified.columns if c not in (INSTANT, "_status")]
    counted = classified.groupBy(INSTANT, "_status", *out).agg(F.count(F.lit(1)).alias("_copies"))
    timely = F.col("_status") == "on_time"
    best_first = Window.partitionBy(INSTANT, "device", F.when(~timely, F.xxhash64(*out))).orderBy(*_survivor_order(out), "timestamp")
    return counted.withColumn("_kept", (timely & (F.row_number().over(best_first) == 1)).cast("int"))


def kept_copies(judged: DataFrame, columns: tuple[str, ...] = READING_COLUMNS) -> DataFrame:
    """The cleansed readings of :func:`judged_copies`."""
    return judged.filter("_kept = 1").select(*[F.col(INSTANT).alias(c) if c == "timestamp" else F.col(c) for c in columns])


def rejected_copies(judged: DataFrame) -> DataFrame:
    """The readings of :func:`judged_copies` that are not kept, each as often as it was sent, with their reason."""
    return _repeated(judged.selectExpr("*", "_copies - _kept AS _spare", "if(_status = 'on_time', 'duplicate', _status) AS reason"),
                     [c for c in judged.columns if c not in (INSTANT, "_status", "_copies", "_kept")])


def _repeated(counted: DataFrame, out: list[str]) -> DataFrame:
    """Each reading and its reason as often as ``_spare`` says; many copies are spread over tasks."""
    parts = counted.filter("_spare > 0").selectExpr("*", f"explode(sequence(0L, (_spare - 1) div {COPIES_AT_ONCE})) AS _part")
    copies = parts.repartition("device", "timestamp", "_part").selectExpr(
        "*", f"explode(sequence(1, least({COPIES_AT_ONCE}, _spare - _part * {COPIES_AT_ONCE}))) AS _copy")
    return copies.select(*out, "reason")


def rejected_given(classified: DataFrame, spare: DataFrame) -> DataFrame:
    """Readings that are not kept, with their reason.

    ``spare`` holds the keys (device, timestamp) with copies to reject.  Of copies equal to
    ``_best`` one is kept; where that is NULL, none is.  Equal copies are counted and written
    out again, so they need no identity, and a copy that fills most of the table is spread
    over tasks.
    """
    out = [c for c in classified.columns if c not in (INSTANT, "_status")]
    dropped = classified.filter(F.col("_status") != "on_time").select(*out, F.col("_status").alias("reason"))
    keys = spare.selectExpr("device AS _device", "timestamp AS _timestamp", "_best AS _kept")
    one_kept = F.struct(*_copy_columns(classified)).eqNullSafe(F.col("_kept"))
    counted = (
        classified.filter("_status = 'on_time'").join(keys, F.expr(f"device <=> _device AND {INSTANT} = _timestamp"))
        .groupBy(*out, one_kept.cast("int").alias("_one_kept")).agg(F.count(F.lit(1)).alias("_sent"))
        .selectExpr("*", "_sent - _one_kept AS _spare", "'duplicate' AS reason")
    )
    return dropped.unionByName(_repeated(counted, out))


def rejected_readings(readings: DataFrame, max_lateness_days: int = 1, zone: str = "UTC") -> DataFrame:
    """Every raw reading that cleansing removes, with the reason.

    reason is 'unreadable_time', 'late', or 'duplicate' for on-time copies
    beyond the one kept for their key.  Each input row is either kept by
    :func:`cleanse_readings` or returned here, exactly once.
    """
    return rejected_copies(judged_copies(classify_readings(readings, max_lateness_days, zone)))


def conflicting_duplicates(readings: DataFrame, max_lateness_days: int = 1, zone: str = "UTC") -> DataFrame:
    """Keys whose on-time copies disagree in a measure.

    copies counts the key's on-time rows and variants its distinct
    (CO2_level, humidity, temperature) triples, NULL equal to NULL.
    """
    parsed = parse_reading_time(readings, zone)
    timely = parsed.filter(on_time("received", "timestamp", max_lateness_days, zone))
    per_variant = timely.groupBy(*KEY, *MEASURES).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_variant.groupBy(*KEY)
        .agg(F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("variants"))
        .filter(F.col("variants") >= 2)
        .select("device", "timestamp", F.col("copies").cast("bigint"), F.col("variants").cast("bigint"))
    )


def ingest_quality_by_arrival_day(readings: DataFrame, max_lateness_days: int = 1,
                                  zone: str = "UTC") -> DataFrame:
    """Per arrival date: raw rows, unreadable times, late, on-time and newly seen keys.

    new_keys counts keys whose earliest on-time copy arrived that day, so the
    new_keys column sums to the cleansed row count and
    raw_rows = unreadable + late + on_time on every row.
    """
    c = classify_readings(readings, max_lateness_days, zone)
    status = F.col("_status")
    per_day = c.groupBy("received").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.when(status == "unreadable_time", 1)).alias("unreadable"),
        F.count(F.when(status == "late", 1)).alias("late"),
        F.count(F.when(status == "on_time", 1)).alias("on_time"),
    )
    first_seen = (
        c.filter(status == "on_time")
        .groupBy("device", INSTANT)
        .agg(F.min("received").alias("_first"))
        .groupBy("_first")
        .agg(F.count(F.lit(1)).alias("new_keys"))
    )
    joined = per_day.join(first_seen, per_day["received"] == first_seen["_first"], "left")
    return joined.select(
        "received", "raw_rows", "unreadable", "late", "on_time",
        F.coalesce(F.col("new_keys"), F.lit(0)).cast("bigint").alias("new_keys"),
    )


def lateness_histogram(readings: DataFrame, zone: str = "UTC") -> DataFrame:
    """Readings per signed arrival lag in calendar days; unreadable times left out."""
    lags = arrival_lag_days(readings, zone).filter(F.col("lag_days").isNotNull())
    return lags.groupBy("lag_days").agg(F.count(F.lit(1)).alias("readings"))


def event_date(instant: Column | str, zone: str = "UTC") -> Column:
    """Calendar date of the event, the partition value of the cleansed table."""
    return local_date(instant, zone)
