"""Operators over landing lines: one row per line of a JSON Lines landing file.

A lines frame has at least ``received`` (arrival date) and ``line`` (the text
without its newline); frames read from landing files also carry ``file`` and
``line_no``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.json_lines import field_kind, is_json_object, json_fields, reading_from_json
from sensorlake.schemas import READING_COLUMNS


def readings_from_lines(lines: DataFrame) -> DataFrame:
    """Raw readings, one per non-empty line, in the stored column order.

    device and timestamp are kept as text exactly as sent, a measure that is
    not a JSON integer is NULL, other fields are ignored, and a line that is
    not a JSON object yields five NULLs.  Nothing is dropped but empty lines.
    """
    r = reading_from_json("line").alias("_r")
    parsed = lines.filter(F.length("line") > 0).select(r, "received")
    return parsed.select(*[F.col(f"_r.{c}") for c in READING_COLUMNS[:-1]], "received")


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines that are not one complete JSON object, columns unchanged.

    Truncated objects, banners, NUL bytes, ``null`` and arrays are malformed;
    objects with odd fields or values are not.
    """
    cols = [c for c in ("received", "file", "line_no", "line") if c in lines.columns]
    return lines.filter((F.length("line") > 0) & ~is_json_object("line")).select(*cols)


def landing_schema_drift(lines: DataFrame) -> DataFrame:
    """Per arrival date, lines showing an unexpected field or a wrongly typed value.

    kind is 'unexpected_field' for a field outside the five reading fields and
    'wrong_type' for a measure that is not an integer or a device or timestamp
    that is not text (JSON null is fine everywhere).  Repeated lines count each
    time.
    """
    objects = lines.filter(is_json_object("line")).select("received", json_fields("line").alias("_fields"))
    fields = objects.select("received", F.explode("_fields").alias("field", "_value"))
    kinds = fields.select("received", "field", field_kind(F.col("field"), F.col("_value")).alias("kind"))
    return (
        kinds.filter(F.col("kind").isNotNull())
        .groupBy("received", "field", "kind")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
