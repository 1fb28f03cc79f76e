"""Column functions over landing lines that should each hold one JSON reading."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.schemas import MEASURES, READING_JSON_DDL, READING_TEXT_FIELDS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def reading_from_json(line: Column | str) -> Column:
    """Struct of the five reading fields parsed from one line.

    Measures that are not JSON integers (quoted, fractional) become NULL while
    the other fields keep their values; a line that is not a JSON object
    (banner, truncated text, ``null``, an array) gives a struct of NULLs.
    Unknown fields are ignored and ``\\u`` escapes are decoded.
    """
    return F.from_json(F.when(is_json_object(line), _col(line)), READING_JSON_DDL, {"mode": "PERMISSIVE"})


def json_fields(line: Column | str) -> Column:
    """map<string, variant> of an object's top-level fields; NULL if not an object."""
    return F.try_variant_get(F.try_parse_json(_col(line)), "$", "map<string,variant>")


def is_json_object(line: Column | str) -> Column:
    """True when the line is one complete JSON object (surrounding spaces allowed).

    The line is read as a field of another object, whose next field is only reached
    if the line ends where its own object does.
    """
    c = _col(line)
    whole = F.from_json(F.concat(F.lit('{"line":'), c, F.lit(',"after the line":1}')), "line STRING, `after the line` INT",
                        {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.coalesce(F.ltrim(c).startswith("{") & (whole["after the line"] == 1), F.lit(False))


def field_kind(name: Column, value: Column) -> Column:
    """Classify one top-level field of a reading object.

    Returns 'unexpected_field' for a name outside the five reading fields,
    'wrong_type' for a measure that is neither null nor a 64-bit integer (21.0 is
    none: it reads as NULL), or a device or timestamp that is neither null nor
    text, and NULL when the field is fine.
    """
    vtype = F.schema_of_variant(value)
    is_null = vtype == F.lit("VOID")
    measure_ok = is_null | vtype.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    text_ok = is_null | (vtype == F.lit("STRING"))
    return (
        F.when(name.isin(*MEASURES), F.when(~measure_ok, F.lit("wrong_type")))
        .when(name.isin(*READING_TEXT_FIELDS), F.when(~text_ok, F.lit("wrong_type")))
        .otherwise(F.lit("unexpected_field"))
    )
