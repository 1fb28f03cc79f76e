"""Readers of the landing zone.

Layout::

    <landing>/devices/*.csv                      device registry, with a header
    <landing>/data/received=YYYY-MM-DD/<file>    JSON Lines readings per arrival date

Readers take the folder paths as arguments.  Schemas are declared, so there
is no inference pass over the data and a registry code such as 000102 stays
text.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from sensorlake.operators.landing import readings_from_lines
from sensorlake.schemas import REGISTRY_SCHEMA

# CSV dialect of registry files: comma separated, double quotes, quotes inside
# a value doubled, no trimming of spaces.  An unquoted empty field is NULL and
# a quoted empty field ("") is the empty string; the explicit null marker is a
# lone NUL character so that "" is not also read as NULL.
REGISTRY_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
    "multiLine": "true",
    "nullValue": "\u0000",
}

ARRIVAL_FOLDER = "received"


def read_registry_csv(spark: SparkSession, path: str, cache: bool = False, all_columns: bool = False) -> DataFrame:
    """Registry rows from one CSV file or a folder of them; every column is text.

    Columns go by their names in the header, whatever their order; a missing one is
    NULL. With ``all_columns`` the file's further columns follow. Quoted values may
    hold line breaks.

    Empty unquoted fields read as NULL and quoted empty fields as ''; commas
    and quotes inside quoted values survive.  With ``cache`` the rows are kept
    (memory, spilling to disk) for reuse by several jobs of one session; the
    rows themselves are unchanged.  Each file of a folder goes by its own header.
    """
    found = spark.read.options(**REGISTRY_CSV_OPTIONS).csv(path)
    files = found.inputFiles()
    if len(files) > 1:
        apart = [spark.read.options(**REGISTRY_CSV_OPTIONS).csv(unquote(f)) for f in sorted(files)]
        found = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), apart)
    known = [F.col(f"`{n}`") if n in found.columns else F.lit(None).cast("string").alias(n) for n in REGISTRY_SCHEMA.names]
    further = [F.col(f"`{n}`") for n in found.columns if n not in REGISTRY_SCHEMA.names] if all_columns else []
    df = found.select(*known, *further)
    return df.persist(StorageLevel.MEMORY_AND_DISK) if cache else df


def _arrival_glob(data_path: str) -> str:
    return f"{data_path.rstrip('/')}/{ARRIVAL_FOLDER}=*/*.json"


def _has_files(spark: SparkSession, glob: str) -> bool:
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(glob)
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern)
    return found is not None and len(found) > 0


def read_landing_text(spark: SparkSession, data_path: str) -> DataFrame:
    """(line, received) for every line of every arrival-dated landing file.

    received comes from the ``received=YYYY-MM-DD`` folder name through
    partition discovery.  Files are split across tasks like any text source.
    A landing zone without files gives no rows.

    Spark is given the folders, which it lists with one call each; every path
    that is given by itself costs calls of its own before reading starts.  Files
    in folders below an arrival folder are not part of the landing zone.
    """
    if not _has_files(spark, _arrival_glob(data_path)):
        return spark.createDataFrame([], f"line STRING, {ARRIVAL_FOLDER} DATE")
    folder = F.substring_index(F.substring_index("_metadata.file_path", "/", -2), "/", 1)
    return (
        spark.read.schema(f"value STRING, {ARRIVAL_FOLDER} DATE")
        .options(basePath=data_path, pathGlobFilter="*.json")
        .text(_arrival_glob(data_path).rpartition("/")[0], lineSep="\n")
        .filter(folder.startswith(f"{ARRIVAL_FOLDER}="))
        .withColumnRenamed("value", "line")
    )


def read_landing_readings(spark: SparkSession, data_path: str) -> DataFrame:
    """All landing files as raw readings: one row per non-empty line.

    Columns CO2_level, device, humidity, temperature, timestamp (text as sent)
    and received (from the folder name).  Late, repeated and malformed lines
    are all kept: this is what the raw archive stores.
    """
    return readings_from_lines(read_landing_text(spark, data_path))


def read_landing_lines(spark: SparkSession, data_path: str) -> DataFrame:
    """(received, file, line_no, line) for every line of every landing file.

    Files are read as splittable text, so a file of any size is spread over
    tasks.  A line's number is its position within its split plus the number
    of lines in the earlier splits of the same file: positions come from
    ``monotonically_increasing_id`` (consecutive within a task, and a split's
    lines are contiguous in its task), split sizes from a small aggregate per
    (file, split), and running totals from a window over each file's splits.
    Both uses of the ids read the same file listing, so they see the same ids.
    """
    if not _has_files(spark, _arrival_glob(data_path)):
        return spark.createDataFrame([], f"{ARRIVAL_FOLDER} DATE, file STRING, line_no BIGINT, line STRING")
    lines = (
        read_landing_text(spark, data_path)
        .select(
            ARRIVAL_FOLDER,
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_name").alias("file"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_pos"),
            "line",
        )
    )
    splits = lines.groupBy("_path", "_split").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = lines.join(splits.select("_path", "_split", "_first", "_before"), ["_path", "_split"])
    return numbered.select(
        ARRIVAL_FOLDER, "file",
        (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def detect_landing_format(spark: SparkSession, path: str) -> str:
    """'registry_csv' or 'readings_json' for a landing file or folder.

    The file extension decides when there is one; otherwise the first
    non-empty line is inspected: a JSON Lines file starts with '{'.
    """
    lowered = path.rstrip("/").lower()
    if lowered.endswith(".csv") or lowered.endswith("/devices"):
        return "registry_csv"
    if lowered.endswith(".json") or lowered.endswith(".jsonl") or lowered.endswith("/data"):
        return "readings_json"
    first = (
        spark.read.text(path)
        .filter(F.length(F.trim("value")) > 0)
        .select(F.substring(F.ltrim("value"), 1, 1).alias("c"))
        .limit(1)
        .collect()
    )
    if first and first[0]["c"] in ("{", "["):
        return "readings_json"
    return "registry_csv"


def read_landing(spark: SparkSession, path: str) -> tuple[str, DataFrame]:
    """Read a landing path as whichever kind it holds: (kind, frame).

    A registry CSV gives the four text columns; a readings folder (holding
    ``received=`` subfolders) gives the raw readings of all its files; a single
    JSON Lines file gives its readings with a NULL arrival date unless the file
    sits in a ``received=`` folder.
    """
    kind = detect_landing_format(spark, path)
    if kind == "registry_csv":
        return kind, read_registry_csv(spark, path)
    if path_is_arrival_root(spark, path):
        return kind, read_landing_readings(spark, path)
    lines = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.regexp_extract(F.col("_metadata.file_path"), r"received=(\d{4}-\d{2}-\d{2})", 1)
        .try_cast("date").alias(ARRIVAL_FOLDER),
    )
    return kind, readings_from_lines(lines)


def path_is_arrival_root(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder holding ``received=...`` subfolders."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath) or not fs.getFileStatus(hpath).isDirectory():
        return False
    return any(s.getPath().getName().startswith(f"{ARRIVAL_FOLDER}=") for s in fs.listStatus(hpath))
