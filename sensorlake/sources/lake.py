"""Lake tables: one folder per table, holding numbered versions of its rows.

Layout::

    <table>/_write=<id>/<column>=<value>/<files>   rows of one write, never changed afterwards
    <table>/_versions/<number>                     names the folders that make up a version

Every write puts its rows into a new folder and then adds a version that names it, next to
the folders that it keeps from the version before. The version's file appears under its
name whole or not at all, so a table opened at any moment shows one complete version, and a
write that fails or is stopped leaves the earlier one as it was. Frames read from a table
stay valid while the table is written, as no write touches the files of another.

A table has one writer at a time; of two that start from the same version, the second is
refused. Earlier versions can be read by number until :func:`clean_up` retires them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE = "_write"
VERSIONS = "_versions"
#: Names the first version that can still be read.
RETIRED = "_versions/first_kept"
NULL_VALUE = "__HIVE_DEFAULT_PARTITION__"

#: Folders and files that this process has made; only these are ever removed.
_made: set[str] = set()


class SchemaMismatchError(ValueError):
    """A write was refused because its schema differs from the stored table's."""


class NoSuchVersionError(LookupError):
    """A table was read that was never written, or a version of it that is gone."""


class ConcurrentWriteError(RuntimeError):
    """Another job has written the table since this one began to."""


@dataclass(frozen=True)
class Version:
    """What a table consists of at one number: folders below it, column types, and marks of its writers."""

    number: int
    folders: tuple[str, ...]
    schema: T.StructType
    marks: dict[str, str]


# ---------------------------------------------------------------- files

def _files(spark: SparkSession, path: str):
    """The file system of a path, and the path as it wants it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def _names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if there is no such folder."""
    jvm, (fs, at) = spark.sparkContext._jvm, _files(spark, path)
    if not fs.exists(at):
        return []
    paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(at))
    # One call for all names, as "{<folder>/<name>,<folder>/<name>}"; a slash cannot be part of a name.
    text, folder = jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)[1:-1], f"{fs.makeQualified(at).toString()}/"
    return sorted(text.removeprefix(folder).split(f",{folder}")) if text else []


def _read_text(spark: SparkSession, path: str) -> str:
    fs, at = _files(spark, path)
    stream = fs.open(at)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _put_text(spark: SparkSession, path: str, text: str, replace: bool = False) -> None:
    """Make a small file that is never seen in part; without `replace`, an error if there is one already."""
    jvm, hidden = spark.sparkContext._jvm, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    fs, at = _files(spark, hidden)
    stream = fs.create(at)
    stream.write(bytearray(text.encode()))
    stream.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE if replace else rename.NONE
    target = jvm.org.apache.hadoop.fs.Path(path)
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(at, target, how)
    _made.add(path)


def _is_made(path: str) -> bool:
    return any(path == made or path.startswith(f"{made}/") for made in _made)


def remove_made(spark: SparkSession, path: str) -> None:
    """Remove a file or folder that this process has made; an error for any other."""
    if not _is_made(path):
        raise ValueError(f"{path} was not made by this process")
    fs, at = _files(spark, path)
    fs.delete(at, True)
    _made.discard(path)


# ---------------------------------------------------------------- versions

def latest_version(spark: SparkSession, path: str) -> Version | None:
    """The newest version of a table, or None before the first write."""
    numbers = [int(n) for n in _names(spark, f"{path}/{VERSIONS}") if n.isdigit()]
    return _version(spark, path, max(numbers)) if numbers else None


def _version(spark: SparkSession, path: str, number: int) -> Version:
    found = json.loads(_read_text(spark, f"{path}/{VERSIONS}/{number:012d}"))
    return Version(number, tuple(found["folders"]), T.StructType.fromJson(found["schema"]), found["marks"])


def version_at(spark: SparkSession, path: str, number: int | None = None) -> Version:
    """A version by its number, the newest by default."""
    newest = latest_version(spark, path)
    if newest is None:
        raise NoSuchVersionError(f"{path} holds no table")
    if number is None or number == newest.number:
        return newest
    if not _first_kept(spark, path) <= number < newest.number:
        raise NoSuchVersionError(f"{path} has no version {number}")
    return _version(spark, path, number)


def _first_kept(spark: SparkSession, path: str) -> int:
    return int(_read_text(spark, f"{path}/{RETIRED}")) if path_exists(spark, f"{path}/{RETIRED}") else 1


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, at = _files(spark, path)
    return bool(fs.exists(at))


def partition_value(folder: str, column: str) -> str | None:
    """The value of a partition column in the name of a folder, as text; None for NULL."""
    value = next(p for p in folder.split("/") if p.startswith(f"{column}=")).partition("=")[2]
    return None if value == NULL_VALUE else unquote(value)


def _partition_folders(spark: SparkSession, root: str, name: str, depth: int) -> list[str]:
    """Folders of a write, one for each combination of partition values."""
    if not depth:
        return [name]
    inner = [n for n in _names(spark, f"{root}/{name}") if "=" in n]
    return [f for n in inner for f in _partition_folders(spark, root, f"{name}/{n}", depth - 1)]


def folder_sizes(spark: SparkSession, path: str, folders: Iterable[str]) -> dict[str, tuple[int, int]]:
    """Number of files and bytes in each of a table's folders."""
    found = {}
    for folder in folders:
        fs, at = _files(spark, f"{path}/{folder}")
        summary = fs.getContentSummary(at)
        found[folder] = (summary.getFileCount(), summary.getLength())
    return found


def write_version(df: DataFrame, path: str, before: Version | None, fmt: str = "parquet", partition_by: Sequence[str] = (),
                  keep: Callable[[str], bool] = lambda folder: False, marks: dict[str, str] | None = None) -> Version:
    """Write rows and make a new version of them and of the folders kept from the version before.

    ``before`` is the newest version that the caller knows; if there is a newer one by now,
    the write is refused.  ``marks`` are stored with the version and carried on to later
    ones, so a job can tell whether its rows are in already.
    """
    spark = df.sparkSession
    number = before.number + 1 if before else 1
    name = f"{WRITE}={number}-{uuid.uuid4().hex[:12]}"
    root = f"{path}/{name}"
    _made.add(root)
    try:
        writer = df.write.format(fmt)
        (writer.partitionBy(*partition_by) if partition_by else writer).save(root)
    except BaseException:
        remove_made(spark, root)
        raise
    kept = [f for f in before.folders if keep(f)] if before else []
    new = Version(number, (*kept, *_partition_folders(spark, path, name, len(partition_by))), df.schema,
                  {**(before.marks if before else {}), **(marks or {})})
    target = f"{path}/{VERSIONS}/{number:012d}"
    if path_exists(spark, target):
        raise ConcurrentWriteError(f"{path} already has a version {number}")
    _put_text(spark, target, json.dumps({"folders": new.folders, "schema": new.schema.jsonValue(), "marks": new.marks}))
    return new


def clean_up(spark: SparkSession, path: str, keep: int = 2) -> list[str]:
    """Retire all but the latest ``keep`` versions and free what only they needed.

    Retired versions can no longer be read. Of the folders that no kept version names, those
    that this process wrote are removed. Those of earlier runs are returned, for removal
    with the tools of the storage; so are folders that a stopped write left behind. No other
    job may be writing the table.
    """
    if keep < 1:
        raise ValueError("at least the latest version stays")
    newest = latest_version(spark, path)
    if newest is None:
        return []
    first = max(1, newest.number - keep + 1, _first_kept(spark, path))
    numbers = [int(n) for n in _names(spark, f"{path}/{VERSIONS}") if n.isdigit()]
    needed = {f for n in numbers if n >= first for f in _version(spark, path, n).folders}
    retired = {f for n in numbers if n < first for f in _version(spark, path, n).folders}
    _put_text(spark, f"{path}/{RETIRED}", str(first), replace=True)
    in_use = {f.split("/")[0] for f in needed}
    unneeded = [n for n in _names(spark, path) if n.startswith(f"{WRITE}=") and n not in in_use]
    unneeded += sorted(f for f in retired - needed if f.split("/")[0] in in_use)
    unneeded += [f"{VERSIONS}/{n:012d}" for n in numbers if n < first]
    left = []
    for name in unneeded:
        if _is_made(f"{path}/{name}"):
            remove_made(spark, f"{path}/{name}")
        else:
            left.append(f"{path}/{name}")
    return left


# ---------------------------------------------------------------- reads

def no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A frame that the optimizer knows to be empty, so that it drops joins and unions with it."""
    return spark.range(0).where("false").select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_folders(spark: SparkSession, path: str, folders: Sequence[str], schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """The rows in some folders of a table."""
    if not folders:
        return no_rows(spark, schema)
    rows = spark.read.format(fmt).schema(schema).option("basePath", path).load([f"{path}/{f}" for f in folders])
    return rows.select(*[f"`{n}`" for n in schema.names])


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema: T.StructType | None = None,
               version: int | None = None) -> DataFrame:
    """The rows of a stored table, of its latest version or of the one with the given number.

    Columns have their stored types, or those of ``schema``; a text partition value such as
    '007' stays text.
    """
    found = version_at(spark, path, version)
    return read_folders(spark, path, found.folders, schema or found.schema, fmt)


def read_partitions(spark: SparkSession, path: str, found: Version | None, column: str, values: Iterable[str | None],
                    schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Rows of the given partitions of a version; only their folders are listed and read.

    Without such partitions, or before the first version, there are no rows.
    """
    wanted = set(values)
    folders = [f for f in found.folders if partition_value(f, column) in wanted] if found else []
    return read_folders(spark, path, folders, schema, fmt)


def changed_folders(old: Version, new: Version) -> tuple[list[str], list[str]]:
    """Folders that a table has gained and lost between two versions.

    A rewritten partition is in both lists.
    """
    before, after = set(old.folders), set(new.folders)
    return [f for f in new.folders if f not in before], [f for f in old.folders if f not in after]


# ---------------------------------------------------------------- writes

def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = (),
                    marks: dict[str, str] | None = None) -> Version:
    """Replace every row, every partition and the schema of a table, all or nothing."""
    return write_version(df, path, latest_version(df.sparkSession, path), fmt, partition_by, marks=marks)


def append_rows(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = (),
                marks: dict[str, str] | None = None) -> Version:
    """Add rows to a table; its files stay as they are."""
    before = latest_version(df.sparkSession, path)
    _refuse_other_schema(df, before, path)
    return write_version(df, path, before, fmt, partition_by, lambda folder: True, marks)


def replace_partitions(df: DataFrame, path: str, before: Version | None, column: str, values: Iterable[str | None],
                       fmt: str = "parquet", marks: dict[str, str] | None = None) -> Version:
    """Remove some partitions of a table and add rows, in one step; all others stay.

    ``before`` is the version that the caller chose its rows by, as in :func:`write_version`.
    """
    _refuse_other_schema(df, before, path)
    gone = set(values)
    return write_version(df, path, before, fmt, [column], lambda folder: partition_value(folder, column) not in gone, marks)


def schema_differences(stored: T.StructType, incoming: T.StructType) -> list[str]:
    """Human-readable differences between two schemas, by column name and type."""
    old = {f.name: f.dataType for f in stored.fields}
    new = {f.name: f.dataType for f in incoming.fields}
    diffs = [f"new column {n} {t.simpleString()}" for n, t in new.items() if n not in old]
    diffs += [f"missing column {n} {t.simpleString()}" for n, t in old.items() if n not in new]
    diffs += [
        f"column {n} is {old[n].simpleString()} in the table but {t.simpleString()} in the new rows"
        for n, t in new.items() if n in old and old[n] != t
    ]
    return diffs


def _refuse_other_schema(df: DataFrame, stored: Version | None, path: str) -> None:
    diffs = schema_differences(stored.schema, df.schema) if stored else []
    if diffs:
        raise SchemaMismatchError(f"refusing to write into {path}: " + "; ".join(diffs))


def overwrite_keeping_schema(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> Version:
    """Replace the rows of a table only if the new rows have the stored schema.

    Raises :class:`SchemaMismatchError` naming every difference and leaves the
    table untouched.  The comparison is made before anything is written.
    """
    before = latest_version(df.sparkSession, path)
    _refuse_other_schema(df, before, path)
    return write_version(df, path, before, fmt, partition_by)


# ---------------------------------------------------------------- scratch copies

def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, made current for ``checkpoint()``."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame, fmt: str = "parquet") -> tuple[DataFrame, str]:
    """Write ``df`` once under the checkpoint folder; return (frame reading it, folder).

    Several writes can then use the rows without computing them again, and a lost executor
    re-reads the copy.  The caller removes the folder with :func:`remove_made`.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_dir(spark).rstrip('/')}/materialized-{uuid.uuid4().hex}"
    _made.add(folder)
    df.write.format(fmt).mode("errorifexists").save(folder)
    return spark.read.format(fmt).schema(df.schema).load(folder), folder
