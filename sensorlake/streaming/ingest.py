"""Continuous ingest of landing files with Structured Streaming.

New files under ``<data>/received=YYYY-MM-DD/`` are read by the file stream source.  Each
micro-batch is archived raw, in the same archive that the batch jobs use, then its on-time
readings are merged into the cleansed table
(:func:`sensorlake.plans.incremental.merge_into_cleansed`) and, if asked for, both reports
are brought up to date from what that table gained.

There is no watermark and no streaming state: the cleansed table is the state, so an event
dated in the future or arriving very late never makes an on-time reading disappear, and
nothing grows in memory.  The archive names the last batch that it holds in the same step
that adds the batch, merging twice changes nothing, and the reports name the version of the
cleansed table that they count; so a batch that is repeated after a failure is archived and
counted once.
"""

from __future__ import annotations


from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorlake.operators.landing import readings_from_lines
from sensorlake.plans.incremental import merge_into_cleansed
from sensorlake.plans.jobs import ARRIVAL
from sensorlake.plans.reports import refresh_reports
from sensorlake.settings import LakeSettings
from sensorlake.sources.lake import append_rows, latest_version


def landing_stream(spark: SparkSession, data_path: str, max_files_per_trigger: int | None = None,
                   files_kept_for: str = LakeSettings.files_kept_for) -> DataFrame:
    """Streaming raw readings of landing files as they appear, one row per non-empty line.

    ``files_kept_for`` must cover how long files stay in the landing zone: the source
    skips files that are older than the newest one by more.
    """
    reader = (
        spark.readStream.format("text")
        .schema("value STRING, received DATE")
        .option("basePath", data_path)
        .option("lineSep", "\n")
        .option("maxFileAge", files_kept_for)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.load(f"{data_path.rstrip('/')}/received=*/*.json").withColumnRenamed("value", "line")
    return readings_from_lines(lines)


def archive_batch(batch: DataFrame, batch_id: int, stream: str, settings: LakeSettings) -> None:
    """Append a micro-batch to the raw archive, unless the archive holds it already."""
    path, mark = settings.path(settings.raw_table), f"stream {stream}"
    stored = latest_version(batch.sparkSession, path)
    if stored is None or int(stored.marks.get(mark, -1)) < batch_id:
        append_rows(batch, path, settings.table_format, [ARRIVAL], {mark: str(batch_id)})


def start_cleanse_stream(
    spark: SparkSession,
    data_path: str,
    settings: LakeSettings,
    checkpoint_location: str,
    publish_reports: bool = False,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start archiving and cleansing landing files as they arrive.

    With ``available_now`` the query takes in what is there and stops; otherwise it keeps
    running, by default as fast as it can.  ``checkpoint_location`` names the stream, so it
    must stay the same between runs.  Reports need the registry table loaded first; the
    stream reads it and never changes it.  The quarantine of a date is written once its
    files are complete, with :func:`sensorlake.plans.incremental.quarantine_arrival_days`.
    """
    if publish_reports and latest_version(spark, settings.path(settings.registry_table)) is None:
        raise RuntimeError("load the device registry before publishing reports from a stream")
    stream = checkpoint_location.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            archive_batch(batch, batch_id, stream, settings)
            merge_into_cleansed(spark, batch, settings)
        finally:
            batch.unpersist()
        if publish_reports:
            refresh_reports(spark, settings)

    writer = (
        landing_stream(spark, data_path, max_files_per_trigger, settings.files_kept_for)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_location)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
