"""Settings shared by the jobs: where tables live, their names and the rules."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LakeSettings:
    """Table locations and cleansing rules.

    ``lake_path`` is the folder holding one sub-folder per table (see :mod:`sensorlake.sources.lake`).  Table names
    drive both reads and writes.  ``zone`` is the time zone of event dates and
    months, and of timestamps written without a zone.  ``files_kept_for`` covers how
    long files stay in the landing zone; streams skip files that are older than the
    newest one by more.
    """

    lake_path: str
    table_format: str = "parquet"
    registry_table: str = "raw_devices"
    registry_history_table: str = "raw_devices_history"
    raw_table: str = "raw_data_devices"
    cleansed_table: str = "cleansed_data_devices"
    rejected_table: str = "rejected_data_devices"
    malformed_table: str = "malformed_landing_lines"
    area_report_table: str = "averages_data_per_area"
    month_report_table: str = "averages_data_per_month"
    sums_table: str = "monthly_measure_sums"
    registry_partition_column: str = "area"
    max_lateness_days: int = 1
    zone: str = "UTC"
    files_kept_for: str = "36500d"

    def __post_init__(self) -> None:
        if not self.lake_path:
            raise ValueError("lake_path must be set")
        if self.max_lateness_days < 0:
            raise ValueError("max_lateness_days must be >= 0")
        if self.table_format not in ("parquet", "orc"):
            raise ValueError("tables are files of Parquet or ORC")
        if len(set(self.tables)) != len(self.tables):
            raise ValueError("table names must differ")

    @property
    def tables(self) -> tuple[str, ...]:
        return (self.registry_table, self.registry_history_table, self.raw_table, self.cleansed_table,
                self.rejected_table, self.malformed_table, self.area_report_table, self.month_report_table,
                self.sums_table)

    def path(self, table: str) -> str:
        return f"{self.lake_path.rstrip('/')}/{table}"
