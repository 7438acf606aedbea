"""Filtered reads of the snapshot log, with day partition pruning."""

import json
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.times import utc_day
from kerbline.sources.filesystem import Folder
from kerbline.sources.tables import Table, format_version_folder

_SPANS_FILE = "_SPANS"


@dataclass(frozen=True)
class UnpartitionedLog:
    """A log without day partitions. Data skipping relies on Parquet statistics alone."""

    rows: DataFrame

    def read(self) -> DataFrame:
        """Read all rows."""
        return self.rows

    def read_newest(self) -> DataFrame:
        """Read all rows, since there are no partitions to narrow the search for the latest."""
        return self.rows

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read rows whose UTC snapshot date is in `days`."""
        return self.rows.where(utc_day("snapshot_ts").isin(list(days)))

    def read_since(self, start_ts: datetime | None) -> DataFrame:
        """Read rows with `snapshot_ts` at or after `start_ts`, or all rows if it is None."""
        return (
            self.rows
            if start_ts is None
            else self.rows.where(F.col("snapshot_ts") >= start_ts)
        )

    def read_snapshots(self, first_id: str | None, last_id: str | None) -> DataFrame:
        """Read rows in an inclusive snapshot ID range, or no rows if the bounds are None."""
        snapshot_id = F.col("snapshot_id")
        in_range = (
            snapshot_id == first_id
            if first_id == last_id
            else snapshot_id.between(first_id, last_id)
        )
        return self.rows.where(in_range)

    def read_updated_since(self, start_ts: datetime) -> DataFrame:
        """Read rows whose source record was updated at or after `start_ts`."""
        return self.rows.where(F.col("source_updated_at") >= start_ts)


class _PartitionStats(NamedTuple):
    """A day partition's min and max snapshot IDs and latest update date ("" if there is none)."""

    first_id: str
    last_id: str
    last_update: str


class StoredLog(Table):
    """A log table partitioned by snapshot day, with the same read API as `UnpartitionedLog`.

    A snapshot can span several partitions, and an update can appear in any of them. Each write
    therefore records cumulative ID and update date bounds per partition for use in pruning.
    """

    def read_snapshots(self, first_id: str | None, last_id: str | None) -> DataFrame:
        """Read rows in an inclusive snapshot ID range, or no rows if the bounds are None."""

        def overlaps(stats: _PartitionStats) -> bool:
            return (
                first_id is not None
                and first_id <= stats.last_id
                and stats.first_id <= last_id
            )

        pruned_log = self._read_where(
            overlaps, lambda origin: origin.read_snapshots(first_id, last_id)
        )
        return pruned_log.read_snapshots(first_id, last_id)

    def read_updated_since(self, start_ts: datetime) -> DataFrame:
        """Read rows whose source record was updated at or after `start_ts`."""
        pruned_log = self._read_where(
            lambda stats: stats.last_update >= str(start_ts.date()),
            lambda origin: origin.read_updated_since(start_ts),
        )
        return pruned_log.read_updated_since(start_ts)

    def _read_where(
        self,
        predicate: Callable[[_PartitionStats], bool],
        read_origin: Callable[["StoredLog"], DataFrame],
    ) -> UnpartitionedLog:
        manifest = self._content()
        days = [
            day
            for day, stats in self._spans(manifest.version).items()
            if predicate(stats)
        ]
        return UnpartitionedLog(self._read(manifest, days, read_origin))

    def _spans(self, version: int) -> dict[str, _PartitionStats]:
        text = (
            self._folder.read_text(f"{format_version_folder(version)}/{_SPANS_FILE}")
            if version
            else "{}"
        )
        return {day: _PartitionStats(*stats) for day, stats in json.loads(text).items()}

    def _save(self, rows: DataFrame, staging_dir: Folder, name: str) -> None:
        super()._save(rows, staging_dir, name)
        written_df = self.spark.read.schema(self.layout.schema).parquet(
            f"{staging_dir.path}/{name}"
        )
        last_update = F.coalesce(
            utc_day(F.max("source_updated_at")).cast("string"), F.lit("")
        )
        by_day = written_df.groupBy(utc_day("snapshot_ts").cast("string"))
        stats_df = by_day.agg(
            F.min("snapshot_id"), F.max("snapshot_id"), last_update
        ).dropna()
        stats_by_day = self._spans(self.version())
        for day, *stats in stats_df.collect():
            first_ids, last_ids, update_dates = zip(stats, stats_by_day.get(day, stats))
            stats_by_day[day] = _PartitionStats(
                min(first_ids), max(last_ids), max(update_dates)
            )
        staging_dir.write_text(_SPANS_FILE, json.dumps(stats_by_day))


Log = UnpartitionedLog | StoredLog


def as_log(log: DataFrame | Log) -> Log:
    """Wrap a DataFrame in an `UnpartitionedLog`, or return an existing `Log` unchanged."""
    return UnpartitionedLog(log) if isinstance(log, DataFrame) else log
