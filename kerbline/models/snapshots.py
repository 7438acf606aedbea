"""Snapshots: the lineage metadata that an ingestion run adds to the rows it appends to the log."""

import secrets
import string
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.clock import to_utc
from kerbline.errors import EmptyLog
from kerbline.models.records import TYPED
from kerbline.operators.ranking import descending_order
from kerbline.sources.snapshot_log import Log, as_log
from kerbline.sources.values import compute_aggregates

_SUFFIX_ALPHABET = string.ascii_lowercase + string.digits
_SUFFIX_LENGTH = 6


class RunKind(NamedTuple):
    """The run type and query name that label an ingestion run."""

    run_type: str
    query_name: str


PULL = RunKind("daily", "incremental")
BACKFILL = RunKind("monthly", "backfill")


@dataclass(frozen=True)
class Snapshot:
    """The ID, start time and labels of an ingestion run."""

    snapshot_id: str
    snapshot_ts: datetime
    run_type: str
    query_name: str

    @classmethod
    def draw(cls, kind: RunKind, started_at: datetime | None = None) -> "Snapshot":
        """Create a snapshot with a time-sortable ID. A random suffix avoids same-second collisions."""
        started_at = to_utc(started_at)
        suffix = "".join(
            secrets.choice(_SUFFIX_ALPHABET) for _ in range(_SUFFIX_LENGTH)
        )
        return cls(
            "_".join([f"{started_at:%Y%m%d%H%M%S}", *kind, suffix]), started_at, *kind
        )

    def stamp(self, validated: DataFrame, *extra_columns: str) -> DataFrame:
        """Convert validated records to log rows of this snapshot, with `extra_columns` first."""
        lineage = [F.lit(value).alias(name) for name, value in vars(self).items()]
        return validated.select(*extra_columns, *lineage, f"{TYPED}.*")


def get_latest_snapshot(log: DataFrame) -> DataFrame:
    """Return the ID and start time of the latest snapshot, or no rows if the log is empty."""
    order = descending_order("snapshot_ts", "snapshot_id")
    return log.select("snapshot_id", "snapshot_ts").orderBy(*order).limit(1)


def get_latest_snapshot_id(log: DataFrame) -> str:
    """Return the ID of the latest snapshot. Raises `EmptyLog` if there is none."""
    latest = get_latest_snapshot(log).first()
    if latest is None:
        raise EmptyLog("The log holds no snapshot.")
    return latest.snapshot_id


def get_snapshot_rows(
    log: DataFrame | Log, snapshot_id: str | None = None
) -> DataFrame:
    """Return the rows of one snapshot, defaulting to the latest."""
    log = as_log(log)
    target_id = (
        get_latest_snapshot_id(log.read_newest())
        if snapshot_id is None
        else snapshot_id
    )
    return log.read_snapshots(target_id, target_id)


def prune_to_snapshot_range(log: Log, snapshot_refs: DataFrame) -> DataFrame:
    """Prune the log to an ID range that fully covers every snapshot in `snapshot_refs`.

    IDs are prefixed with the run's timestamp, so for recent snapshots this is a narrow range
    spanning a few days.
    """
    id_range = compute_aggregates(
        snapshot_refs, low=F.min("snapshot_id"), high=F.max("snapshot_id")
    )
    return log.read_snapshots(id_range.low, id_range.high)


def turn() -> Column:
    """Return a per-snapshot aggregate expression that sorts snapshots in merge order."""
    return F.struct(F.max("snapshot_ts").alias("snapshot_ts"), "snapshot_id").alias(
        "turn"
    )
