"""The current-state table: one row per incident, where older data never overwrites newer data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline import schemas
from kerbline.operators.ranking import first_per_key, descending_order

KEY = ["incident_id"]
# Columns that order an incident's rows by recency. Versions are compared as strings.
RECENCY_COLUMNS = (
    "source_updated_at",
    "snapshot_ts",
    "source_version",
    "source_row_id",
    "snapshot_id",
)
LOCATION_COLUMNS = ("quadrant", "longitude", "latitude")
# Break remaining ties on row content so that results do not depend on input order.
_RANKING_COLUMNS = tuple(
    dict.fromkeys([*RECENCY_COLUMNS, *LOCATION_COLUMNS, *schemas.RECORD_COLUMNS[1:]])
)

_LAST_SNAPSHOT_RENAMES = {name: f"last_{name}" for name in schemas.SNAPSHOT_COLUMNS}


def to_merge_candidates(log: DataFrame) -> DataFrame:
    """Project log rows to the current table's schema, prefixing snapshot columns with `last_`."""
    return log.select(
        *schemas.RECORD_COLUMNS, *_LAST_SNAPSHOT_RENAMES
    ).withColumnsRenamed(_LAST_SNAPSHOT_RENAMES)


def get_latest_rows(log: DataFrame) -> DataFrame:
    """Return the latest log row for each incident as a merge candidate."""
    return to_merge_candidates(
        first_per_key(log, KEY, descending_order(*_RANKING_COLUMNS))
    )


def get_latest_per_snapshot(log: DataFrame) -> DataFrame:
    """Return the latest row per snapshot and incident, with the group size as `rows_seen`."""
    grain = ["snapshot_id", *KEY]
    row_struct = F.struct(
        *dict.fromkeys(
            name for name in [*_RANKING_COLUMNS, *log.columns] if name not in grain
        )
    )
    return (
        log.groupBy(*grain)
        .agg(F.max(row_struct).alias("_row"), F.count("*").alias("rows_seen"))
        .select(*grain, "_row.*", "rows_seen")
        .select(*log.columns, "rows_seen")
    )


def reduce_merge_candidates(
    log: DataFrame, merged_by: str = "snapshot_ts"
) -> DataFrame:
    """Reduce snapshots to one merge candidate per incident, equivalent to merging them in order.

    Snapshots are ordered by the timestamp column `merged_by`, then by id. The surviving row can
    be determined up front. Among rows with a `source_updated_at`, it is the latest one, taken
    from the first snapshot that contains it, since a tie does not trigger an update. If that
    column is always null, each snapshot overwrites the previous one, so the last one's row wins.
    """
    merge_order = F.struct(merged_by, "snapshot_id")
    dedup_order = [
        F.desc_nulls_last("source_updated_at"),
        F.when(F.isnull("source_updated_at"), merge_order).desc(),
        F.desc("snapshot_ts"),
        F.asc(merged_by),
        F.asc("snapshot_id"),
        *descending_order(*_RANKING_COLUMNS),
    ]
    return to_merge_candidates(first_per_key(log, KEY, dedup_order))


def is_update() -> Column:
    """Return the snapshot merge condition: whether the `incoming` row replaces the `stored` one.

    A stored row with a null `source_updated_at` is always replaced. Otherwise the incoming row
    needs a later `source_updated_at`, or an equal one from a later snapshot.
    """
    stored_ts = F.col("stored.source_updated_at")
    incoming_ts = F.col("incoming.source_updated_at")
    is_later_snapshot = F.col("incoming.last_snapshot_ts") > F.col(
        "stored.last_snapshot_ts"
    )
    return F.when(incoming_ts == stored_ts, is_later_snapshot).otherwise(
        stored_ts.isNull() | (incoming_ts > stored_ts)
    )


def is_newer() -> Column:
    """Return the merge condition for out-of-order rows, ranked as in `get_latest_rows`."""

    def build_sort_key(alias: str) -> Column:
        return F.struct(
            *(
                f"{alias}.{_LAST_SNAPSHOT_RENAMES.get(name, name)}"
                for name in _RANKING_COLUMNS
            )
        )

    return build_sort_key("incoming") > build_sort_key("stored")
