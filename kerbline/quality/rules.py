"""Data quality rules by table name, shared by the check suite and the detail reports."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Columns that must not be null.
REQUIRED_COLUMNS = {
    "bronze_incidents": ("snapshot_id", "incident_id", "source_updated_at"),
    "silver_incidents": ("incident_id", "source_updated_at"),
    "dim_incident": ("incident_id",),
    "dim_incident_history": ("incident_id", "valid_from", "is_current"),
    "dim_location": ("location_key", "quadrant"),
    "fact_incident": ("incident_id",),
    "fact_incident_snapshot": ("snapshot_id", "incident_id", "location_key"),
    "fact_snapshot_enriched": (
        "snapshot_id",
        "incident_id",
        "snapshot_ts",
        "used_current_fallback",
        "incident_info_asof",
        "description_asof",
    ),
    "run_log": (
        "snapshot_id",
        "snapshot_ts",
        "run_type",
        "query_name",
        "rows_loaded",
        "max_source_updated_at",
    ),
}

# Single-column unique keys.
UNIQUE_COLUMNS = {
    "silver_incidents": "incident_id",
    "dim_incident": "incident_id",
    "dim_location": "location_key",
    "run_log": "snapshot_id",
}

# Composite unique keys that define each table's grain.
GRAINS = {
    "fact_snapshot_enriched": ("incident_id", "snapshot_id"),
    "dim_incident_history": ("incident_id", "valid_from"),
}

# Each entry is (fact table, foreign key column, referenced dimension).
FOREIGN_KEYS = (
    ("fact_incident", "incident_id", "dim_incident"),
    ("fact_incident_snapshot", "incident_id", "dim_incident"),
    ("fact_incident_snapshot", "location_key", "dim_location"),
)

# Maximum fraction of facts with no matching version, and maximum age of the latest snapshot.
MAX_FALLBACK_SHARE = 0.05
MAX_AGE = timedelta(hours=36)


def lacks_attributes() -> Column:
    """Flag enriched facts whose location text or description is still null after the fallback."""
    return F.isnull("incident_info_asof") | F.isnull("description_asof")


def fallback_share() -> Column:
    """Aggregate: fraction of enriched facts with no matching version. Null for an empty table."""
    return F.try_divide(F.count_if("used_current_fallback"), F.count("*"))


def is_fallback_within_limit(threshold: float = MAX_FALLBACK_SHARE) -> Column:
    """Aggregate: true if the fallback rate is at most `threshold`. An empty table passes."""
    return F.coalesce(fallback_share() <= threshold, F.lit(True))


def count_recent_rows(now: datetime, max_age: timedelta = MAX_AGE) -> Column:
    """Aggregate: number of rows whose snapshot is no older than `max_age`."""
    return F.count_if(F.col("snapshot_ts") >= now - max_age)


def is_fresh(now: datetime, max_age: timedelta = MAX_AGE) -> Column:
    """Aggregate: true if any row is recent. An empty table passes because it has no stale data."""
    return (count_recent_rows(now, max_age) > 0) | (F.count("*") == 0)
