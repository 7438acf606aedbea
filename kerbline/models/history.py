"""Incident version history: versions and validity periods derived from the snapshot log."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline import schemas
from kerbline.functions.text import concat_true_flags, strip
from kerbline.models.staging import stage
from kerbline.operators.hot_keys import HotKeys
from kerbline.operators.ranking import first_per_key, descending_order
from kerbline.operators.scd2 import close_periods, detect_version_starts
from kerbline.operators.timeline import Timeline

KEY = ["incident_id"]
UPDATED_AT = "source_updated_at"
# Attributes tracked for changes in the SCD Type 2 history.
TRACKED_COLUMNS = ("incident_info", "description")
# Deduplication order for repeated deliveries of a version: the highest values are kept.
DELIVERY_COLUMNS = ("snapshot_ts", "snapshot_id", "source_row_id", "source_version")
# Log columns required to build the history.
SOURCE_COLUMNS = (*KEY, UPDATED_AT, *TRACKED_COLUMNS, *DELIVERY_COLUMNS)


def drop_undated(log: DataFrame) -> DataFrame:
    """Drop rows with a null update time, which cannot be assigned to a version."""
    return log.where(F.isnotnull(UPDATED_AT))


def deduplicate_versions(log: DataFrame) -> DataFrame:
    """Keep only the latest delivery for each incident and update time."""
    return first_per_key(
        drop_undated(log), [*KEY, UPDATED_AT], _latest_delivery_order(log)
    )


def build_version_timeline(log: DataFrame, hot_keys: HotKeys | None = None) -> Timeline:
    """Build a timeline of the rows from `deduplicate_versions`, ordered by update time."""
    return Timeline.of(
        drop_undated(log), KEY, UPDATED_AT, _latest_delivery_order(log), hot_keys
    )


def detect_attribute_changes(
    log: DataFrame, hot_keys: HotKeys | None = None
) -> Timeline:
    """Return the versions that start a new validity period in the history."""
    source_df = log.select(*SOURCE_COLUMNS).withColumn(
        "incident_info", strip("incident_info")
    )
    return detect_version_starts(
        build_version_timeline(source_df, hot_keys), TRACKED_COLUMNS
    )


def build_history(log: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
    """Build the SCD Type 2 history of place and description, bounded by source update times."""
    return close_periods(detect_attribute_changes(log, hot_keys), TRACKED_COLUMNS)


def detect_field_changes(log: DataFrame) -> DataFrame:
    """List the business fields that changed between each version and the previous one."""
    previous = F.col("_before")
    change_flags = {
        name: ~previous[name].eqNullSafe(F.col(name))
        for name in schemas.BUSINESS_COLUMNS
    }
    return (
        build_version_timeline(stage(log))
        .with_previous("_before", F.struct(UPDATED_AT, *schemas.BUSINESS_COLUMNS))
        .select(
            *KEY,
            UPDATED_AT,
            previous[UPDATED_AT].alias("previous_updated_at"),
            concat_true_flags(change_flags).alias("changed_fields"),
        )
        .where(F.isnotnull("previous_updated_at") & (F.col("changed_fields") != ""))
    )


def get_state_as_of(log: DataFrame, as_of_ts: datetime) -> DataFrame:
    """Return each incident's version at `as_of_ts`, both as known now and as known at the time.

    `restated` flags incidents whose state was changed retroactively by late-arriving rows.
    """
    # Later updates cannot alter earlier versions, so the as-of version is the latest of these.
    log_as_of = log.where(F.col(UPDATED_AT) <= as_of_ts)
    hot_keys = HotKeys.find(log_as_of, KEY, UPDATED_AT)
    known_now = (
        build_history(log_as_of, hot_keys)
        .where("is_current")
        .select(*KEY, *TRACKED_COLUMNS, "valid_from")
    )
    known_at_time = (
        build_history(log_as_of.where(F.col("snapshot_ts") <= as_of_ts), hot_keys)
        .where("is_current")
        .select(
            *KEY,
            F.col("incident_info").alias("known_info"),
            F.col("description").alias("known_description"),
            F.col("valid_from").alias("known_valid_from"),
        )
    )
    is_unchanged = (
        F.isnotnull("known_valid_from")
        & F.equal_null("incident_info", "known_info")
        & F.equal_null("description", "known_description")
    )
    return known_now.join(known_at_time, KEY, "left").withColumn(
        "restated", ~is_unchanged
    )


def _latest_delivery_order(log: DataFrame) -> list[Column]:
    """Order deliveries latest first, breaking ties on content to keep builds deterministic."""
    content_columns = [name for name in schemas.RECORD_COLUMNS if name in log.columns]
    return descending_order(*dict.fromkeys([*DELIVERY_COLUMNS, *content_columns]))
