"""Watermarks: the update time from which each source's next incremental pull resumes."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline import schemas
from kerbline.operators.upsert import upsert, select_rows_to_upsert
from kerbline.sources.values import create_local_df, compute_aggregates

logger = logging.getLogger(__name__)

ROAD_FEED = "road_feed"
WATERMARK_COLUMN = "last_source_updated_at"


def get_watermark(watermarks: DataFrame, source: str = ROAD_FEED) -> datetime | None:
    """Return the watermark for `source`, or None if it is missing or null."""
    return compute_aggregates(
        watermarks.where(F.col("source_name") == source), mark=F.max(WATERMARK_COLUMN)
    ).mark


def advance(
    watermarks: DataFrame,
    mark: datetime | None,
    stored_at: datetime,
    source: str = ROAD_FEED,
    allow_rewind: bool = True,
) -> DataFrame:
    """Upsert `mark`, the maximum update time of a pull, as the watermark for `source`.

    If `mark` is None, the watermarks are returned unchanged. Replaying old records can produce
    a `mark` earlier than the stored watermark; `allow_rewind` controls whether it is applied.
    """
    if mark is None:
        return watermarks
    if mark > stored_at:
        logger.warning(
            "The watermark of %s lies %s in the future. A pull that resumes from it skips the "
            "updates until %s, so give the next one an explicit lower bound.",
            source,
            mark - stored_at,
            mark,
        )
    update_df = create_local_df(
        watermarks.sparkSession, [(source, mark, stored_at)], schemas.WATERMARKS
    )
    if not allow_rewind:
        stored = F.col(f"stored.{WATERMARK_COLUMN}")
        update_df = select_rows_to_upsert(
            watermarks, update_df, ["source_name"], stored.isNull() | (stored < mark)
        )
    return upsert(watermarks, update_df, ["source_name"])
