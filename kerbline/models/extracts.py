"""Select the raw records that a run extracts."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.clock import month_bounds, to_utc
from kerbline.functions.times import may_be_between, parse_timestamp
from kerbline.models.snapshots import BACKFILL, PULL, RunKind

# Lookback window subtracted from the previous pull's watermark.
OVERLAP = timedelta(minutes=5)

_PAGE_ORDER = ("order_ts", "sys_id", "record_no")


@dataclass(frozen=True)
class PageLimit:
    """Pagination limits for a run, used to simulate a source that caps the number of pages."""

    page_size: int = 1000
    max_pages: int = 10


@dataclass(frozen=True)
class Extract:
    """A selection of records whose timestamp `field` is in the range [`start`, `end`)."""

    kind: RunKind
    field: str
    start: datetime
    end: datetime | None = None

    @classmethod
    def updated_since(cls, since: datetime | str) -> "Extract":
        """Create an incremental extract of the records updated at or after `since`."""
        return cls(PULL, "sys_updated_at", to_utc(since))

    @classmethod
    def resumed_from(cls, watermark: datetime) -> "Extract":
        """Create an incremental extract that resumes from a stored watermark minus `OVERLAP`."""
        return cls.updated_since(watermark - OVERLAP)

    @classmethod
    def started_in(cls, month: str, last_month: str | None = None) -> "Extract":
        """Create a backfill extract of incidents that started in a yyyy-MM month or month range."""
        return cls(
            BACKFILL,
            "start_dt",
            month_bounds(month)[0],
            month_bounds(last_month or month)[1],
        )

    def take(self, records: DataFrame, limit: PageLimit | None = None) -> DataFrame:
        """Return the records in range, valid or not, with the parsed `field` as `order_ts`.

        If `limit` is set, return only the earliest records up to that limit.
        """
        filtered = (
            records.where(may_be_between(self.field, self.start, self.end))
            .withColumn("order_ts", parse_timestamp(self.field))
            .where(F.col("order_ts") >= self.start)
        )
        if self.end is not None:
            filtered = filtered.where(F.col("order_ts") < self.end)
        if limit is None:
            return filtered
        return filtered.orderBy(*_PAGE_ORDER).limit(limit.page_size * limit.max_pages)

    def has_more(self, records: DataFrame, fetched_count: int) -> bool:
        """Return whether the extract contains more than `fetched_count` records."""
        return self.take(records).limit(fetched_count + 1).count() > fetched_count

    def paginate(self, records: DataFrame, limit: PageLimit) -> DataFrame:
        """Assign each record within `limit` a one-based page number and position in the page."""
        # The limit runs as a distributed top-k and bounds the input to this unpartitioned window.
        row_index = F.row_number().over(Window.orderBy(*_PAGE_ORDER)) - 1
        return self.take(records, limit).select(
            F.lit(self.kind.query_name).alias("query_name"),
            (F.floor(row_index / limit.page_size) + 1).cast("int").alias("page_number"),
            (row_index % limit.page_size + 1).alias("element_no"),
            "record_no",
            "id",
            "order_ts",
        )
