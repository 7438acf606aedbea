"""Queries over the landing zone: raw response pages and NDJSON files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.analytics import responses
from kerbline.jobs import bulk, files
from kerbline.jobs.warehouse import Warehouse
from kerbline.plans.calendar import DAILY_RUN, RETENTION_RUN
from kerbline.sources import ndjson
from kerbline.sources.dataset import LANDED_FILES, Dataset, Input
from kerbline.sources.pages import RunPages
from kerbline.sources.scratch import Scratch


def _read_pages(data: Dataset) -> RunPages:
    return RunPages.read(
        data.table("landed_runs"), data.table("landed_pages"), Scratch(data.spark)
    )


def unwrap_pages(spark: SparkSession, inputs: Input) -> DataFrame:
    """Parse the pages read by each run into records, and report runs that hit an invalid page."""
    data = Dataset.of(spark, inputs)
    pages = _read_pages(data)
    Warehouse.over(data).report("bad_pages", pages.bad)
    return pages.records().select(
        "run_id",
        "page_number",
        "element_no",
        F.col("id").alias("incident_id"),
        F.col("sys_id").alias("source_row_id"),
        F.col("sys_updated_at").alias("updated_text"),
        "record_json",
    )


def batch_summary(spark: SparkSession, inputs: Input) -> DataFrame:
    """Return each landed run's volume and whether its page limit may have truncated it."""
    data = Dataset.of(spark, inputs)
    return responses.compute_run_volumes(data.table("landed_runs"), _read_pages(data))


def page_schema_drift(spark: SparkSession, inputs: Input) -> DataFrame:
    """Profile the source's JSON fields and types, flagging the fields that ingestion drops."""
    data = Dataset.of(spark, inputs)
    return responses.profile_json_fields(data.table("landed_runs"), _read_pages(data))


def ingest_landed_runs(
    spark: SparkSession, inputs: Input, now: datetime = DAILY_RUN
) -> DataFrame:
    """Ingest all landed runs into the bronze log and current table, and return their outcomes."""
    data = Dataset.of(spark, inputs)
    runs = data.table("landed_runs")
    pages = data.table("landed_pages")
    return bulk.ingest_runs(Warehouse.over(data), runs, pages, now)


def load_landed_files(spark: SparkSession, inputs: Input) -> DataFrame:
    """Load valid landed files into the bronze log and return the loaded rows with file paths."""
    data = Dataset.of(spark, inputs)
    lines = ndjson.split_into_lines(data.table(LANDED_FILES))
    return files.load_lines(Warehouse.over(data), lines).rows


def audit_landed_files(spark: SparkSession, inputs: Input) -> DataFrame:
    """Report whether each landed file passes strict validation and where its invalid lines are."""
    lines = ndjson.split_into_lines(Dataset.of(spark, inputs).table(LANDED_FILES))
    return ndjson.audit_files(ndjson.parse_lines(lines))


def expire_landed_files(
    spark: SparkSession,
    inputs: Input,
    now: datetime = RETENTION_RUN,
    dry_run: bool = False,
) -> DataFrame:
    """Delete files over 14 days old from the landing table and return action and size per file."""
    warehouse = Warehouse.over(Dataset.of(spark, inputs))
    return files.expire_files(warehouse, now=now, dry_run=dry_run).actions
