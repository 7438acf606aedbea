"""Queries that run a streaming job over all available input and return its stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.jobs.refresh import build_marts
from kerbline.jobs.warehouse import Warehouse
from kerbline.plans.calendar import DAILY_RUN
from kerbline.sources.dataset import LANDED_FILES, LOG, RECORDS, Dataset, Input
from kerbline.sources.scratch import Scratch
from kerbline.streaming import ingest, marts, monitors


def _empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, Scratch(spark).path)


def stream_ingest_records(spark: SparkSession, inputs: Input) -> DataFrame:
    """Ingest the source as a stream and return each incident with its appended log row count."""
    data = Dataset.of(spark, inputs)
    warehouse = Warehouse.over(data)
    query = ingest.ingest_records(
        warehouse, data.stream(RECORDS), clock=lambda: DAILY_RUN
    )
    query.awaitTermination()
    # Reopen the warehouse without its seed tables to read only the rows the stream appended.
    appended = Warehouse(spark, warehouse.root).log.read()
    append_counts = appended.groupBy("incident_id").agg(
        F.count("*").alias("rows_appended")
    )
    return (
        warehouse.current.read()
        .select("incident_id", "incident_info", "description", "source_updated_at")
        .join(append_counts, "incident_id", "left")
        .fillna({"rows_appended": 0})
    )


def stream_load_files(spark: SparkSession, inputs: Input) -> DataFrame:
    """Stream the landed files into an empty log and return load metrics per snapshot."""
    warehouse = _empty_warehouse(spark)
    file_stream = Dataset.of(spark, inputs).stream(LANDED_FILES)
    ingest.load_landed_files(warehouse, file_stream).awaitTermination()
    log = warehouse.log.read()
    return log.groupBy("snapshot_id").agg(
        F.count("*").alias("rows_loaded"),
        F.count_distinct("incident_id").alias("distinct_incidents"),
        F.max("source_updated_at").alias("max_source_updated_at"),
    )


def stream_current_state(spark: SparkSession, inputs: Input) -> DataFrame:
    """Build the current table incrementally from the log stream."""
    warehouse = _empty_warehouse(spark)
    marts.maintain_current(
        warehouse, Dataset.of(spark, inputs).stream(LOG)
    ).awaitTermination()
    return warehouse.current.read().drop("loaded_at")


def stream_incident_history(spark: SparkSession, inputs: Input) -> DataFrame:
    """Build the SCD Type 2 history incrementally from the log stream."""
    warehouse = _empty_warehouse(spark)
    marts.maintain_history(
        warehouse, Dataset.of(spark, inputs).stream(LOG)
    ).awaitTermination()
    return warehouse.table("dim_incident_history").read()


def stream_enrich_snapshots(spark: SparkSession, inputs: Input) -> DataFrame:
    """Join the log stream to prebuilt dimensions and append to the enriched fact table."""
    data = Dataset.of(spark, inputs)
    warehouse = Warehouse.over(data)
    build_marts(warehouse, ["dim_incident", "dim_incident_history"])
    marts.enrich_arrivals(warehouse, data.stream(LOG)).awaitTermination()
    return warehouse.table("fact_snapshot_enriched").read()


def stream_new_versions(spark: SparkSession, inputs: Input) -> DataFrame:
    """Build a change feed that emits each incident version exactly once."""
    warehouse = _empty_warehouse(spark)
    marts.announce_versions(
        warehouse, Dataset.of(spark, inputs).stream(LOG)
    ).awaitTermination()
    return marts.version_feed(warehouse).read()


def stream_run_health(spark: SparkSession, inputs: Input) -> DataFrame:
    """Count each run's total rows and rows with data quality issues from the log stream."""
    warehouse = _empty_warehouse(spark)
    monitors.monitor_runs(
        warehouse, Dataset.of(spark, inputs).stream(LOG)
    ).awaitTermination()
    return monitors.run_health(warehouse).read()


def stream_hourly_incidents(spark: SparkSession, inputs: Input) -> DataFrame:
    """Count distinct incidents per area and start hour from the log stream."""
    warehouse = _empty_warehouse(spark)
    monitors.count_hourly(
        warehouse, Dataset.of(spark, inputs).stream(LOG)
    ).awaitTermination()
    return monitors.hourly_counts(warehouse).read()


def stream_location_bursts(spark: SparkSession, inputs: Input) -> DataFrame:
    """Detect bursts of incidents at the same location from the log stream."""
    warehouse = _empty_warehouse(spark)
    monitors.track_bursts(
        warehouse, Dataset.of(spark, inputs).stream(LOG)
    ).awaitTermination()
    return monitors.read_location_bursts(warehouse)
