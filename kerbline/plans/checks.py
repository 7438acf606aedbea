"""Data quality queries: the full check suite and the violations for each check type."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.geo import QUADRANTS
from kerbline.jobs.refresh import run_checks
from kerbline.jobs.warehouse import Warehouse
from kerbline.models.marts import (
    StarSchema,
    build_location_dimension,
    summarize_runs,
    build_snapshot_fact,
)
from kerbline.operators import checks
from kerbline.plans.calendar import CHECK_RUN, DAILY_RUN, FRESHNESS_RUNS
from kerbline.quality import details, rules
from kerbline.sources.dataset import RECORDS, Dataset, Input
from kerbline.sources.scratch import materialize

_ARCHIVE = "archived_history"


def _build_star_schema(dataset: Dataset) -> StarSchema:
    return StarSchema(dataset.log, dataset.current, DAILY_RUN)


def run_check_suite(
    spark: SparkSession, inputs: Input, now: datetime = CHECK_RUN
) -> DataFrame:
    """Run all 44 checks on the log, current table and marts, and return the stored report."""
    dataset = Dataset.of(spark, inputs)
    star = _build_star_schema(dataset)
    # The history is expensive and read by several checks; the other marts are cheap to recompute.
    star.dim_incident_history = materialize(star.dim_incident_history)
    return run_checks(Warehouse.over(dataset), star, now).report


def check_not_null(spark: SparkSession, inputs: Input) -> DataFrame:
    """Count the nulls in each of the 27 required columns."""
    return details.count_missing_values(_build_star_schema(Dataset.of(spark, inputs)))


def check_unique_values(spark: SparkSession, inputs: Input) -> DataFrame:
    """Find duplicate values in the key columns of the marts and the source."""
    dataset = Dataset.of(spark, inputs)
    return details.repeated_values(
        _build_star_schema(dataset), {RECORDS: (dataset.records, "id")}
    )


def check_unique_grain(spark: SparkSession, inputs: Input) -> DataFrame:
    """Find duplicate composite keys in the enriched fact, history and archived history tables."""
    dataset = Dataset.of(spark, inputs)
    archive = (dataset.table(_ARCHIVE), rules.GRAINS["dim_incident_history"])
    return details.find_grain_violations(
        _build_star_schema(dataset), {_ARCHIVE: archive}
    )


def check_accepted_quadrants(spark: SparkSession, inputs: Input) -> DataFrame:
    """Find quadrants in the location dimension that are not among the four accepted values."""
    locations = build_location_dimension(Dataset.of(spark, inputs).current)
    violations = checks.find_unaccepted_values(locations, "quadrant", QUADRANTS)
    return violations.withColumnRenamed(checks.ROW_COUNT, "location_rows")


def check_relationships(spark: SparkSession, inputs: Input) -> DataFrame:
    """Find orphaned foreign keys in the facts, such as the former cells of relocated incidents."""
    return details.find_orphaned_values(_build_star_schema(Dataset.of(spark, inputs)))


def check_one_current_version(spark: SparkSession, inputs: Input) -> DataFrame:
    """Find incidents with more than one current row in the archived history."""
    violations = checks.find_multiple_current(
        Dataset.of(spark, inputs).table(_ARCHIVE), ["incident_id"]
    )
    return violations.withColumnRenamed(checks.ROW_COUNT, "current_rows")


def check_validity_windows(spark: SparkSession, inputs: Input) -> DataFrame:
    """Find versions in the archived history with an empty or inverted validity period."""
    return Dataset.of(spark, inputs).table(_ARCHIVE).where(checks.has_empty_period())


def check_fallback_rate(spark: SparkSession, inputs: Input) -> DataFrame:
    """Check that at most 5% of the enriched facts have no matching history version."""
    return details.fallback_rate(
        _build_star_schema(Dataset.of(spark, inputs)).fact_snapshot_enriched
    )


def check_asof_attributes(spark: SparkSession, inputs: Input) -> DataFrame:
    """Find enriched facts still missing location text or a description after the fallback."""
    enriched = _build_star_schema(Dataset.of(spark, inputs)).fact_snapshot_enriched
    return enriched.where(rules.lacks_attributes()).select("snapshot_id", "incident_id")


def check_freshness(
    spark: SparkSession, inputs: Input, check_times: Sequence[datetime] = FRESHNESS_RUNS
) -> DataFrame:
    """Check that the snapshot fact and run log are at most 36 hours old at each check time."""
    log = Dataset.of(spark, inputs).log
    return details.freshness(
        build_snapshot_fact(log), summarize_runs(log, DAILY_RUN), check_times
    )
