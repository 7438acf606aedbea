"""Apply the cleansing and validation rules to all source records, together or individually."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.numbers import parse_double
from kerbline.jobs.ingest import quarantine_invalid
from kerbline.jobs.warehouse import Warehouse
from kerbline.models import records
from kerbline.models.snapshots import PULL, Snapshot
from kerbline.plans.calendar import DAILY_RUN
from kerbline.sources.dataset import Dataset, Input
from kerbline.sources.scratch import Scratch


def cleanse_records(
    spark: SparkSession, inputs: Input, now: datetime = DAILY_RUN
) -> DataFrame:
    """Quarantine invalid records and return the valid ones as typed log rows of one snapshot."""
    dataset = Dataset.of(spark, inputs)
    valid_records = quarantine_invalid(
        Warehouse.over(dataset), dataset.records, Scratch(spark)
    )
    return Snapshot.draw(PULL, now).stamp(valid_records, "record_no")


def reject_invalid_records(spark: SparkSession, inputs: Input) -> DataFrame:
    """Return each record that fails validation, with the names of all its invalid fields."""
    validated = records.validate(Dataset.of(spark, inputs).records)
    return validated.where(~records.is_valid()).select(
        "record_no", "id", records.FAULTY_FIELDS
    )


def normalize_text(spark: SparkSession, inputs: Input) -> DataFrame:
    """Normalize each record's location text and quadrant. Empty results become null."""
    return Dataset.of(spark, inputs).records.select(
        "record_no",
        records.clean_place().alias("incident_info"),
        records.clean_quadrant().alias("quadrant"),
    )


def parse_timestamps(spark: SparkSession, inputs: Input) -> DataFrame:
    """Parse each record's four timestamps to UTC and flag the malformed ones."""
    return records.build_timestamp_report(Dataset.of(spark, inputs).records)


def coerce_numbers(spark: SparkSession, inputs: Input) -> DataFrame:
    """Cast each record's coordinates and count to numeric types and flag invalid values."""
    return records.build_number_report(Dataset.of(spark, inputs).records)


def validate_points(spark: SparkSession, inputs: Input) -> DataFrame:
    """Validate each point's type, shape, range and consistency with the flat coordinate columns."""
    status = records.validate_point(parse_double("longitude"), parse_double("latitude"))
    return Dataset.of(spark, inputs).records.select(
        "record_no", status.alias("verdict")
    )
