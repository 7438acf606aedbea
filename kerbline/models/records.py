"""Validation and type conversion rules for raw records."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.geo import is_valid_coordinate
from kerbline.functions.numbers import parse_double, parse_long
from kerbline.functions.text import (
    is_blank,
    concat_true_flags,
    normalize_whitespace,
    strip,
)
from kerbline.functions.times import parse_timestamp
from kerbline.operators.projection import with_computed_once

# Maps raw timestamp fields to their typed record columns.
TIME_FIELDS = {
    "start_dt": "start_ts",
    "modified_dt": "modified_ts",
    "sys_created_at": "source_created_at",
    "sys_updated_at": "source_updated_at",
}
NUMBER_FIELDS = ("longitude", "latitude", "count")
DEFAULT_COUNT = 1
# Maximum difference, in degrees, between `point` and the top-level coordinates.
POINT_TOLERANCE = 1e-8

TYPED = "typed"
FAULTY_FIELDS = "faulty_fields"


def clean_place() -> Column:
    """Normalize whitespace in the place (`incident_info`), returning null if it is blank."""
    return F.nullif(normalize_whitespace("incident_info"), F.lit(""))


def clean_quadrant() -> Column:
    """Trim and uppercase the quadrant, returning null if it is blank. Any text is accepted."""
    return F.nullif(F.upper(strip("quadrant")), F.lit(""))


def clean_count() -> Column:
    """Parse the report count. Null gets the default; a blank is invalid and parses to null."""
    return parse_long(F.coalesce("count", F.lit(str(DEFAULT_COUNT))))


def is_malformed(field: str, parsed: Column) -> Column:
    """Check whether a timestamp field is non-blank but failed to parse."""
    return parsed.isNull() & ~is_blank(field)


def validate_point(longitude: Column, latitude: Column) -> Column:
    """Validate `point` against the given coordinates; return the first error, `absent` or `ok`."""
    coordinates = F.col("point.coordinates")
    x = F.get(coordinates, 0)
    y = F.get(coordinates, 1)

    def exceeds_tolerance(actual: Column, expected: Column) -> Column:
        return F.nanvl(F.abs(actual - expected), F.lit(0.0)) > POINT_TOLERANCE

    return (
        F.when(F.isnull("point"), "absent")
        .when(~F.lower(strip("point.type")).eqNullSafe("point"), "bad_type")
        .when(x.isNull() | y.isNull() | (F.size(coordinates) != 2), "bad_shape")
        .when(~is_valid_coordinate(x, y), "out_of_range")
        .when(
            exceeds_tolerance(x, longitude) | exceeds_tolerance(y, latitude), "mismatch"
        )
        .otherwise("ok")
    )


def validate(records: DataFrame) -> DataFrame:
    """Add the `typed` struct and `faulty_fields`, which lists invalid fields (empty if none)."""
    return with_computed_once(records, TYPED, _typed_record()).withColumn(
        FAULTY_FIELDS, _faulty_fields()
    )


def is_valid() -> Column:
    """Check whether a row returned by `validate` has no validation errors."""
    return F.col(FAULTY_FIELDS) == ""


def build_timestamp_report(records: DataFrame) -> DataFrame:
    """Return each record's four parsed timestamps and the names of any malformed ones."""
    parsed = records.withColumns(
        {target: parse_timestamp(raw) for raw, target in TIME_FIELDS.items()}
    )
    malformed_flags = {
        raw: is_malformed(raw, F.col(target)) for raw, target in TIME_FIELDS.items()
    }
    return parsed.select(
        "record_no",
        *TIME_FIELDS.values(),
        concat_true_flags(malformed_flags).alias("malformed_fields")
    )


def build_number_report(records: DataFrame) -> DataFrame:
    """Return each record's coordinates and count, and the names of any that failed to parse."""
    parsed = records.select(
        "record_no",
        parse_double("longitude").alias("longitude"),
        parse_double("latitude").alias("latitude"),
        clean_count().alias("count"),
    )
    return parsed.withColumn(
        "bad_fields",
        concat_true_flags({field: F.isnull(field) for field in NUMBER_FIELDS}),
    )


# Cache both expressions: they take hundreds of JVM calls to build and every micro-batch uses them.
@cache
def _typed_record() -> Column:
    """Build a struct of the thirteen record columns, with null for missing or invalid values."""
    columns = {
        "incident_id": F.col("id"),
        "incident_info": clean_place(),
        "description": F.col("description"),
        "start_ts": parse_timestamp("start_dt"),
        "modified_ts": parse_timestamp("modified_dt"),
        "quadrant": clean_quadrant(),
        "longitude": parse_double("longitude"),
        "latitude": parse_double("latitude"),
        "count": clean_count(),
        "source_row_id": F.col("sys_id"),
        "source_version": F.col("sys_version"),
        "source_created_at": parse_timestamp("sys_created_at"),
        "source_updated_at": parse_timestamp("sys_updated_at"),
    }
    return F.struct(*(value.alias(name) for name, value in columns.items()))


@cache
def _faulty_fields() -> Column:
    typed = F.col(TYPED)
    point_status = validate_point(typed["longitude"], typed["latitude"])
    error_flags = {
        "id": F.isnull("id"),
        "incident_info": typed["incident_info"].isNull(),
        "start_dt": typed["start_ts"].isNull(),
        "modified_dt": is_malformed("modified_dt", typed["modified_ts"]),
        **{field: typed[field].isNull() for field in NUMBER_FIELDS},
        "point": ~point_status.isin("ok", "absent"),
        "sys_created_at": is_malformed("sys_created_at", typed["source_created_at"]),
        "sys_updated_at": is_malformed("sys_updated_at", typed["source_updated_at"]),
    }
    return concat_true_flags(error_flags)
