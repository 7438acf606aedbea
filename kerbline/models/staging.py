"""Staging transformations shared by all marts: light cleanup and the location key."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.geo import cell_centre, cell_key, has_location_key_fields
from kerbline.functions.text import strip


def stage(df: DataFrame) -> DataFrame:
    """Trim the place and uppercase the quadrant (without trimming it) in log or current rows."""
    return df.withColumns(
        {"incident_info": strip("incident_info"), "quadrant": F.upper("quadrant")}
    )


def with_location(df: DataFrame) -> DataFrame:
    """Add grid cell coordinates and `location_key`, which is null for rows without a location."""
    bucket_columns, location_key = _location_columns()
    return df.withColumns(bucket_columns).withColumn("location_key", location_key)


def filter_located(df: DataFrame) -> DataFrame:
    """Filter to rows with a location and add their grid cell and location key."""
    return with_location(df.where(has_location_key_fields()))


@cache
def _location_columns() -> tuple[dict[str, Column], Column]:
    bucket_columns = {
        f"{name}_bucket": cell_centre(name) for name in ("latitude", "longitude")
    }
    return bucket_columns, F.when(
        has_location_key_fields(),
        cell_key(F.upper("quadrant"), *map(F.col, bucket_columns)),
    )
