"""Quadrant, grid cell and distance expressions over `quadrant`, `latitude` and `longitude`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions.numbers import is_finite, round_half_away_from_zero

QUADRANTS = ("NW", "NE", "SW", "SE")
OTHER_AREA = "OTHER"
CELLS_PER_DEGREE = 1000
EARTH_RADIUS_M = 6_371_000.0


def known_quadrant() -> Column:
    """Return the uppercased quadrant if it is in `QUADRANTS`, otherwise null."""
    quadrant = F.upper("quadrant")
    return F.when(quadrant.isin(*QUADRANTS), quadrant)


def area() -> Column:
    """Return the area that dashboards group by: one of the four quadrants, or OTHER."""
    return F.coalesce(known_quadrant(), F.lit(OTHER_AREA))


def has_location_key_fields() -> Column:
    """Check that a row has every field a location key requires. Treat a null result as false."""
    return F.isnotnull("quadrant") & is_finite("latitude") & is_finite("longitude")


def is_valid_coordinate(longitude: Column, latitude: Column) -> Column:
    """Check that both coordinates are within their valid ranges, inclusive."""
    return (F.abs(longitude) <= 180) & (F.abs(latitude) <= 90)


def has_position() -> Column:
    """Check that a row has usable coordinates; latitude 0 indicates failed geocoding."""
    return is_valid_coordinate(F.col("longitude"), F.col("latitude")) & (
        F.col("latitude") != 0
    )


def cell_index(coordinate: str) -> Column:
    """Return a coordinate in whole thousandths of a degree, as a double."""
    return round_half_away_from_zero(F.col(coordinate) * CELLS_PER_DEGREE)


def cell_centre(coordinate: str) -> Column:
    """Round a coordinate to three decimal places."""
    return cell_index(coordinate) / CELLS_PER_DEGREE


def cell_key(quadrant: Column, latitude: Column, longitude: Column) -> Column:
    """Build a grid cell key from a quadrant and rounded coordinates, such as NE_46_-30.99."""
    return F.concat(
        quadrant,
        F.lit("_"),
        _format_plain_decimal(latitude),
        F.lit("_"),
        _format_plain_decimal(longitude),
    )


def _format_plain_decimal(number: Column) -> Column:
    """Format a rounded number without an exponent or trailing zeros.

    Uses casts where possible because they are faster than `format_number`.
    """
    return (
        F.when(
            F.abs(number) >= 1e7,
            F.call_function("format_number", number, F.lit("0.###")),
        )
        .when(number == F.rint(number), number.cast("long").cast("string"))
        .otherwise(number.cast("string"))
    )


def haversine_distance_m(point_a: Column, point_b: Column) -> Column:
    """Return the haversine distance in metres between two `latitude`/`longitude` structs."""

    def haversine(coordinate: str) -> Column:
        return F.pow(F.sin(F.radians(point_b[coordinate] - point_a[coordinate]) / 2), 2)

    cos_product = F.cos(F.radians(point_a["latitude"])) * F.cos(
        F.radians(point_b["latitude"])
    )
    half_chord = F.sqrt(haversine("latitude") + cos_product * haversine("longitude"))
    return 2 * EARTH_RADIUS_M * F.asin(F.least(half_chord, F.lit(1.0)))
