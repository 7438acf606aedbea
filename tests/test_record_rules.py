"""Tests for validation rules, making one change to a valid record at a time. All invalid values are synthetic."""

import math
import sys

import pytest
from pyspark.sql import functions as F

from kerbline import schemas
from kerbline.clock import to_utc
from kerbline.functions.text import WHITE_SPACE, is_blank, normalize_whitespace, strip
from kerbline.models.records import TYPED, validate_point, validate
from kerbline.models.staging import with_location
from tests.support import (
    collect_dicts,
    create_df,
    create_log_df,
    make_log_row,
    make_raw_record,
    create_source_records_df,
    collect_sorted_tuples,
)


def get_validation_results(spark, field, raw_values, column):
    """Map each raw value of a field to its parsed value and the record's invalid fields."""
    records_df = create_source_records_df(
        spark, *(make_raw_record(**{field: raw}, point=None) for raw in raw_values)
    )
    rows = collect_sorted_tuples(
        validate(records_df), "record_no", f"{TYPED}.{column}", "faulty_fields"
    )
    return {raw: row[1:] for raw, row in zip(raw_values, rows, strict=True)}


def test_whitespace_matches_python_isspace(spark):
    assert set(WHITE_SPACE) == {
        c for c in map(chr, range(sys.maxunicode)) if c.isspace()
    }
    chars_df = create_df(
        spark, schemas.DIM_INCIDENT, [{"description": chr(n)} for n in range(0x3100)]
    )
    for is_space in (
        is_blank("description"),
        strip("description") == "",
        normalize_whitespace("description") == "",
    ):
        assert {
            row["description"] for row in collect_dicts(chars_df.where(is_space))
        } == set(WHITE_SPACE)


def test_incident_info_is_whitespace_normalized_and_required(spark):
    expected = {
        f"  Mill \t{chr(0xA0)}Road\n": ("Mill Road", ""),
        chr(0x2028): (None, "incident_info"),
        "": (None, "incident_info"),
        None: (None, "incident_info"),
    }
    assert (
        get_validation_results(spark, "incident_info", expected, "incident_info")
        == expected
    )


def test_any_quadrant_is_accepted(spark):
    expected = {" nw ": ("NW", ""), "xx": ("XX", ""), " ": (None, ""), None: (None, "")}
    assert get_validation_results(spark, "quadrant", expected, "quadrant") == expected


def test_timestamp_parsing_matches_to_utc_for_supported_formats(spark):
    raw_values = [
        "2026-01-24",
        "2026-01-24T21:00",
        "2026-01-24 21:00Z",
        "2026-01-24T14:00:00-07:00",
        "2026-01-24T20:30-00:30",
        "2026-01-25T20:59:00+23:59",
        "\t            2026-01-24T21:00:00.123456999 ",
        "2024-02-29T23:59:59.5Z",
        "1500-03-01T00:00:00",
        # This local time does not exist in the test session's time zone.
        "2025-09-28T03:00:00",
    ]
    expected = {raw: (to_utc(raw.strip()), "") for raw in raw_values}
    assert (
        get_validation_results(spark, "modified_dt", raw_values, "modified_ts")
        == expected
    )


def test_malformed_timestamps_are_invalid_and_blanks_are_null(spark):
    malformed = [
        "2026",
        "2026-1-4",
        "12:30:00",
        "2025-11-31",
        "2025-02-29T00:00",
        "0000-01-01",
        "2026-01-24Z",
        "2026-01-24+01:00",
        "2026-01-24T21",
        "2026-01-24T24:00",
        "2026-01-24T21:00:60",
        "2026-01-24T21:00:00.",
        "2026-01-24T21:00:00+0100",
        "2026-01-24  21:00",
        "yesterday",
    ]
    expected = dict.fromkeys(malformed, (None, "modified_dt"))
    expected |= dict.fromkeys([None, "", " \n"], (None, ""))
    assert (
        get_validation_results(spark, "modified_dt", expected, "modified_ts")
        == expected
    )
    assert get_validation_results(spark, "start_dt", [""], "start_ts") == {
        "": (None, "start_dt")
    }


def test_counts_truncate_toward_zero_and_default_to_one(spark):
    valid = {
        None: 1,
        "2.9": 2,
        "-2.9": -2,
        " 1e1 ": 10,
        ".5": 0,
        "+5.": 5,
        f"{-(2**63)}": -(2**63),
    }
    invalid = [
        "",
        "two",
        "1d",
        "1_0",
        "nan",
        "inf",
        f"{2**63}",
        "-1e19",
        "1e999",
        chr(0x0661),
    ]
    expected = {raw: (parsed, "") for raw, parsed in valid.items()}
    expected |= dict.fromkeys(invalid, (None, "count"))
    assert get_validation_results(spark, "count", expected, "count") == expected


def test_coordinates_must_be_numeric_but_are_not_range_checked(spark):
    valid = {"999": 999.0, "-4.6E+1": -46.0, " -Infinity": -math.inf, "+INF": math.inf}
    expected = {raw: (parsed, "") for raw, parsed in valid.items()}
    expected |= dict.fromkeys(
        [None, "", "46d", "46,01", "0x1p3", ".", "1e"], (None, "latitude")
    )
    assert get_validation_results(spark, "latitude", expected, "latitude") == expected
    for value, errors in get_validation_results(
        spark, "latitude", ["nan", "-NaN", "+NAN"], "latitude"
    ).values():
        assert math.isnan(value) and errors == ""


def test_validate_point_returns_first_matching_status(spark):
    cases = [
        (" POINT ", [-31.0712, 46.0447], "46.0447", "ok"),
        ("Point", [-31.0712 + 1e-9, 46.0447], "46.0447", "ok"),
        ("Point", [-31.0712, 90.0], "nan", "ok"),
        ("Point", [-31.0712, 0.0], "junk", "ok"),
        ("Point", [-31.0712 + 1e-6, 46.0447], "46.0447", "mismatch"),
        ("Point", [-31.0712, 46.0447], "inf", "mismatch"),
        ("Point", [-31.0712, 999.0], "999", "out_of_range"),
        ("Point", [math.nan, 46.0447], "46.0447", "out_of_range"),
        ("Point", [1.0, 2.0, 3.0], "2", "bad_shape"),
        ("Point", [1.0, None], "2", "bad_shape"),
        ("Point", None, "2", "bad_shape"),
        ("Polygon", None, "2", "bad_type"),
        (None, [1.0, 2.0], "2", "bad_type"),
    ]
    records = [
        make_raw_record(
            point={"type": geometry_type, "coordinates": coordinates}, latitude=latitude
        )
        for geometry_type, coordinates, latitude, _ in cases
    ]
    status = validate_point(F.col(f"{TYPED}.longitude"), F.col(f"{TYPED}.latitude"))
    validated_df = validate(
        create_source_records_df(spark, *records, make_raw_record(point=None))
    )
    actual = [
        row[1]
        for row in collect_sorted_tuples(
            validated_df.select("record_no", status.alias("verdict"))
        )
    ]
    assert actual == [*(case[-1] for case in cases), "absent"]


def test_all_invalid_fields_are_reported_in_order(spark):
    invalid_timestamps = dict.fromkeys(
        ["modified_dt", "sys_created_at", "sys_updated_at"], "soon"
    )
    records_df = create_source_records_df(
        spark, {"count": "", "point": {}, **invalid_timestamps}, make_raw_record(id="")
    )
    assert [
        errors
        for _, errors in collect_sorted_tuples(
            validate(records_df), "record_no", "faulty_fields"
        )
    ] == [
        "id,incident_info,start_dt,modified_dt,longitude,latitude,count,point,"
        "sys_created_at,sys_updated_at",
        "",
    ]


@pytest.mark.parametrize(
    ("quadrant", "latitude", "longitude", "key"),
    [
        ("nw", 46.0447, -31.0712, "NW_46.045_-31.071"),
        ("SE", 46.0501, -31.1002, "SE_46.05_-31.1"),
        (" NE", 100.0001, -31.0002, " NE_100_-31"),
        ("", 0.0, -0.0004, "_0_0"),
        ("SW", 0.0025, -0.0005, "SW_0.003_-0.001"),
        ("XX", 12345678.125, -1e15, "XX_12345678.125_-1000000000000000"),
        (None, 46.0, -31.0, None),
        ("NW", math.nan, -31.0, None),
        ("NW", 46.0, -math.inf, None),
    ],
)
def test_location_keys(spark, quadrant, latitude, longitude, key):
    row = make_log_row(quadrant=quadrant, latitude=latitude, longitude=longitude)
    assert collect_sorted_tuples(
        with_location(create_log_df(spark, row)), "location_key"
    ) == [(key,)]
