"""Test helpers for building small DataFrames and comparing results."""

import math
import re
from collections import Counter
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from kerbline import schemas
from kerbline.clock import to_utc
from kerbline.sources.dataset import SCHEMAS
from kerbline.sources.values import create_local_df

START = to_utc("2026-01-10T00:00")
_RANDOM_SUFFIX_PATTERN = re.compile(r"^(20260301\d{6}_[a-z]+_[a-z]+_)[a-z0-9]{6}$")


def at(hours):
    """Return the timestamp `hours` after START, or None if `hours` is None."""
    return None if hours is None else START + timedelta(hours=hours)


def create_df(spark, schema, rows):
    """Create a DataFrame from dicts, filling missing columns with null."""
    return create_local_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def write_parquet(path, schema, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def make_log_row(incident="A", updated=1, seen=10, **fields):
    """Build a log row with coordinates. `updated` and `seen` are hour offsets from START."""
    return {
        "snapshot_id": f"run-{seen:06.1f}",
        "snapshot_ts": at(seen),
        "run_type": "daily",
        "query_name": "incremental",
        "incident_id": incident,
        "incident_info": "Mill Road",
        "description": "Stalled van",
        "start_ts": at(0),
        "quadrant": "NW",
        "longitude": -31.0,
        "latitude": 46.0,
        "count": 1,
        "source_updated_at": at(updated),
    } | fields


def make_current_row(incident="A", updated=1, seen=10, **fields):
    return (
        make_log_row(incident, updated)
        | {"last_snapshot_ts": at(seen), "loaded_at": at(0)}
        | fields
    )


def make_raw_record(**fields):
    """Build a raw record from valid defaults, overridden by `fields`."""
    return {
        "id": "A",
        "incident_info": "Mill Road",
        "description": "Stalled van",
        "start_dt": "2026-01-10T01:00:00.000",
        "quadrant": "NW",
        "longitude": "-31.0712",
        "latitude": "46.0447",
        "count": "1",
        "point": {"type": "Point", "coordinates": [-31.0712, 46.0447]},
        "sys_id": "row-1",
        "sys_version": "v1",
        "sys_updated_at": "2026-01-10T02:00:00.000Z",
    } | fields


def create_log_df(spark, *rows):
    return create_df(spark, schemas.LOG, rows)


def create_current_df(spark, *rows):
    return create_df(spark, schemas.CURRENT, rows)


def create_source_records_df(spark, *rows):
    numbered_rows = [
        {"record_no": record_no} | row for record_no, row in enumerate(rows)
    ]
    return create_df(spark, schemas.SOURCE_RECORDS, numbered_rows)


def collect_dicts(df):
    """Collect a DataFrame's rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as tuples in ascending order."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row.values())
        for row in collect_dicts(selected_df.orderBy(*selected_df.columns))
    ]


@contextmanager
def override_spark_conf(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_scanned_partitions(df):
    """Return the date partitions of a DataFrame's input files."""
    return sorted(set(re.findall(r"=([\d-]{10})/", " ".join(df.inputFiles()))))


def run_sql(data_dir, query, tables=tuple(SCHEMAS)):
    """Run a DuckDB query over a dataset and return the result as an Arrow table."""
    with duckdb.connect() as conn:
        conn.execute("SET timezone = 'UTC'")
        for name in tables:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return conn.sql(query).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, base types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert list(map(_get_base_type_name, actual.schema.types)) == list(
        map(_get_base_type_name, expected.schema.types)
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual, expected):
    actual_counts, expected_counts = (
        Counter(map(_normalize_value, rows)) for rows in (actual, expected)
    )
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not (extra or missing), (
        f"{len(extra)} surplus rows, such as {sorted(extra, key=str)[:2]};\n"
        f"{len(missing)} missing rows, such as {sorted(missing, key=str)[:2]}"
    )


def _get_base_type_name(arrow_type):
    return re.split(r"[\[<]", str(arrow_type))[0]


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float) and not math.isfinite(value):
        return str(value)
    if isinstance(value, float):
        # Round the mantissa to 30 bits: the last digits of sums and distances vary between engines.
        mantissa, exponent = math.frexp(value)
        return math.ldexp(round(mantissa * 2**30), exponent - 30)
    if isinstance(value, str):
        return _RANDOM_SUFFIX_PATTERN.sub(r"\1xxxxxx", value)
    return value
