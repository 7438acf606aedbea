"""Explicit schemas for all input tables and marts. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INSTANT = TimestampType()
DATE = DateType()
DOUBLE = DoubleType()
LONG = LongType()
INT = IntegerType()
BOOLEAN = BooleanType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a new schema with the given columns appended."""
    return StructType([*schema, *schema_of(**columns)])


_SNAPSHOT = dict(snapshot_id=TEXT, snapshot_ts=INSTANT, run_type=TEXT, query_name=TEXT)
_LAST_SNAPSHOT = {f"last_{name}": data_type for name, data_type in _SNAPSHOT.items()}
_RECORD = dict(
    incident_id=TEXT,
    incident_info=TEXT,
    description=TEXT,
    start_ts=INSTANT,
    modified_ts=INSTANT,
    quadrant=TEXT,
    longitude=DOUBLE,
    latitude=DOUBLE,
    count=LONG,
    source_row_id=TEXT,
    source_version=TEXT,
    source_created_at=INSTANT,
    source_updated_at=INSTANT,
)

SNAPSHOT_COLUMNS = tuple(_SNAPSHOT)
RECORD_COLUMNS = tuple(_RECORD)
# Incident attributes, excluding identifier and lineage columns.
BUSINESS_COLUMNS = (
    "incident_info",
    "description",
    "start_ts",
    "modified_ts",
    "quadrant",
    "longitude",
    "latitude",
    "count",
)

LOG = schema_of(**_SNAPSHOT, **_RECORD)
LOG_REQUIRED = (*SNAPSHOT_COLUMNS, "incident_id")
CURRENT = schema_of(**_RECORD, **_LAST_SNAPSHOT, loaded_at=INSTANT)
WATERMARKS = schema_of(
    source_name=TEXT, last_source_updated_at=INSTANT, updated_at=INSTANT
)

SOURCE_RECORDS = schema_of(
    record_no=LONG,
    id=TEXT,
    incident_info=TEXT,
    description=TEXT,
    start_dt=TEXT,
    modified_dt=TEXT,
    quadrant=TEXT,
    longitude=TEXT,
    latitude=TEXT,
    count=TEXT,
    point=schema_of(type=TEXT, coordinates=ArrayType(DOUBLE)),
    sys_id=TEXT,
    sys_version=TEXT,
    sys_created_at=TEXT,
    sys_updated_at=TEXT,
)
QUARANTINED_RECORDS = extend_schema(SOURCE_RECORDS, faulty_fields=TEXT)

SNAPSHOT_RUNS = schema_of(**_SNAPSHOT, since_ts=INSTANT, backfill_month=TEXT)
LANDED_RUNS = schema_of(
    run_id=TEXT,
    started_at=INSTANT,
    command=TEXT,
    since_ts=INSTANT,
    backfill_month=TEXT,
    page_size=INT,
    max_pages=INT,
    do_load=BOOLEAN,
    do_merge=BOOLEAN,
)
LANDED_PAGES = schema_of(run_id=TEXT, page_number=INT, body=TEXT)
BAD_PAGES = schema_of(run_id=TEXT, page_number=INT)
LANDED_FILES = schema_of(file_path=TEXT, modified_at=INSTANT, body=TEXT)
FILE_LISTING = schema_of(file_path=TEXT, file_modification_time=INSTANT, file_size=LONG)
FILE_AUDIT = schema_of(
    file_path=TEXT, verdict=TEXT, line_count=LONG, bad_lines=LONG, first_bad_line=LONG
)

DIM_INCIDENT = schema_of(incident_id=TEXT, incident_info=TEXT, description=TEXT)
HISTORY = schema_of(
    incident_id=TEXT,
    incident_info=TEXT,
    description=TEXT,
    valid_from=INSTANT,
    valid_to=INSTANT,
    is_current=BOOLEAN,
)
REPAIRED_HISTORY = extend_schema(HISTORY, old_valid_to=INSTANT, defect=TEXT)
DIM_LOCATION = schema_of(
    location_key=TEXT, quadrant=TEXT, latitude=DOUBLE, longitude=DOUBLE
)
FACT_INCIDENT = schema_of(
    incident_id=TEXT,
    location_key=TEXT,
    start_ts=INSTANT,
    modified_ts=INSTANT,
    source_created_at=INSTANT,
    source_updated_at=INSTANT,
    count=LONG,
    source_row_id=TEXT,
    source_version=TEXT,
    **_LAST_SNAPSHOT,
    loaded_at=INSTANT,
)
FACT_SNAPSHOT = schema_of(
    snapshot_id=TEXT,
    snapshot_ts=INSTANT,
    incident_id=TEXT,
    location_key=TEXT,
    start_ts=INSTANT,
    modified_ts=INSTANT,
    source_updated_at=INSTANT,
    count=LONG,
    run_type=TEXT,
    query_name=TEXT,
)
FACT_ENRICHED = schema_of(
    snapshot_id=TEXT,
    incident_id=TEXT,
    snapshot_ts=INSTANT,
    location_key=TEXT,
    run_type=TEXT,
    query_name=TEXT,
    used_current_fallback=BOOLEAN,
    incident_info_asof=TEXT,
    description_asof=TEXT,
    valid_from=INSTANT,
    valid_to=INSTANT,
)
RUN_LOG = schema_of(
    **_SNAPSHOT,
    rows_loaded=LONG,
    distinct_incidents=LONG,
    min_source_updated_at=INSTANT,
    max_source_updated_at=INSTANT,
    loaded_at=INSTANT,
)
MARTS_PROGRESS = schema_of(log_version=LONG, current_version=LONG)
CHECK_REPORT = schema_of(
    model=TEXT, check_name=TEXT, subject=TEXT, violations=LONG, passed=BOOLEAN
)
