"""NDJSON log loading with strict schema validation. Each file is loaded in full or rejected.

Even in FAILFAST mode, Spark's JSON reader accepts unknown fields, missing required fields and
numbers in string fields, so each line is first validated as a variant.
"""

import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline import schemas
from kerbline.functions.text import is_blank
from kerbline.functions.times import parse_timestamp
from kerbline.operators.projection import with_computed_once
from kerbline.sources.inbox import Inbox
from kerbline.sources.json_documents import with_variant_column
from kerbline.sources.values import create_local_df

# Maps each column type to a regex of the variant types it accepts.
_ACCEPTED_TYPES = {
    schemas.TEXT: "STRING",
    schemas.INSTANT: "STRING",
    schemas.DOUBLE: r"DECIMAL\([0-9,]+\)|BIGINT|DOUBLE",
    schemas.LONG: "BIGINT",
}
_TIMESTAMP_COLUMNS = [
    field.name for field in schemas.LOG if field.dataType == schemas.INSTANT
]
_STRING_TIMESTAMP_SCHEMA = schemas.schema_of(
    **{field.name: field.dataType for field in schemas.LOG}
    | dict.fromkeys(_TIMESTAMP_COLUMNS, schemas.TEXT)
)


def split_into_lines(files_df: DataFrame) -> DataFrame:
    """Explode one row per file (`file_path`, `body`) into one row per line.

    Each line has a `file_path`, a file `block` and a `position` that is consecutive within the
    block. Every file produces at least one line, which may be blank.
    """
    lines = F.posexplode(F.split("body", "\n")).alias("position", "line")
    # Splitting is cheap but parsing is expensive, so rebalance large files before parsing.
    return files_df.select("file_path", F.lit(0).alias("block"), lines).hint(
        "rebalance"
    )


def read_inbox_lines(spark: SparkSession, inbox: Inbox) -> DataFrame:
    """Read an inbox's live files in the `split_into_lines` format. Large files span blocks."""
    text_df = spark.read.text(inbox.paths, lineSep="\n", recursiveFileLookup=True)
    lines_df = text_df.where(inbox.is_live(F.col("_metadata.file_path"))).select(
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line"),
    )
    # Empty files produce no rows, so append a blank line for every listed file.
    files_df = create_local_df(
        spark, zip(text_df.inputFiles()), schemas.schema_of(file_path=schemas.TEXT)
    )
    normalized_path = F.regexp_replace("file_path", r"^(\w+):///", "$1:/")
    files_df = files_df.where(inbox.is_live(normalized_path))
    return lines_df.union(
        files_df.select(normalized_path, F.lit(sys.maxsize), F.lit(0), F.lit(""))
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each `line` into the log columns and a `good` validity flag (null for blank lines)."""
    matches_schema = F.schema_of_variant("_document").rlike(_build_schema_pattern())
    row = F.when(matches_schema, F.from_json("line", _STRING_TIMESTAMP_SCHEMA))
    columns = {name: F.col(f"_row.{name}") for name in schemas.LOG.names}
    timestamps = {name: parse_timestamp(columns[name]) for name in _TIMESTAMP_COLUMNS}
    is_valid = F.isnotnull("_row")
    for name in _TIMESTAMP_COLUMNS:
        is_valid &= F.isnotnull(name) | columns[name].isNull()
    return (
        with_computed_once(
            with_variant_column(lines_df, "_document", "line"), "_row", row
        )
        .withColumns(columns | timestamps)
        .withColumn("good", F.when(~is_blank("line"), is_valid))
        .select("file_path", "block", "position", "good", *columns)
    )


def audit_files(parsed_df: DataFrame) -> DataFrame:
    """Summarize `parse_lines` output per file: verdict, line counts and first invalid line."""
    is_invalid = ~F.col("good")
    block_stats_df = parsed_df.groupBy("file_path", "block").agg(
        F.count("*").alias("lines"),
        F.count("good").alias("filled"),
        F.count_if(is_invalid).alias("bad"),
        (F.min(F.when(is_invalid, F.col("position"))) - F.min("position") + 1).alias(
            "first_bad"
        ),
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("block")
    )
    verdict = (
        F.when(F.col("line_count") == 0, "empty")
        .when(F.col("bad_lines") > 0, "refused")
        .otherwise("accepted")
    )
    return (
        block_stats_df.withColumn(
            "first_bad", cumulative_lines - F.col("lines") + F.col("first_bad")
        )
        .groupBy("file_path")
        .agg(
            F.sum("filled").alias("line_count"),
            F.sum("bad").alias("bad_lines"),
            F.min("first_bad").alias("first_bad_line"),
        )
        .withColumn("verdict", verdict)
        .select(*schemas.FILE_AUDIT.names)
    )


def get_accepted_rows(parsed_df: DataFrame, rejected_files_df: DataFrame) -> DataFrame:
    """Return the valid log rows with their `file_path`, excluding rows from rejected files."""
    valid_df = parsed_df.where("good").select("file_path", *schemas.LOG.names)
    return valid_df.join(
        rejected_files_df.select("file_path"), "file_path", "left_anti"
    )


def _build_schema_pattern() -> str:
    """Build a regex for a valid line's `schema_of_variant`: `OBJECT<name: TYPE, ...>`, sorted."""
    field_patterns = []
    for name in sorted(schemas.LOG.names):
        type_pattern = _ACCEPTED_TYPES[schemas.LOG[name].dataType]
        if name in schemas.LOG_REQUIRED:
            field_patterns.append(f"{name}: (?:{type_pattern})(?:, )?")
        else:
            field_patterns.append(f"(?:{name}: (?:{type_pattern}|VOID)(?:, )?)?")
    return rf"\AOBJECT<{''.join(field_patterns)}>\z"
