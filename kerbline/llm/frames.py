"""DataFrame helpers shared by the corpus operators. All use built-in functions only."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from kerbline.sources.scratch import materialize
from kerbline.sources.values import compute_aggregates

ROW = "row"
MAX_BROADCAST_BYTES_SETTING = "spark.kerbline.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 32


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def as_valid_utf8(name: str) -> Column:
    """Cast a column to a string Python can decode, replacing invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(quoted_col(name).cast("string"))


def nest_columns(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest the input columns in the `row` struct to avoid name collisions with `extra_columns`."""
    return rows.select(F.struct("*").alias(ROW), *alias_columns(**extra_columns))


def unnest_columns(rows: DataFrame, *names: str, **extra_columns: Column) -> DataFrame:
    """Flatten `row` and append `names` and `extra_columns`, replacing fields of the same name."""
    extra_columns = {name: F.col(name) for name in names} | extra_columns
    input_names = [
        name
        for name in rows.schema[ROW].dataType.names
        if name.lower() not in extra_columns
    ]
    return rows.select(
        *(F.col(ROW)[name].alias(name) for name in input_names),
        *alias_columns(**extra_columns)
    )


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def uniform(*columns: Column | str) -> Column:
    """Hash columns to a pseudorandom value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) * 2.0**-53


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the materialized `df` is small enough; otherwise joins shuffle it."""
    return F.broadcast(df) if fits_broadcast(df) else df


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured size of the materialized `df` is within the broadcast limit.

    Columns must be strings, fixed-width types or structs of these.
    """
    limit = df.sparkSession.conf.get(
        MAX_BROADCAST_BYTES_SETTING, str(MAX_BROADCAST_BYTES)
    )
    row_bytes = sum(
        _estimate_bytes(quoted_col(field.name), field.dataType) for field in df.schema
    )
    total_bytes = (
        compute_aggregates(df, total=F.sum(row_bytes + _ROW_OVERHEAD_BYTES)).total or 0
    )
    return total_bytes <= int(limit)


def add_row_index(rows: DataFrame, order_by: Column, index_column: str) -> DataFrame:
    """Add a zero-based index in `order_by` order. Only partition counts use a global window."""
    position_columns = {
        "_part": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_rows = materialize(rows.orderBy(order_by).withColumns(position_columns))
    rows_before = F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")
    offsets = (
        sorted_rows.groupBy("_part")
        .agg(F.count("*").alias("_rows"), F.min("_place").alias("_first"))
        .select("_part", (rows_before - F.col("_first")).alias("_shift"))
    )
    row_index = (F.col("_place") + F.col("_shift")).alias(index_column)
    return sorted_rows.join(F.broadcast(offsets), "_part").select(
        *rows.columns, row_index
    )


def tile_block_pairs(
    rows: DataFrame, group_column: str, num_blocks: Column, num_active: Column
) -> DataFrame:
    """Replicate the rows of a large group into two-block tiles for pairwise comparison.

    Each row must have a `block` below `num_blocks`. Two blocks share a `tile` if either is among
    the first `num_active`. `partner` is the tile's other block, so matching one row's `block` to
    another's `partner` compares each pair exactly once.
    """
    num_partners = F.when(F.col("block") < num_active, num_blocks).otherwise(num_active)
    tile = F.xxhash64(
        group_column, F.least("block", "partner"), F.greatest("block", "partner")
    )
    return (
        rows.where(num_active > 0)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .withColumn("tile", tile)
    )


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return (
            sum(
                _estimate_bytes(value[field.name], field.dataType)
                for field in data_type
            )
            + 16
        )
    if isinstance(data_type, StringType):
        return F.coalesce(F.octet_length(value), F.lit(0)).cast("long") + 16
    return F.lit(8)
