"""Data quality trends for the feed. The checks count issues; these reports show when they began."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline import schemas
from kerbline.functions.times import utc_day, utc_month
from kerbline.models.records import FAULTY_FIELDS, TYPED, validate


def count_field_errors_by_month(records: DataFrame) -> DataFrame:
    """Count invalid records per start month and field, with their share of the month's records.

    One invalid record fails the month's backfill. Records without a valid start have a null month.
    """
    month = utc_month(f"{TYPED}.start_ts").alias("start_month")
    return (
        validate(records)
        .groupBy(month, FAULTY_FIELDS)
        .count()
        .withColumn("in_month", F.sum("count").over(Window.partitionBy("start_month")))
        .withColumn("field", F.explode(F.split(FAULTY_FIELDS, ",")))
        .where(F.col("field") != "")
        .groupBy("start_month", "field")
        .agg(
            F.sum("count").alias("records"),
            (F.sum("count") / F.max("in_month")).alias("share"),
        )
    )


def compute_daily_null_rates(log: DataFrame) -> DataFrame:
    """Compute each optional column's null rate per snapshot day and across all prior days."""
    optional_cols = [
        name for name in schemas.LOG.names if name not in schemas.LOG_REQUIRED
    ]
    daily_counts = log.groupBy(utc_day("snapshot_ts").alias("snapshot_day")).agg(
        F.count("*").alias("total_rows"),
        *(F.count_if(F.isnull(name)).alias(name) for name in optional_cols),
    )
    column_window = Window.partitionBy("column_name").orderBy("snapshot_day")
    prior_days = column_window.rowsBetween(Window.unboundedPreceding, -1)
    rates = {
        "null_share": F.col("null_rows") / F.col("total_rows"),
        "usual_share": F.sum("null_rows").over(prior_days)
        / F.sum("total_rows").over(prior_days),
    }
    counts = daily_counts.unpivot(
        ["snapshot_day", "total_rows"], optional_cols, "column_name", "null_rows"
    )
    return counts.withColumns(rates).select(
        "snapshot_day", "column_name", "null_rows", *rates
    )
