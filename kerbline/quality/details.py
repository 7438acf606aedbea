"""Detailed metrics and failing values for debugging data quality check failures."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.times import utc_day
from kerbline.models.marts import StarSchema
from kerbline.operators import checks
from kerbline.quality import rules


def count_missing_values(star: StarSchema) -> DataFrame:
    """Count the nulls in each required column."""
    return _union_by_model(
        (model, checks.count_nulls(getattr(star, model), columns))
        for model, columns in rules.REQUIRED_COLUMNS.items()
    )


def repeated_values(
    star: StarSchema, extra_models: Mapping[str, tuple[DataFrame, str]] | None = None
) -> DataFrame:
    """Find duplicate values in each unique column, including those in `extra_models`."""
    models = {
        model: (getattr(star, model), key)
        for model, key in rules.UNIQUE_COLUMNS.items()
    }
    return _union_by_model(
        (
            model,
            _label_violations(
                checks.find_duplicate_values(df, column), column, "repeated_value"
            ),
        )
        for model, (df, column) in {**models, **(extra_models or {})}.items()
    )


def find_grain_violations(
    star: StarSchema,
    extra_models: Mapping[str, tuple[DataFrame, Sequence[str]]] | None = None,
) -> DataFrame:
    """Find duplicate keys at each declared grain, including those in `extra_models`."""
    models = {
        model: (getattr(star, model), grain) for model, grain in rules.GRAINS.items()
    }
    duplicates = _union_by_model(
        (model, checks.find_duplicate_keys(df, grain))
        for model, (df, grain) in {**models, **(extra_models or {})}.items()
    )
    return duplicates.select(
        *duplicates.drop(checks.ROW_COUNT).columns, checks.ROW_COUNT
    )


def find_orphaned_values(star: StarSchema) -> DataFrame:
    """Find foreign key values that are missing from the referenced dimension."""
    violations = []
    for model, column, dimension in rules.FOREIGN_KEYS:
        orphans = checks.find_orphans(
            getattr(star, model), getattr(star, dimension), column
        )
        violations.append((model, _label_violations(orphans, column, "missing_value")))
    return _union_by_model(violations).withColumnRenamed(checks.ROW_COUNT, "child_rows")


def fallback_rate(
    enriched: DataFrame, threshold: float = rules.MAX_FALLBACK_SHARE
) -> DataFrame:
    """Return one row with the fallback count and rate, and whether the rate is within threshold."""
    return enriched.agg(
        F.count("*").alias("total_rows"),
        F.count_if("used_current_fallback").alias("fallback_rows"),
        rules.fallback_share().alias("fallback_share"),
        rules.is_fallback_within_limit(threshold).alias("passed"),
    )


def freshness(
    facts: DataFrame,
    run_log: DataFrame,
    check_times: Sequence[datetime],
    max_age: timedelta = rules.MAX_AGE,
) -> DataFrame:
    """Check the freshness of the snapshot facts and run log, returning one row per check time."""
    latest_day = (
        facts.groupBy(utc_day("snapshot_ts"))
        .agg(F.max("snapshot_ts").alias("newest"), F.count("*").alias("rows"))
        .agg(F.max(F.struct("newest", "rows")))
    )
    check_results = (
        F.struct(
            F.lit(now).alias("checked_at"),
            F.lit(now - max_age).alias("limit"),
            F.count("*").alias("total_runs"),
            rules.count_recent_rows(now, max_age).alias("recent_runs"),
            rules.is_fresh(now, max_age).alias("recent_runs_passed"),
        )
        for now in check_times
    )
    max_snapshot_ts = F.col("latest.newest")
    row_count = F.coalesce("latest.rows", F.lit(0))
    return (
        run_log.agg(F.array(*check_results).alias("verdicts"))
        .select(F.inline("verdicts"))
        .withColumn("latest", latest_day.scalar())
        .select(
            "checked_at",
            max_snapshot_ts.alias("max_snapshot_ts"),
            F.coalesce(max_snapshot_ts >= F.col("limit"), F.lit(True)).alias(
                "freshness_passed"
            ),
            "total_runs",
            "recent_runs",
            "recent_runs_passed",
            row_count.alias("latest_day_rows"),
            (row_count > 0).alias("latest_day_volume_passed"),
        )
    )


def _label_violations(violations: DataFrame, column: str, value_name: str) -> DataFrame:
    return violations.select(
        F.lit(column).alias("column_name"),
        F.col(column).alias(value_name),
        checks.ROW_COUNT,
    )


def _union_by_model(results: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    labelled = (df.select(F.lit(model).alias("model"), "*") for model, df in results)
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )
