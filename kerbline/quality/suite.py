"""Run the warehouse's data quality checks and combine the results into one report."""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline import schemas
from kerbline.functions.geo import QUADRANTS
from kerbline.models.marts import StarSchema
from kerbline.operators import checks
from kerbline.quality import rules
from kerbline.session import run_concurrently
from kerbline.sources.values import create_local_df


@dataclass(frozen=True)
class Check:
    """A data quality check on the table named by `model`.

    `violations` is an aggregate expression evaluated on the table, or on the DataFrame returned
    by `offenders` if set. Checks without `offenders` share a single scan of their table.
    """

    model: str
    name: str
    violations: Column
    subject: str = ""
    offenders: Callable[[DataFrame], DataFrame] | None = None


def check_report(
    star: StarSchema,
    now: datetime,
    models: Collection[str] | None = None,
    max_age: timedelta = rules.MAX_AGE,
) -> DataFrame:
    """Check `models` (default: all tables) and return each check's violation count and status."""
    check_groups = defaultdict(list)
    for check in [*_column_checks(star), *_table_checks(now, max_age)]:
        if models is None or check.model in models:
            check_groups[check.model, check.offenders].append(check)
    spark = star.bronze_incidents.sparkSession
    tables = {model: getattr(star, model) for model, _ in check_groups}
    results = run_concurrently(spark, partial(_evaluate, tables), check_groups.values())
    return create_local_df(spark, chain(*results), schemas.CHECK_REPORT).coalesce(1)


def _column_checks(star: StarSchema) -> Iterator[Check]:
    row_count = F.count("*")
    for model, columns in rules.REQUIRED_COLUMNS.items():
        for column in columns:
            yield Check(model, "not_null", F.count_if(F.isnull(column)), column)
    for model, column in rules.UNIQUE_COLUMNS.items():
        yield Check(
            model,
            "unique",
            row_count,
            column,
            partial(checks.find_duplicate_values, column=column),
        )

    def find_duplicates(df: DataFrame, grain: Sequence[str]) -> DataFrame:
        return checks.find_duplicate_keys(star.with_same_keys(df), grain)

    for model, grain in rules.GRAINS.items():
        yield Check(
            model,
            "unique_combination",
            row_count,
            offenders=partial(find_duplicates, grain=grain),
        )
    find_invalid = partial(
        checks.find_unaccepted_values, column="quadrant", accepted=QUADRANTS
    )
    yield Check("dim_location", "accepted_values", row_count, "quadrant", find_invalid)

    def find_orphans(facts: DataFrame, column: str, dimension: str) -> DataFrame:
        return checks.find_orphans(facts, getattr(star, dimension), column)

    orphan_count = F.coalesce(F.sum(checks.ROW_COUNT), F.lit(0))
    for model, column, dimension in rules.FOREIGN_KEYS:
        find_missing_keys = partial(find_orphans, column=column, dimension=dimension)
        yield Check(model, "relationships", orphan_count, column, find_missing_keys)


def _table_checks(now: datetime, max_age: timedelta) -> list[Check]:
    find_multiple_current = partial(checks.find_multiple_current, keys=["incident_id"])
    is_stale = ~rules.is_fresh(now, max_age)
    return [
        Check(
            "dim_incident_history",
            "one_current",
            F.count("*"),
            offenders=find_multiple_current,
        ),
        Check(
            "dim_incident_history",
            "validity_window",
            F.count_if(checks.has_empty_period()),
        ),
        Check(
            "fact_snapshot_enriched",
            "asof_attributes",
            F.count_if(rules.lacks_attributes()),
        ),
        Check(
            "fact_snapshot_enriched", "fallback_rate", ~rules.is_fallback_within_limit()
        ),
        Check("fact_incident_snapshot", "freshness", is_stale),
        # The latest day is derived from the data, so it has no rows only if the table is empty.
        Check("fact_incident_snapshot", "latest_day_volume", F.count("*") == 0),
        Check("run_log", "recent_runs", is_stale),
    ]


def _evaluate(tables: Mapping[str, DataFrame], group: Sequence[Check]) -> list[tuple]:
    """Evaluate checks that share a table and `offenders` function, and return their report rows."""
    df = tables[group[0].model]
    find_violations = group[0].offenders
    counts = (
        (find_violations(df) if find_violations else df)
        .agg(*(c.violations for c in group))
        .first()
    )
    return [
        (check.model, check.name, check.subject, int(count), not count)
        for check, count in zip(group, counts, strict=True)
    ]
