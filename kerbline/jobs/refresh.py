"""Jobs that build the star schema and run its data quality checks."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.clock import to_utc
from kerbline.jobs.incremental import reenrich
from kerbline.jobs.warehouse import MARTS, Warehouse
from kerbline.models.history import KEY, TRACKED_COLUMNS
from kerbline.models.marts import StarSchema, build_incident_dimension
from kerbline.operators.scd2 import repair_periods
from kerbline.quality.rules import MAX_AGE
from kerbline.quality.suite import check_report
from kerbline.session import run_concurrently

logger = logging.getLogger(__name__)

ENRICHED = "fact_snapshot_enriched"


@dataclass(frozen=True)
class CheckResult:
    """The stored check report and its failed checks, formatted as `model.check(subject)`."""

    report: DataFrame
    failures: tuple[str, ...]

    @property
    def passed(self) -> bool:
        """Whether every check passed."""
        return not self.failures


def build_marts(
    warehouse: Warehouse,
    marts: Collection[str] = tuple(MARTS),
    built_at: datetime | None = None,
    full_refresh: bool = False,
) -> StarSchema:
    """Write the selected marts and return the updated star schema.

    Each mart is overwritten, except that an existing enriched fact table is only recomputed over
    its lookback window unless `full_refresh` is set. Unselected marts are read from their tables
    if those exist, and are otherwise derived on demand.
    """
    if unknown := set(marts) - set(MARTS):
        raise ValueError(f"Unknown marts {sorted(unknown)}; choose from {list(MARTS)}.")
    star = warehouse.star_schema(built_at, derive=marts)
    if "dim_incident" in marts:
        # Partition like the current table, so that a catch-up can rewrite only the affected days.
        star.dim_incident = build_incident_dimension(star.silver_incidents, "loaded_at")

    def overwrite_mart(name: str) -> None:
        setattr(star, name, warehouse.table(name).replace(getattr(star, name)))

    # Only the enriched fact table depends on other marts.
    run_concurrently(
        warehouse.spark, overwrite_mart, [name for name in marts if name != ENRICHED]
    )
    if ENRICHED in marts:
        if full_refresh or not warehouse.table(ENRICHED).exists():
            overwrite_mart(ENRICHED)
        else:
            star.fact_snapshot_enriched = reenrich(warehouse.table(ENRICHED), star)
    return star


def run_checks(
    warehouse: Warehouse,
    star: StarSchema,
    now: datetime | None = None,
    models: Collection[str] | None = None,
    max_age: timedelta = MAX_AGE,
) -> CheckResult:
    """Run all checks, or those for `models`, without failing fast, and store the report."""
    report = warehouse.table("check_report").replace(
        check_report(star, to_utc(now), models, max_age)
    )
    failed = report.where(~F.col("passed")).collect()
    failed_names = sorted(
        f"{row.model}.{row.check_name}({row.subject})" for row in failed
    )
    result = CheckResult(report, tuple(failed_names))
    if result.passed:
        logger.info("All checks passed.")
    else:
        logger.warning("%d checks failed: %s", len(failed), ", ".join(result.failures))
    return result


def refresh(
    warehouse: Warehouse,
    marts: Collection[str] | None = None,
    *,
    built_at: datetime | None = None,
    checked_at: datetime | None = None,
    full_refresh: bool = False,
) -> CheckResult:
    """Build and check the selected marts (default: all). Failed checks do not block writes."""
    star = build_marts(warehouse, marts or MARTS, built_at, full_refresh)
    return run_checks(warehouse, star, checked_at or built_at, marts or None)


def repair_history(warehouse: Warehouse, history: DataFrame) -> DataFrame:
    """Store and return a repaired copy of `history`, quarantining rows with null `valid_from`."""
    warehouse.table("quarantined_history").replace(
        history.where(F.isnull("valid_from"))
    )
    return warehouse.table("repaired_history").replace(
        repair_periods(history, KEY, TRACKED_COLUMNS)
    )
