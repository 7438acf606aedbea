"""Incremental refresh of the marts from new writes to the log and the current table.

The `marts_progress` table records the last processed version of each. It is written last and
every step is idempotent, so an interrupted refresh is completed by the next one.
"""

import logging
import operator
from collections.abc import Callable, Collection
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from kerbline import schemas
from kerbline.functions.times import day_start, utc_day
from kerbline.jobs.incremental import reenrich, update_history, update_run_log
from kerbline.jobs.refresh import ENRICHED, CheckResult, build_marts, run_checks
from kerbline.jobs.warehouse import MARTS, Warehouse
from kerbline.models.marts import (
    StarSchema,
    build_incident_dimension,
    build_incident_fact,
    build_location_dimension,
    build_snapshot_fact,
)
from kerbline.session import run_concurrently
from kerbline.sources.scratch import Scratch
from kerbline.sources.values import create_local_df

logger = logging.getLogger(__name__)

# Grid cells per day of the current table. A cell is dropped from the dimension once no day has it.
_DAILY_LOCATIONS = "daily_locations"


def catch_up(warehouse: Warehouse, now: datetime | None = None) -> CheckResult:
    """Refresh all marts with `update_marts`, then run data quality checks."""
    return run_checks(warehouse, update_marts(warehouse, now), now)


def update_marts(warehouse: Warehouse, built_at: datetime | None = None) -> StarSchema:
    """Recompute the days affected by new writes and return the updated, stored star schema.

    The result matches `build_marts`, except that days with late-arriving rows outside the
    enriched fact's lookback window are also re-enriched. All seven marts are built in full on
    the first call, and after any log rows have been replaced.
    """
    progress = warehouse.table("marts_progress")
    log = warehouse.log
    current = warehouse.current
    versions = (log.version(), current.version())
    last_processed = progress.read().first()
    marts_exist = last_processed and all(
        warehouse.table(name).exists() for name in MARTS
    )
    new_rows = log.appended_since(last_processed.log_version) if marts_exist else None
    if new_rows is None:
        logger.info("Building the marts from the whole log.")
        star = build_marts(warehouse, built_at=built_at, full_refresh=True)
        warehouse.table(_DAILY_LOCATIONS).replace(
            _build_daily_locations(current.read())
        )
    else:
        days = log.days_changed_since(last_processed.log_version)
        logger.info("Reworking the marts for %d days of the log.", len(days))
        with Scratch(warehouse.spark) as scratch:
            steps = (
                _plan_log_updates(warehouse, new_rows, days, built_at, scratch)
                if days
                else []
            )
            steps += _plan_current_updates(
                warehouse, current.days_changed_since(last_processed.current_version)
            )
            run_concurrently(warehouse.spark, operator.call, steps)
        star = warehouse.star_schema(built_at)
        if days:
            star.fact_snapshot_enriched = reenrich(
                warehouse.table(ENRICHED), star, days
            )
    progress.replace(
        create_local_df(warehouse.spark, [versions], schemas.MARTS_PROGRESS)
    )
    return star


def _plan_log_updates(
    warehouse: Warehouse,
    new_rows: DataFrame,
    days: Collection[date],
    built_at: datetime | None,
    scratch: Scratch,
) -> list[Callable]:
    log, table = warehouse.log, warehouse.table
    history = table("dim_incident_history")
    facts = table("fact_incident_snapshot")
    return [
        partial(update_history, history, log.read_updated_since, new_rows, scratch),
        partial(facts.replace_days, build_snapshot_fact(log.read_days(days)), days),
        partial(update_run_log, table("run_log"), log, new_rows, built_at),
    ]


def _plan_current_updates(
    warehouse: Warehouse, days: Collection[date] | None
) -> list[Callable]:
    """Return the update steps for the current table's changed `days`; None means all days."""
    update_locations = partial(_update_locations, warehouse, days)
    if days is None:
        return [
            partial(build_marts, warehouse, ["dim_incident", "fact_incident"]),
            update_locations,
        ]
    if not days:
        return []
    changed_df = warehouse.current.read_days(days)
    table = warehouse.table
    return [
        partial(
            table("dim_incident").replace_days,
            build_incident_dimension(changed_df, "loaded_at"),
            days,
        ),
        partial(
            table("fact_incident").replace_days, build_incident_fact(changed_df), days
        ),
        update_locations,
    ]


def _update_locations(warehouse: Warehouse, days: Collection[date] | None) -> None:
    """Rebuild `dim_location`, recomputing the grid cells for `days` and reusing the rest."""
    daily_locations = warehouse.table(_DAILY_LOCATIONS)
    current = warehouse.current
    if days is None or not daily_locations.exists():
        daily_locations.replace(_build_daily_locations(current.read()))
    else:
        daily_locations.replace_days(
            _build_daily_locations(current.read_days(days)), days
        )
    warehouse.table("dim_location").replace(daily_locations.read().distinct())


def _build_daily_locations(current: DataFrame) -> DataFrame:
    return build_location_dimension(
        current, day_start(utc_day("loaded_at")).alias("loaded_at")
    )
