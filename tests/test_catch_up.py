"""Tests that incremental mart updates match a full rebuild and rewrite only affected partitions."""

import pytest

from kerbline.clock import to_utc
from kerbline.jobs import catch_up
from kerbline.jobs.merge import merge_candidates, rebuild
from kerbline.jobs.refresh import ENRICHED, build_marts
from kerbline.jobs.warehouse import MARTS
from kerbline.models.current import get_latest_rows
from tests import awkward_data
from tests.support import (
    assert_same_rows,
    at,
    collect_dicts,
    create_log_df,
    make_log_row,
    collect_sorted_tuples,
)


def load(warehouse, rows, hour):
    appended_df = warehouse.log.append(create_log_df(warehouse.spark, *rows))
    merge_candidates(warehouse, get_latest_rows(appended_df), at(hour))


def assert_marts_match_derived(
    warehouse, built_at, mart_names=MARTS.keys() - {ENRICHED}
):
    derived = warehouse.star_schema(built_at, derive=MARTS)
    for name in mart_names:
        assert_same_rows(
            collect_dicts(warehouse.table(name).read()),
            collect_dicts(getattr(derived, name)),
        )


def test_incremental_update_with_new_and_late_rows_matches_full_rebuild(warehouse):
    rows = awkward_data.log_rows()
    older_rows = [row for row in rows if row["snapshot_ts"] < to_utc("2026-02-14")]
    newer_rows = [row for row in rows if row["snapshot_ts"] >= to_utc("2026-02-14")]
    for hour, batch in {0: older_rows[5:], 24: newer_rows + older_rows[:5]}.items():
        load(warehouse, batch, hour)
        star = catch_up.update_marts(warehouse, at(hour))
    assert_marts_match_derived(warehouse, at(24))
    assert star.run_log.groupBy().sum("rows_loaded").first()[0] == len(rows)


def test_interrupted_update_resumes_without_rewriting_old_partitions(
    warehouse, monkeypatch
):
    load(warehouse, [make_log_row("A", 5, 5)], 5)
    load(warehouse, [make_log_row("C", 200, 200)], 200)
    catch_up.update_marts(warehouse, at(201))
    # B's snapshot arrives late, well outside the enriched fact's lookback window.
    warehouse.log.append(create_log_df(warehouse.spark, make_log_row("B", 50, 50)))
    # C's current row is replaced within its partition, so the partition's row count is unchanged.
    load(warehouse, [make_log_row("C", 201, 202, count=2)], 202)

    def raise_interrupted(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(catch_up, "reenrich", raise_interrupted)
        catch_up.update_marts(warehouse, at(202))
    star = catch_up.update_marts(warehouse, at(203))

    assert_marts_match_derived(warehouse, at(203))
    assert collect_sorted_tuples(star.fact_snapshot_enriched, "incident_id") == [
        ("A",),
        ("B",),
        ("C",),
        ("C",),
    ]
    for name in MARTS.keys() - {"dim_location", "run_log"}:
        (first_partition,) = (
            f for f in warehouse.table(name).live_folders() if f.endswith("2026-01-10")
        )
        assert "write=000001" in first_partition


def test_updated_incident_moves_to_new_dimension_partition(warehouse):
    load(warehouse, [make_log_row("A", 5, 5, description="Old")], 5)
    load(warehouse, [make_log_row("B", 50, 50, description="Stays")], 50)
    catch_up.update_marts(warehouse, at(51))
    load(warehouse, [make_log_row("A", 200, 200, description="New")], 200)
    incidents_df = catch_up.update_marts(warehouse, at(201)).dim_incident

    assert collect_sorted_tuples(incidents_df, "incident_id", "description") == [
        ("A", "New"),
        ("B", "Stays"),
    ]
    assert warehouse.table("dim_incident").days_changed_since(1) == {
        at(5).date(),
        at(200).date(),
    }


def test_removes_orphaned_locations_and_skips_unaffected_partitions(warehouse):
    def make_row(incident, hour, latitude):
        return make_log_row(incident, hour, hour, latitude=latitude)

    load(warehouse, [make_row("stays", 5, 51.1)], 5)
    load(warehouse, [make_row("A", 50, 51.1), make_row("B", 50, 51.2)], 50)
    catch_up.update_marts(warehouse, at(51))
    load(warehouse, [make_row("A", 200, 51.3), make_row("B", 200, 51.3)], 200)
    locations_df = catch_up.update_marts(warehouse, at(201)).dim_location

    assert collect_sorted_tuples(locations_df, "latitude") == [(51.1,), (51.3,)]
    rewritten_days = warehouse.table("daily_locations").days_changed_since(1)
    assert rewritten_days == {at(50).date(), at(200).date()}


def test_unchanged_log_is_not_reprocessed(spark, warehouse):
    warehouse.log.append(create_log_df(spark, make_log_row("A"), make_log_row("B")))
    catch_up.update_marts(warehouse)
    rebuild(warehouse)
    assert catch_up.update_marts(warehouse).dim_incident.count() == 2
    assert warehouse.table("dim_incident_history").version() == 1


@pytest.mark.parametrize(
    "first_rows", [[], [make_log_row("X", 5, 5)]], ids=["shorter", "as long"]
)
def test_update_after_log_overwrite_matches_full_rebuild(spark, warehouse, first_rows):
    load(warehouse, [make_log_row("A", 5, 5), make_log_row("B", 200, 200)], 200)
    catch_up.update_marts(warehouse, at(201))
    warehouse.log.replace(
        create_log_df(spark, *first_rows, make_log_row("B", 200, 200))
    )
    catch_up.update_marts(warehouse, at(202))
    assert_marts_match_derived(warehouse, at(202), MARTS)


def test_late_row_rewrites_its_partition_and_lookback_window_preserving_duplicates(
    warehouse,
):
    load(warehouse, [make_log_row("A", 1, 24 * day + 5) for day in range(10)] * 2, 230)
    catch_up.update_marts(warehouse, at(230))
    load(warehouse, [make_log_row("late", 30, 30)], 231)
    catch_up.update_marts(warehouse, at(231))

    enriched_table = warehouse.table(ENRICHED)
    assert enriched_table.days_changed_since(1) == {
        at(24 * day).date() for day in (1, 7, 8, 9)
    }
    assert_marts_match_derived(warehouse, at(231), MARTS)
    rows_before = collect_dicts(enriched_table.read())
    assert_same_rows(
        collect_dicts(build_marts(warehouse, [ENRICHED]).fact_snapshot_enriched),
        rows_before,
    )
