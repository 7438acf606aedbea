"""Tests comparing sketches with exact results and evaluating models on held-out data."""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from kerbline.analytics.sketches import estimate_active_incidents
from kerbline.functions.geo import QUADRANTS
from kerbline.learning.forecast import forecast_hours
from kerbline.learning.incident_types import cluster_incident_types
from kerbline.learning.long_incidents import score_long_incidents
from kerbline.learning.quadrants import predict_quadrants
from kerbline.learning.zones import response_zones
from kerbline.plans import operations, predictions
from kerbline.plans.sql import get_statement
from kerbline.sources.dataset import Dataset
from tests.support import (
    at,
    create_current_df,
    make_current_row,
    collect_dicts,
    create_log_df,
    make_log_row,
    run_sql,
    collect_sorted_tuples,
)


def test_active_incident_estimates_are_within_five_percent(spark, data_dir):
    exact_rows = run_sql(
        data_dir, get_statement("exact_active_incidents") + " ORDER BY 1"
    ).to_pylist()
    estimates = collect_sorted_tuples(
        operations.approx_active_incidents(spark, data_dir)
    )
    for (day, *counts), expected in zip(estimates, exact_rows, strict=True):
        assert day == expected.pop("snapshot_day")
        assert counts == pytest.approx(list(expected.values()), rel=0.05, abs=2)


def test_trailing_windows_respect_boundaries_and_count_empty_id(spark):
    day_by_id = {"": 0, "a": 6, "b": 7, "c": 27, "d": 28}
    log_df = create_log_df(
        spark,
        *(
            make_log_row(incident_id, seen=24 * day)
            for incident_id, day in day_by_id.items()
        ),
    )
    counts = [
        row[1:] for row in collect_sorted_tuples(estimate_active_incidents(log_df))
    ]
    assert counts == [(1, 1, 1), (1, 2, 2), (1, 2, 3), (1, 1, 4), (1, 2, 4)]


def test_lag_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact_rows = run_sql(
        data_dir, get_statement("exact_ingest_lags") + " ORDER BY 1"
    ).to_pylist()
    estimates = collect_sorted_tuples(operations.approx_ingest_lag(spark, data_dir))
    for (month, version_count, *percentiles), expected in zip(
        estimates, exact_rows, strict=True
    ):
        lags = expected["lags"]
        assert (month, version_count) == (expected["update_month"], len(lags))
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * version_count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * version_count), version_count)
            assert lags[min_rank - 1] <= estimate <= lags[max_rank - 1]


def test_quadrant_accuracy_on_held_out_incidents(spark, data_dir):
    rows = collect_dicts(predictions.learn_missing_quadrant(spark, data_dir))
    assert len(rows) == len(run_sql(data_dir, get_statement("positioned_incidents")))
    assert {row["predicted_quadrant"] for row in rows} == set(QUADRANTS)
    eval_rows = [row for row in rows if row["held_out"] and row["known_quadrant"]]
    assert (
        np.mean(
            [row["known_quadrant"] == row["predicted_quadrant"] for row in eval_rows]
        )
        >= 0.85
    )


def test_quadrant_boundaries_are_learned_without_label_leakage(spark):
    def make_row(longitude, start_hour, quadrant):
        return make_current_row(
            f"{start_hour}-{longitude}", start_ts=at(start_hour), quadrant=quadrant
        ) | {
            "latitude": -70.0,
            "longitude": float(longitude),
        }

    train_rows = [
        make_row(longitude, 0, "se" if longitude < 20 else "NW")
        for longitude in range(60)
    ]
    held_out_rows = [
        make_row(longitude, hour, "NE") for longitude in (5, 55) for hour in range(1, 9)
    ]
    predicted_df = predict_quadrants(
        create_current_df(spark, *train_rows, *held_out_rows), at(1)
    ).where("held_out")
    actual = {
        (incident_id[2:], q)
        for incident_id, q in collect_sorted_tuples(
            predicted_df, "incident_id", "predicted_quadrant"
        )
    }
    assert actual == {("5", "SE"), ("55", "NW")}


def test_long_incident_scores_meet_auc_threshold(spark, data_dir):
    rows = collect_sorted_tuples(
        predictions.learn_long_incidents(spark, data_dir), "is_long", "long_score"
    )
    long_scores = np.array([score for is_long, score in rows if is_long])
    short_scores = np.array([score for is_long, score in rows if not is_long])
    assert all(0 <= score <= 1 for _, score in rows)
    assert (np.sign(long_scores[:, None] - short_scores).mean() + 1) / 2 >= 0.8


def test_forecast_captures_weekly_seasonality_without_data_leakage(spark):
    rng = np.random.default_rng(0)
    hours_per_week = 168

    def get_rate(hour):
        return 3.0 if hour % 24 in range(7, 11) and hour % hours_per_week < 120 else 0.3

    start_hours = [
        h
        for h in range(-6 * hours_per_week, 2 * hours_per_week)
        for _ in range(rng.poisson(get_rate(h)))
    ]
    rows = [
        make_current_row(str(i), start_ts=at(hour + 0.5))
        for i, hour in enumerate(start_hours)
    ]
    result = collect_dicts(forecast_hours(create_current_df(spark, *rows), at(0)))
    assert len(result) == 5 * 2 * hours_per_week
    assert sum(row["actual"] for row in result) == sum(
        hour >= 0 for hour in start_hours
    )

    nw_rows = [row for row in result if row["area"] == "NW"]
    baseline = sum(hour < 0 for hour in start_hours) / (6 * hours_per_week)
    squared_error = sum((row["actual"] - row["forecast"]) ** 2 for row in nw_rows)
    assert squared_error <= 0.7 * sum(
        (row["actual"] - baseline) ** 2 for row in nw_rows
    )

    train_df = create_current_df(
        spark, *(row for row in rows if row["start_ts"] < at(0))
    )
    train_only_forecast = collect_sorted_tuples(
        forecast_hours(train_df, at(0)), "area", "hour_start", "forecast"
    )
    assert train_only_forecast == sorted(
        (row["area"], row["hour_start"], row["forecast"]) for row in result
    )


def test_forecast_beats_constant_baseline_on_sample_data(spark, data_dir):
    rows = collect_sorted_tuples(predictions.forecast_hourly_incidents(spark, data_dir))
    actual, forecast = (
        np.array([row[n] for row in rows]).reshape(5, 336) for n in (2, 3)
    )
    assert forecast.min() >= 0
    assert ((actual - forecast) ** 2).mean() < actual.var(axis=1).mean()


def assert_compact_zones(zones_df, current_df):
    columns = ["zone", "latitude", "longitude", "centre_latitude", "centre_longitude"]
    rows = np.array(
        collect_sorted_tuples(zones_df.join(current_df, "incident_id"), *columns)
    )
    zone_ids = rows[:, 0]
    positions = rows[:, 1:3]
    centroids = rows[:, 3:]
    assert (
        set(zone_ids) == set(range(8))
        and len(np.unique(rows[:, [0, 3, 4]], axis=0)) == 8
    )
    costs = ((positions - centroids) ** 2).sum(axis=1)
    pairwise_costs = ((positions[:, None] - np.unique(centroids, axis=0)) ** 2).sum(
        axis=2
    )
    assert (costs <= pairwise_costs.min(axis=1)).all()

    def compute_inertia(points):
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert costs.sum() <= 0.2 * compute_inertia(positions)
    assert costs.sum() <= 1.02 * sum(
        compute_inertia(positions[zone_ids == zone_id]) for zone_id in range(8)
    )


def test_response_zones_are_compact(spark, data_dir):
    zones_df = predictions.cluster_response_zones(spark, data_dir)
    assert_compact_zones(zones_df, Dataset(spark, data_dir).current)


def test_eight_distinct_positions_yield_eight_zones_despite_skew(spark):
    offsets = [0] * 500 + [10**-power for power in range(1, 8)]
    rows = [
        make_current_row(str(i), latitude=46 + offset)
        for i, offset in enumerate(offsets)
    ]
    current_df = create_current_df(spark, *rows)
    assert_compact_zones(response_zones(current_df), current_df)


def test_incident_types_cluster_by_event_not_lane_or_status_details(spark):
    rng = random.Random(0)
    texts_by_category = {
        "crash": ["Crash of two cars", "Several cars crash", "CRASH, CARS DAMAGED"],
        "signals": ["Traffic signals dark", "Traffic signals stuck"],
        "ice": ["Black ice on the deck", "Black ice"],
    }
    suffixes = [
        "",
        " Kerb lane shut.",
        " Whole road shut. Crew on the way. Detour signed.",
    ]
    rows = [
        make_current_row(
            f"{category} {i}", description=f"{rng.choice(texts)}.{rng.choice(suffixes)}"
        )
        for category, texts in texts_by_category.items()
        for i in range(60)
    ]
    rows += [
        make_current_row(f"unknown {i}", description=text)
        for i, text in enumerate([None, "", "12?"])
    ]
    assignments = {
        (incident_id.split()[0], type_id, label)
        for incident_id, type_id, label in collect_sorted_tuples(
            cluster_incident_types(create_current_df(spark, *rows), max_types=3)
        )
    }
    assert len(assignments) == len({type_id for _, type_id, _ in assignments}) == 4
    assert all(category in label.split() for category, _, label in assignments)


def test_every_description_with_a_word_gets_a_type(spark):
    texts = [
        "".join(letters) for letters in itertools.product("bcdfghjklmnpqrs", repeat=3)
    ]
    texts += ["Ice. Shut.", "Fog. Shut.", "Shut.", "On the"]
    current_df = create_current_df(
        spark, *(make_current_row(text, description=text) for text in texts)
    )
    type_ids = collect_sorted_tuples(cluster_incident_types(current_df), "type_id")
    assert len(type_ids) == len(texts) > 3000 and (None,) not in type_ids


def test_sample_incidents_with_same_first_sentence_share_a_type(spark, data_dir):
    current_df = Dataset(spark, data_dir).current
    clustered_df = predictions.learn_incident_types(spark, data_dir).join(
        current_df, "incident_id"
    )
    type_counts_by_sentence = defaultdict(Counter)
    for description, type_id in collect_sorted_tuples(
        clustered_df, "description", "type_id"
    ):
        type_counts_by_sentence[(description or "").split(".")[0].lower()][type_id] += 1
    cluster_sizes = sum(type_counts_by_sentence.values(), Counter())
    assert (
        cluster_sizes.total() == current_df.count()
        and max(cluster_sizes.values()) < 0.35 * cluster_sizes.total()
    )
    assert (
        sum(max(counts.values()) for counts in type_counts_by_sentence.values())
        >= 0.98 * cluster_sizes.total()
    )


@pytest.mark.parametrize("past_rows", [0, 1])
def test_models_handle_empty_or_minimal_training_data(spark, past_rows):
    null_fields = dict.fromkeys(["description", "incident_info", "count"])
    rows = [
        make_current_row(
            str(hour), start_ts=at(hour), modified_ts=at(hour + 2), **null_fields
        )
        for hour in range(1 - past_rows, 2)
    ]
    current_df = create_current_df(spark, *rows)
    assert {
        row[-1] for row in collect_sorted_tuples(predict_quadrants(current_df, at(1)))
    } <= set(QUADRANTS)
    ((_, is_long, score),) = collect_sorted_tuples(
        score_long_incidents(current_df, at(1))
    )
    assert is_long and 0 <= score <= 1
    assert {row[1:] for row in collect_sorted_tuples(response_zones(current_df))} == {
        (0, 46.0, -31.0)
    }
    assert {
        row[1:] for row in collect_sorted_tuples(cluster_incident_types(current_df))
    } == {(None, "unknown")}
    assert len(collect_sorted_tuples(forecast_hours(current_df, at(1), hours=2))) == 10
    assert response_zones(create_current_df(spark)).isEmpty()
