"""Tests for the generic operators, each compared with a brute-force reference on random, skewed data."""

import itertools
import math
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from kerbline.operators import graph, proximity
from kerbline.operators.as_of import as_of_join
from kerbline.operators.distributions import exact_percentiles, heavy_hitters
from kerbline.operators.graph import connected_components, trace_roots
from kerbline.operators.hot_keys import SLICE, HotKeys
from kerbline.operators.intervals import bursts, hourly_concurrency
from kerbline.operators.proximity import find_latest_nearby, nearby_pairs
from kerbline.operators.timeline import Timeline
from kerbline.schemas import DOUBLE, INSTANT, LONG, TEXT, schema_of
from kerbline.sources.values import create_local_df
from tests.support import at, override_spark_conf, collect_sorted_tuples


@pytest.fixture
def draw():
    return random.Random(7)


def generate_skewed_key(rng):
    return rng.choice(["hot", "hot", "warm", str(rng.randrange(60))])


def test_timeline_windows_span_slice_boundaries(spark, draw, any_slicing):
    rows = [
        (generate_skewed_key(draw), draw.randrange(300), draw.randrange(1000))
        for _ in range(800)
    ]
    df = create_local_df(spark, rows, schema_of(key=TEXT, time=LONG, value=LONG))
    value = F.col("value")
    actual = (
        Timeline.of(df, ["key"], "time", prefer=[value.desc()])
        .with_previous("previous", value)
        # This filter leaves some slices completely empty.
        .where(~F.col("time").between(100, 220))
        .with_next("next", value)
        .with_greatest_before("greatest", value)
        .with_least_after("least", value)
        .select("key", "time", "previous", "next", "greatest", "least")
    )

    deduplicated = {(key, time): value for key, time, value in sorted(rows)}
    filtered = {
        (key, time): value
        for (key, time), value in deduplicated.items()
        if not 100 <= time <= 220
    }
    expected = []
    for key, time in filtered:
        previous = [
            None,
            *(v for (k, t), v in deduplicated.items() if k == key and t < time),
        ][-1]
        before = [v for (k, t), v in filtered.items() if k == key and t < time]
        after = [v for (k, t), v in filtered.items() if k == key and t > time]
        extremes = max(before, default=None), min(after, default=None)
        expected.append((key, time, previous, [*after, None][0], *extremes))
    assert collect_sorted_tuples(actual) == expected


def test_hot_key_slices_are_balanced_despite_skewed_times(spark, tiny_slices):
    row_id = F.col("id")
    df = spark.range(60_000, numPartitions=64).select(
        F.when(row_id % 3 == 0, -1).otherwise(row_id).alias("key"),
        F.when(row_id < 57_000, row_id).otherwise(row_id * 10**9).alias("bunched"),
        F.lit(5).alias("constant"),
    )
    skewed_df = HotKeys.find(df, ["key"], "bunched").hot_rows(df, "bunched")
    constant_df = HotKeys.find(df, ["key"], "constant").spread_points(df, "constant")
    for sliced_df in (skewed_df, constant_df):
        sizes = [
            size
            for _, size in collect_sorted_tuples(
                sliced_df.where("key = -1").groupBy(SLICE).count()
            )
        ]
        assert sum(sizes) == 20_000 and max(sizes) < 3000


def test_small_table_is_not_sliced(spark):
    assert not HotKeys.find(
        spark.range(1000).withColumn("key", F.lit(1)), ["key"], "id"
    )


def test_as_of_join_matches_range_join(spark, draw, any_slicing):
    facts = [
        (generate_skewed_key(draw), draw.choice([20, draw.randrange(-2, 42)]))
        for _ in range(600)
    ]
    versions = []
    for key in ["hot", "warm", *map(str, range(30))]:
        bounds = sorted(draw.sample(range(40), 30 if key == "hot" else 3))
        periods = itertools.pairwise([None, *bounds, None])
        versions += [
            (key, a, b, draw.random()) for a, b in periods if draw.random() < 0.7
        ]
    periods_schema = schema_of(key=TEXT, valid_from=LONG, valid_to=LONG, value=DOUBLE)
    dimensions = {
        "version": create_local_df(spark, versions, periods_schema),
        "fixed": create_local_df(
            spark, [("hot", 1), ("unused", 2)], schema_of(key=TEXT, mark=LONG)
        ),
    }
    facts_df = create_local_df(spark, facts, schema_of(key=TEXT, time=LONG))
    actual = as_of_join(facts_df, ["key"], "time", dimensions)

    def get_value_as_of(key, time):
        for version_key, start, end, value in versions:
            if (
                version_key == key
                and (start is None or start <= time)
                and (end is None or time < end)
            ):
                return value

    expected = [
        (k, t, get_value_as_of(k, t), 1 if k == "hot" else None)
        for k, t in sorted(facts)
    ]
    assert (
        collect_sorted_tuples(actual, "key", "time", "version.value", "fixed.mark")
        == expected
    )


@pytest.mark.parametrize("last_pass", [0, 100, graph.EDGES_IN_LAST_PASS])
def test_connected_components_on_path_star_and_random_graphs(
    spark, draw, monkeypatch, last_pass
):
    monkeypatch.setattr(graph, "EDGES_IN_LAST_PASS", last_pass)
    path = draw.sample(range(1000), 1000)
    edges = [
        *itertools.pairwise(path),
        *((2500, leaf) for leaf in range(2000, 3000)),
        *((draw.randrange(4000, 5000), draw.randrange(4000, 5000)) for _ in range(500)),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    # Without coalescing, no task ever sees a whole component, so several passes are needed.
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = connected_components(
            create_local_df(spark, edges, schema_of(a=LONG, b=LONG))
        )
    assert collect_sorted_tuples(actual) == sorted(
        (n, min(nodes), len(nodes)) for n, nodes in components.items()
    )


def test_small_graph_is_contracted_before_final_single_task_pass(spark, monkeypatch):
    original_join_up = graph._join_up_locally
    edge_counts = []

    def spy_join_up(edges, seed, batches_at_once):
        edge_counts.append(edges.count())
        return original_join_up(edges, seed, batches_at_once)

    monkeypatch.setattr(graph, "_join_up_locally", spy_join_up)
    edges = list(itertools.combinations(range(30), 2))
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = connected_components(
            create_local_df(spark, edges, schema_of(a=LONG, b=LONG))
        )
    assert collect_sorted_tuples(actual) == [(node, 0, 30) for node in range(30)]
    assert edge_counts[-1] < edge_counts[0] == len(edges)


@pytest.mark.parametrize("order", ["node", "scattered"])
def test_trace_roots_on_deep_and_wide_trees(spark, draw, order):
    parents = {node: node - 1 for node in range(1, 70)}
    parents |= {node: draw.randrange(-3, node) for node in range(100, 400)}

    def find_root(node, depth=0):
        return find_root(parents[node], depth + 1) if node in parents else (node, depth)

    edges_df = create_local_df(
        spark, parents.items(), schema_of(node=LONG, parent=LONG)
    )
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = trace_roots(
            edges_df.withColumn("scattered", F.xxhash64("node")), order
        )
    assert collect_sorted_tuples(actual) == [
        (n, parent, *find_root(n)) for n, parent in parents.items()
    ]


def great_circle_metres(point_a, point_b):
    def to_unit_vector(latitude, longitude):
        y = math.radians(latitude)
        x = math.radians(longitude)
        return math.cos(y) * math.cos(x), math.cos(y) * math.sin(x), math.sin(y)

    return (
        2
        * 6_371_000
        * math.asin(math.dist(to_unit_vector(*point_a), to_unit_vector(*point_b)) / 2)
    )


@pytest.mark.parametrize("crowd_size", [0, 3, proximity.CROWD_SIZE])
def test_proximity_joins_handle_dense_clusters_poles_and_antimeridian(
    spark, draw, any_slicing, monkeypatch, crowd_size
):
    monkeypatch.setattr(proximity, "CROWD_SIZE", crowd_size)
    monkeypatch.setattr(proximity, "PART_SIZE", crowd_size * 4 + 2)

    def generate_coordinates():
        lat_offset = draw.uniform(-0.004, 0.004)
        lon_offset = draw.uniform(-0.004, 0.004)
        return draw.choice(
            [
                (46.0, -31.0),
                (46 + lat_offset, -31 + lon_offset),
                (lat_offset, (lon_offset + 360) % 360 - 180),
                (70.0, draw.choice([180.0, -180.0])),
                (math.copysign(90, lat_offset) - lat_offset, draw.uniform(-180, 180)),
            ]
        )

    events = sorted(
        (at(draw.randrange(-8, 8) / 4), f"e{n}", *generate_coordinates())
        for n in range(400)
    )
    pairs = [
        (first[1], second[1])
        for first, second in itertools.combinations(events, 2)
        if second[0] - first[0] <= timedelta(minutes=30)
        and great_circle_metres(first[2:], second[2:]) <= 250
    ]
    latest = {second: first for first, second in pairs}
    schema = schema_of(time=INSTANT, id=TEXT, latitude=DOUBLE, longitude=DOUBLE)
    args = (create_local_df(spark, events, schema), 250, timedelta(minutes=30))
    id_exprs = ("first.id AS a", "second.id AS b")
    assert collect_sorted_tuples(nearby_pairs(*args).selectExpr(*id_exprs)) == sorted(
        pairs
    )
    assert collect_sorted_tuples(
        find_latest_nearby(*args).selectExpr(*id_exprs), "b", "a"
    ) == sorted(latest.items())


def test_dense_cluster_pairs_are_distributed_across_partitions(spark):
    schema = schema_of(id=LONG, time=INSTANT, latitude=DOUBLE, longitude=DOUBLE)
    events_df = create_local_df(
        spark, [(n, at(0), 46.0, -31.0) for n in range(6000)], schema
    )
    pairs_df = nearby_pairs(events_df, 250, timedelta(minutes=30))
    partition_sizes = [
        count for _, count in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == math.comb(6000, 2)
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_multi_year_interval_yields_each_hour_once(spark):
    schema = schema_of(key=TEXT, start=INSTANT, end=INSTANT)
    df = create_local_df(spark, [("a", at(0), at(25_000))], schema)
    hours = collect_sorted_tuples(
        hourly_concurrency(df, ["key"], "start", "end"), "hour_start"
    )
    assert hours == [(at(hour),) for hour in range(25_000)]


def test_hourly_concurrency_matches_quarter_hour_counts(spark, draw):
    starts = [draw.randrange(-200, 200) for _ in range(120)]
    intervals = [
        (draw.choice("ab"), start, start + draw.choice([1, 2, 4, 30]))
        for start in starts
    ]
    expected = []
    for key, hour in itertools.product("ab", range(-60, 70)):
        active_sets = [
            {
                n
                for n, (k, start, end) in enumerate(intervals)
                if k == key and start <= quarter < end
            }
            for quarter in range(4 * hour, 4 * hour + 4)
        ]
        if any(active_sets):
            expected.append(
                (
                    key,
                    at(hour),
                    len(set().union(*active_sets)),
                    max(map(len, active_sets)),
                )
            )
    rows = [(key, at(start / 4), at(end / 4)) for key, start, end in intervals]
    df = create_local_df(spark, rows, schema_of(key=TEXT, start=INSTANT, end=INSTANT))
    assert (
        collect_sorted_tuples(hourly_concurrency(df, ["key"], "start", "end"))
        == expected
    )


def test_peak_concurrency_in_dense_hour_matches_brute_force(spark, draw):
    starts = [at(0) + timedelta(seconds=draw.randrange(600) / 4) for _ in range(300)]
    rows = [
        ("key", start, start + timedelta(seconds=draw.randrange(1, 25)))
        for start in starts
    ]
    peak = max(sum(start <= ts < end for _, start, end in rows) for ts in starts)
    df = create_local_df(spark, rows, schema_of(key=TEXT, start=INSTANT, end=INSTANT))
    assert collect_sorted_tuples(hourly_concurrency(df, ["key"], "start", "end")) == [
        ("key", at(0), 300, peak)
    ]


def test_burst_gap_threshold_is_inclusive(spark, any_slicing):
    hours = [*range(0, 40, 2), 38, 40.001, 41, 41]
    rows = [
        ("key", at(hour), f"member {index % 7}") for index, hour in enumerate(hours)
    ] * 2
    events_df = create_local_df(
        spark, rows, schema_of(key=TEXT, time=INSTANT, member=TEXT)
    )
    actual = bursts(events_df, ["key"], "time", "member", timedelta(hours=2))
    assert collect_sorted_tuples(actual) == [
        ("key", at(0), at(38), 7),
        ("key", at(40.001), at(41), 3),
    ]


def test_exact_percentiles_match_sort_based_reference(spark, draw):
    rows = [
        (generate_skewed_key(draw), draw.choice([7, draw.randrange(-5000, 50_000)]))
        for _ in range(900)
    ]
    df = create_local_df(spark, rows, schema_of(key=TEXT, value=LONG))
    actual = collect_sorted_tuples(
        exact_percentiles(df, ["key"], "value", {"p50": 50, "p90": 90})
    )
    assert len(actual) == len(dict(rows))
    for key, count, median, p90, mean in actual:
        values = sorted(value for row_key, value in rows if row_key == key)
        assert count == len(values) and mean == pytest.approx(sum(values) / count)
        assert (median, p90) == (
            values[(count - 1) // 2],
            values[(9 * count - 1) // 10],
        )


def test_heavy_hitters_are_exact_at_threshold(spark):
    values = [""] * 20 + ["under"] * 19 + [None] * 500 + [str(n) for n in range(1461)]
    df = create_local_df(
        spark, [(v, "same") for v in values], schema_of(a=TEXT, b=TEXT)
    )
    assert collect_sorted_tuples(heavy_hitters(df, ["a", "b"], 100)) == [
        ("a", "", 20),
        ("b", "same", 2000),
    ]
