"""Tests for pivotal sampling and source mixing."""

import random
import re
from collections import defaultdict

import pytest

from kerbline.llm import queries
from kerbline.llm.mixing import MixConfig, apply_mix, build_cyclic_weights, plan_mix
from kerbline.llm.rounding import pivotal_sample
from tests.llm.support import table
from tests.support import get_executed_plan, collect_sorted_tuples

UNITS_SCHEMA = (
    "group long, unit long, weight long, probability double, group_units long"
)


def test_pivotal_sample_preserves_inclusion_probabilities_and_group_totals(spark):
    rng, num_groups = random.Random(0), 400
    units = [(rng.randint(1, 9), rng.random()) for _ in range(60)]
    rows = [
        (group, group * 100 + index, *unit, len(units))
        for group in range(num_groups)
        for index, unit in enumerate(units)
    ]
    sampled = collect_sorted_tuples(
        pivotal_sample(table(spark, UNITS_SCHEMA, rows), fan_in=4)
    )
    totals = defaultdict(int)
    sample_counts = defaultdict(int)
    for group, unit in sampled:
        totals[group] += units[unit % 100][0]
        sample_counts[unit % 100] += 1
    expected = sum(weight * probability for weight, probability in units)
    assert all(abs(totals[group] - expected) <= 9 / 2 for group in range(num_groups))
    assert all(
        abs(sample_counts[n] / num_groups - probability) < 0.1
        for n, (_, probability) in enumerate(units)
    )
    assert (
        collect_sorted_tuples(
            pivotal_sample(table(spark, UNITS_SCHEMA, rows[::-1]).coalesce(3), fan_in=4)
        )
        == sampled
    )


def test_targets_are_capped_and_excess_is_redistributed(spark):
    # B, a, z, é and null have weights 5, 2, 1, 5 and 2. B and é are capped first, a after redistribution.
    sizes = {"B": [10], "a": [30, 30], "z": [10] * 50, "é": [0, 0], None: [10] * 43}
    rows = [
        (source, "x\t" * size or None)
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ]
    rows = [(index or None, *row, "clash") for index, row in enumerate(rows)]
    input_df = table(
        spark, "doc_id long, source string, text string, size string", rows
    )
    plan = plan_mix(input_df, build_cyclic_weights(input_df, (5, 2, 1))).collect()
    targets = {"B": 30, "a": 180, "z": 790 / 3, "é": 0, None: 1580 / 3}
    assert len(plan) == len(rows) and all(
        row.taken == row.size * row.copies for row in plan
    )
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    for source, target in targets.items():
        assert abs(sum(row.taken for row in plan if row.source == source) - target) <= 5


def test_apply_mix_upsamples_rows_and_drops_unweighted_sources(spark):
    rows = [(1, "a", "x " * 200_000)] * 2 + [(2, "b", "y " * 400_000)]
    input_df = table(spark, "doc_id long, source string, text string", rows)
    mixed_df = apply_mix(
        input_df,
        table(spark, "source string, weight int", [("a", 1)]),
        MixConfig(budget=1),
    )
    assert (
        mixed_df.columns == input_df.columns
        and collect_sorted_tuples(mixed_df, "doc_id") == [(1,)] * 4
    )


def test_source_mix_query_meets_targets_within_tolerance(spark, data_dir):
    plan_df = queries.compute_source_mix(spark, data_dir)
    rows_by_source = defaultdict(list)
    assert not re.search("Python|Arrow", get_executed_plan(plan_df))
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        assert sum(row.size for row in rows) == rows[0].source_size
        deviation = abs(sum(row.taken for row in rows) - rows[0].target)
        assert (
            deviation <= max(row.size for row in rows) / 2
            and max(row.copies for row in rows) <= 3
        )
    first_rows = [rows[0] for rows in rows_by_source.values()]
    assert sum(row.target for row in first_rows) == pytest.approx(
        sum(r.source_size for r in first_rows)
    )
