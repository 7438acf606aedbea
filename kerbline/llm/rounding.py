"""Pivotal dependent rounding (Deville and Tillé, 1998; Srinivasan, 2001) as a tree aggregation.

Each step transfers mass between two undecided units until one is full or empty. The direction is
random and preserves both expectations. The remaining unit is then paired with the next one. Total
mass is conserved, so the selected weight differs from its expectation by less than one unit's
weight. With independent Bernoulli sampling, the error grows with the square root of the unit count.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.frames import alias_columns, uniform
from kerbline.sources.scratch import Scratch, materialize
from kerbline.sources.values import compute_aggregates

FAN_IN = 128


def pivotal_sample(units: DataFrame, seed: int = 0, fan_in: int = FAN_IN) -> DataFrame:
    """Sample `units` with the pivotal method and return the selected (group, unit) pairs.

    Each row has a `group`, a long `unit` id that is unique within it, a positive `weight`, a
    `probability` and `group_units`, the group's approximate row count. Each unit is selected with
    its probability, except the last undecided unit per group, which is rounded to the nearest
    outcome. A group's selected weight is thus within half that unit's weight of its expectation.

    Each tree node reduces about `fan_in` units to one undecided unit, regardless of group size.
    The result depends only on the input rows and `seed`.
    """
    num_leaves = F.ceil(F.col("group_units") / fan_in)
    mass = F.col("weight") * F.col("probability")
    leaf_level = units.select(
        "group",
        F.pmod(F.xxhash64("unit", F.lit(seed)), num_leaves).alias("node"),
        F.struct("unit", "weight", mass.alias("mass")).alias("open"),
    )
    with Scratch(units.sparkSession) as scratch:
        levels = [scratch.keep(_sample_within_nodes(leaf_level, seed))]
        max_node_id = compute_aggregates(levels[0], node=F.max("node")).node
        while max_node_id:
            parents = levels[-1].withColumn("node", F.floor(F.col("node") / fan_in))
            levels.append(scratch.keep(_sample_within_nodes(parents, seed)))
            max_node_id //= fan_in
        rounded_up = levels[-1].where(F.col("open.mass") * 2 >= F.col("open.weight"))
        selected = [
            level.select("group", F.explode("chosen").alias("unit")) for level in levels
        ]
        return materialize(
            reduce(DataFrame.union, selected, rounded_up.select("group", "open.unit"))
        )


def _sample_within_nodes(level: DataFrame, seed: int) -> DataFrame:
    """Reduce each tree node to its selected units (`chosen`) and one undecided unit (`open`)."""
    nodes = level.groupBy("group", "node").agg(
        F.sort_array(F.collect_list("open")).alias("queue")
    )
    initial_state = _sampling_state(F.get("queue", 0), F.array().cast("array<long>"))
    remaining = F.slice("queue", 2, F.size("queue"))
    final_state = F.aggregate(
        remaining, initial_state, lambda state, unit: _pivotal_step(state, unit, seed)
    )
    return nodes.withColumn("outcome", final_state).select("group", "node", "outcome.*")


def _pivotal_step(state: Column, next_unit: Column, seed: int) -> Column:
    pivot, selected = state["open"], state["chosen"]
    total_mass = pivot["mass"] + next_unit["mass"]

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        residual = donor.withField("mass", total_mass - recipient["weight"])
        recipient_selected = _sampling_state(
            residual, F.array_append(selected, recipient["unit"])
        )
        donor_rejected = _sampling_state(
            recipient.withField("mass", total_mass), selected
        )
        return F.when(total_mass >= recipient["weight"], recipient_selected).otherwise(
            donor_rejected
        )

    gain = F.least(pivot["weight"] - pivot["mass"], next_unit["mass"])
    loss = F.least(next_unit["weight"] - next_unit["mass"], pivot["mass"])
    pivot_gains_mass = (
        uniform(pivot["unit"], next_unit["unit"], F.lit(seed)) * (gain + loss) < loss
    )
    return F.when(pivot_gains_mass, transfer_mass(pivot, next_unit)).otherwise(
        transfer_mass(next_unit, pivot)
    )


def _sampling_state(undecided_unit: Column, selected: Column) -> Column:
    return F.struct(*alias_columns(open=undecided_unit, chosen=selected))
