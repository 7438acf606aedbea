"""Small synthetic corpora and brute-force reference implementations of shared operator logic."""

import random

from pyspark.sql.types import StructType

from kerbline.llm.frames import MAX_BROADCAST_BYTES_SETTING
from kerbline.sources.values import create_local_df

# Disable broadcast joins so that small tables get the same query plans as large ones.
NO_BROADCASTS = {
    MAX_BROADCAST_BYTES_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def table(spark, schema_ddl, rows):
    return create_local_df(spark, rows, StructType.fromDDL(schema_ddl))


def documents(spark, rows):
    return table(spark, "doc_id long, text string", rows)


def generate_random_words(seed, count, alphabet="bcdfglmnprvaeiou"):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(4, 8))) for _ in range(count)]


def find_connected_components(node_ids, edges):
    """Map each node id to the smallest id in its connected component."""
    components = {node: {node} for node in node_ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
