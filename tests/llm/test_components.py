from random import Random

import numpy as np
from pyspark.sql import functions as F

from cellarwork.llm import joins
from cellarwork.llm.components import min_per_component, union_sets


def reference_components(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def test_union_sets_uses_smallest_element_as_root():
    edge_batches = np.random.default_rng(0).integers(0, 300, (2, 2, 110))
    roots = np.arange(300)
    for left, right in edge_batches:
        union_sets(roots, left, right)
    edges = [edge for left, right in edge_batches for edge in zip(left, right)]
    assert dict(enumerate(roots)) == reference_components(range(300), edges)


def test_min_per_component_handles_chain_star_and_isolated_nodes(spark):
    chain = Random(1).sample(range(24), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((300, leaf) for leaf in range(100, 300)),
        (50, 50),
    ] * 2
    nodes_df = spark.range(302).selectExpr("id AS node", "id + 1000 AS value")
    result_df = min_per_component(
        nodes_df, spark.createDataFrame(edges, "a long, b long"), "value"
    )
    expected = reference_components(range(302), edges)
    assert sorted(result_df.collect()) == [
        (node, root + 1000) for node, root in expected.items()
    ]


def test_salted_join_spreads_skewed_key_across_partitions(spark, setting):
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.shuffle.partitions", "16")
    skewed_df = spark.range(3000).selectExpr(
        "id", "IF(id < 2990, 0, nullif(id, 2999)) AS key"
    )
    lookup_df = spark.range(2995).selectExpr("id AS key", "-id AS answer")
    joined_df = joins.salted_join(skewed_df, lookup_df, "key", "id", "left")
    actual = joined_df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
    assert len(actual) == 3000 and actual["answer"].isna().sum() == 5
    assert actual["task"].value_counts().max() < 1000


def test_filter_by_ids_is_consistent_with_and_without_broadcast(spark, monkeypatch):
    df = spark.sql("SELECT explode(array(1, 2, 2, NULL, 3)) AS key, 0 AS listed_id")
    ids_df = spark.sql("SELECT explode(array(2, NULL))")
    for broadcast_limit in (10, 0):
        monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", broadcast_limit)
        filtered_df = joins.filter_by_ids(df, df["key"], ids_df, keep=False)
        assert sorted(filtered_df.collect()) == [(1, 0), (3, 0)]
