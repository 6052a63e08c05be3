"""Find near-duplicate embeddings by cosine similarity, using one small-world graph per shard.

Identical vectors are deduplicated first. Each label's distinct vectors are then hash-partitioned
into shards, and each vector queries every shard of its label. Regardless of label size, a task
processes one shard and a bounded number of queries, and returns counts and a spanning forest
instead of pairs. Total work per label scales with its row count times its shard count, so shards
should be as large as executor resources allow.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarwork.errors import SettingError
from cellarwork.execution import stage
from cellarwork.llm.components import min_per_component, union_sets
from cellarwork.llm.joins import salted_join
from cellarwork.llm.shard_search import ShardIndex, normalize_vectors

QUERY_BLOCK_ROWS = 512


@dataclass(frozen=True)
class EmbeddingSettings:
    """Settings for embedding deduplication.

    Each task indexes about ``shard_rows`` vectors and runs queries from ``shards_per_task`` shards.
    ``degree`` is the number of graph edges per node. ``beam`` is the initial beam width, which is
    increased until recall measured against brute-force search reaches ``min_recall``.
    """

    min_cosine: float = 0.98
    min_recall: float = 0.99
    shard_rows: int = 20_000
    shards_per_task: int = 4
    degree: int = 16
    beam: int = 16

    def __post_init__(self) -> None:
        if not (0 < self.min_cosine <= 1 and 0 < self.min_recall <= 1):
            raise SettingError(
                "The cosine and the recall must be above 0 and at most 1."
            )
        if min(self.shard_rows, self.shards_per_task, self.beam, self.degree - 1) < 1:
            raise SettingError("The sizes must be positive, and the degree at least 2.")


def find_embedding_duplicates(
    embeddings: DataFrame,
    settings: EmbeddingSettings = EmbeddingSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Cluster near-duplicates and return each row's id, ``n_links``, ``component_id`` and ``kept``.

    Rows match if their labels are equal and their cosine similarity is at least ``min_cosine``.
    Without a ``label_column``, all rows are compared. ``n_links`` counts direct matches with other
    rows, ``component_id`` is the smallest id in the connected component, and ``kept`` marks the
    row with that id.

    Null labels never match, nor do vectors that are null, empty or zero or contain a null or
    non-finite element. Vectors of different lengths never match. Duplicate input rows match each
    other and all appear in the output. A null id is kept only if its component has no non-null id.
    """
    vector = F.col(vector_column)
    label = F.col(label_column) if label_column else F.lit(0)
    hashes = (F.xxhash64(F.lit(seed), label, vector) for seed in (0, 1))
    digest = F.concat(*(F.lpad(F.hex(hash_value), 16, "0") for hash_value in hashes))
    keyed_df = embeddings.select(
        F.col(id_column).alias("id"),
        F.when(
            label.isNotNull() & _has_finite_nonzero_norm(vector), F.unhex(digest)
        ).alias("node"),
        F.to_json(F.struct(label, F.size(vector))).alias("group"),
        vector.alias("vector"),
    )
    grouped = keyed_df.filter("node IS NOT NULL").groupBy("node", "group")
    nodes = stage(
        grouped.agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        ),
        "distinct-vectors",
    )
    matches = stage(_search_shards(nodes, settings), "vector-links")
    exact_matches = nodes.select("node", (F.col("copies") - 1).alias("n_links"))
    degrees = (
        exact_matches.unionByName(matches.drop("partner"))
        .groupBy("node")
        .sum("n_links")
    )
    components = min_per_component(nodes, matches.select("node", "partner"), "id")
    node_stats = components.join(degrees.toDF("node", "n_links"), "node")
    component_id = F.coalesce("minimum", "id")
    return salted_join(
        keyed_df.select("id", "node"), node_stats, "node", "id", "left"
    ).select(
        F.col("id").alias(id_column),
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _has_finite_nonzero_norm(vector: Column) -> Column:
    """Check that all elements are finite and at least one is nonzero.

    Spark orders NaN above infinity, so one comparison excludes both.
    """
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return is_finite & F.exists(vector, lambda x: x != 0)


def _search_shards(nodes: DataFrame, settings: EmbeddingSettings) -> DataFrame:
    """Search all shards and return ``node``, ``partner`` and partial ``n_links`` counts to sum.

    ``partner`` is another node in the same component, or null. Each shard's queries are
    partitioned by ``lane``. Its own vectors are replicated to every lane for indexing, but are
    used as queries in only one.
    """
    num_shards = F.ceil(F.count("*") / settings.shard_rows).alias("shards")
    sharded = salted_join(
        nodes.drop("id"), nodes.groupBy("group").agg(num_shards), "group", "node"
    )
    shards_per_lane = settings.shards_per_task
    tasks_expr = f"""concat(
        transform(sequence(0, (shards - 1) DIV {shards_per_lane}), lane -> (home AS shard, lane AS lane)),
        transform(
            array_remove(sequence(0, shards - 1), home),
            shard -> (shard AS shard, home DIV {shards_per_lane} AS lane)
        )
    )"""
    task_assignments = (
        sharded.withColumn("home", F.pmod(F.xxhash64("node"), "shards"))
        .select("*", F.inline(F.expr(tasks_expr)))
        .withColumn("is_member", F.expr("shard = home"))
        .withColumn("is_query", F.expr(f"lane = home DIV {shards_per_lane}"))
        .drop("shards", "home")
    )
    return task_assignments.groupBy("group", "shard", "lane").applyInArrow(
        lambda table: _search_shard(table, settings),
        "node binary, partner binary, n_links long",
    )


def _search_shard(table: pa.Table, settings: EmbeddingSettings) -> pa.Table:
    table = table.sort_by([("is_member", "descending"), ("node", "ascending")])
    vectors = pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1)
    copy_counts = table["copies"].to_numpy()
    num_members = pc.sum(table["is_member"]).as_py()
    index = ShardIndex(
        normalize_vectors(vectors[:num_members]),
        settings.min_cosine,
        settings.min_recall,
        settings.degree,
        settings.beam,
    )
    query_indices = np.flatnonzero(table["is_query"].to_numpy())
    n_links = np.zeros(len(table), np.int64)
    roots = np.arange(len(table))
    for start in range(0, len(query_indices), QUERY_BLOCK_ROWS):
        query_block = query_indices[start : start + QUERY_BLOCK_ROWS]
        entry_points = np.where(query_block < num_members, query_block, 0)
        for hit in index.search(normalize_vectors(vectors[query_block]), entry_points):
            queries = query_block[hit.queries]
            rows, columns = np.nonzero(
                hit.is_linked & (queries[:, None] != hit.members)
            )
            if len(rows):
                np.add.at(n_links, queries[rows], copy_counts[hit.members][columns])
                union_sets(roots, queries[rows], hit.members[columns])
    is_root = roots == np.arange(len(table))
    root_nodes = table["node"].take(pa.array(roots, mask=is_root))
    links = pa.table({"node": table["node"], "partner": root_nodes, "n_links": n_links})
    return links.filter(~is_root | (n_links > 0))
