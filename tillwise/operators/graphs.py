"""Graph algorithms built on joins and aggregations, for skewed graphs where one node may have most of the edges.

Edges have the string columns ``source`` and ``target``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from tillwise.operators.joins import (
    SALT,
    Lookup,
    Salting,
    join_lookup,
    keys_fit_broadcast,
)
from tillwise.sources.scratch import checkpointed, materialize

# ID of the virtual node that holds the rank distributed uniformly to all nodes.
_TELEPORT_NODE_ID = -1
_STEPS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with a representative node of its ``component``.

    Each iteration merges every node into its lowest-hash neighbour and drops the resulting self-loops
    (randomised contraction; Bögeholz, Brand and Todor, 2020). The graph shrinks by a constant factor
    per iteration regardless of topology, so a chain of n nodes takes about log n iterations rather than n.
    """
    levels = []
    while True:
        canonical_edges = edges.filter("source != target").select(
            least("source", "target").alias("source"),
            greatest("source", "target").alias("target"),
        )
        edges = materialize(canonical_edges.distinct())
        if edges.isEmpty():
            break
        parents = Lookup.of(
            _find_min_hash_neighbours(edges, seed=len(levels)), ["source"]
        )
        levels.append(parents.rows)
        partly_contracted = parents.join_to(edges).selectExpr(
            "target AS source", "parent AS target"
        )
        targets = edges.selectExpr("target AS source")
        edges = parents.join_to(partly_contracted, keys=targets).selectExpr(
            "parent AS source", "target"
        )

    labels = levels.pop() if levels else edges
    for level in reversed(levels):
        merged = join_lookup(level, labels.toDF("parent", "root"), ["parent"])
        labels = merged.select("source", coalesce("root", "parent"))
    return labels.toDF("node", "component")


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Find each node's ``parent``: the node with the lowest hash among itself and its neighbours."""
    hashes = (
        struct(xxhash64(lit(seed), col).alias("draw"), F.col(col).alias("id"))
        for col in edges.columns
    )
    endpoints = edges.select(
        least(*hashes).alias("lower"), explode(array("source", "target")).alias("node")
    )
    return endpoints.groupBy(F.col("node").alias("source")).agg(
        F.min("lower")["id"].alias("parent")
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank (``rank``) of each distinct ``node`` in exactly ``iterations`` steps from 1/n.

    ``edges`` must have a ``weight`` column. Dangling nodes distribute their rank uniformly to all nodes.
    The uniform contribution is tracked on a virtual teleport node, so each iteration is a single join and
    aggregation, with no global sum to compute in between. Nodes are assigned numeric IDs first to avoid
    transferring strings in each iteration.
    """
    out_weights = nodes.unionByName(
        edges.selectExpr("source AS node", "weight"), allowMissingColumns=True
    )
    outflows = out_weights.groupBy("node").agg(F.sum("weight").alias("outflow"))
    node_ids = Lookup.of(
        outflows.withColumn("id", monotonically_increasing_id()), ["node"]
    )
    if not node_ids.count:
        return nodes.withColumn("rank", lit(0.0))

    initial = (
        nodes.sparkSession.range(_TELEPORT_NODE_ID, 0)
        .toDF("source")
        .withColumn("value", lit(1 / node_ids.count))
    )
    ranks = _power_iterate(
        _build_transition_matrix(edges, node_ids, damping),
        initial,
        iterations,
        node_ids.count + 1,
    )
    teleport_rank = ranks.filter(F.col("source") == _TELEPORT_NODE_ID).first().value
    rank = coalesce("value", lit(0.0)) + teleport_rank
    return node_ids.rows.join(ranks.toDF("id", "value"), "id", "left").select(
        "node", rank.alias("rank")
    )


def _build_transition_matrix(
    edges: DataFrame, node_ids: Lookup, damping: float
) -> DataFrame:
    """Build the transition matrix by node ID, where ``share`` is the fraction of rank passed from source to target."""
    out_edges = node_ids.join_to(edges.withColumnRenamed("source", "node")).select(
        F.col("id").alias("source"),
        F.col("target").alias("node"),
        (damping * F.col("weight") / F.col("outflow")).alias("share"),
    )
    targets = edges.selectExpr("target AS node")
    edge_transitions = node_ids.join_to(out_edges, keys=targets).selectExpr(
        "source", "id AS target", "share"
    )
    teleport_share = (
        when(isnull("outflow"), 1.0).otherwise(1 - damping) / node_ids.count
    )
    transitions = edge_transitions.union(
        node_ids.rows.select("id", lit(_TELEPORT_NODE_ID), teleport_share)
    )
    # Every node holds the teleport rank, so the teleport node's transitions are the sum of all nodes' transitions.
    teleport_transitions = transitions.groupBy("target").agg(
        F.sum("share").alias("share")
    )
    return checkpointed(
        transitions.unionByName(
            teleport_transitions.withColumn("source", lit(_TELEPORT_NODE_ID))
        )
    )


def _power_iterate(
    matrix: DataFrame, vector: DataFrame, iterations: int, size: int
) -> DataFrame:
    """Repeatedly multiply a sparse matrix by a vector of at most ``size`` entries, without reshuffling the matrix.

    If the vector can be broadcast, the matrix is partitioned by target and iterations need no shuffle; no
    target then has more entries than the vector. Otherwise the matrix is partitioned by salted source.
    """
    if keys_fit_broadcast(matrix.sparkSession, size):
        join_keys = ["source"]
        prepare_vector = broadcast
        matrix = matrix.repartition("target")
    else:
        salting = Salting.of(matrix, ["source"])
        join_keys = ["source", SALT]
        prepare_vector = salting.replicate
        matrix = (
            salting.spread(matrix)
            .repartition(*join_keys)
            .sortWithinPartitions(*join_keys)
        )
    # The Spark planner only uses a cached table's partitioning once the cache is materialised.
    matrix.persist().count()
    try:
        for step in range(1, iterations + 1):
            vector = (
                matrix.join(prepare_vector(vector), join_keys)
                .groupBy(F.col("target").alias("source"))
                .agg(expr("sum(share * value) AS value"))
            )
            if step % _STEPS_PER_CHECKPOINT == 0 or step == iterations:
                vector = checkpointed(vector)
    finally:
        matrix.unpersist()
    return vector
