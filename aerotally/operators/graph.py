"""Graph algorithms over edge tables with the columns ``src`` and ``dst``.

``by`` names grouping columns that identify independent graphs, which are all processed in the same iterations.
Intermediate results are materialized in the shared directory, and a high-degree node's edges are never shuffled
to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from aerotally.operators.joins import can_broadcast, lookup
from aerotally.operators.lineage import (
    MaterializedFrame,
    checkpoint,
    measure,
    scratch,
    stage,
)
from aerotally.operators.reshape import union_all
from aerotally.session import ROWS_PER_TASK

ITERATIONS_PER_CHECKPOINT = 5
LAYERS_PER_UNION = 32


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse, scanning the input once."""
    attribute_cols = [name for name in edges.columns if name not in ("src", "dst")]
    reversed_edge = struct(col("dst").alias("src"), col("src").alias("dst"))
    return edges.select(
        *attribute_cols, inline(array(struct("src", "dst"), reversed_edge))
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank on an undirected graph, returning ``node``, ``degree``, ``strength`` and ``score``.

    The ``weight`` of parallel edges is summed, and edges without a positive total weight are dropped.
    """
    directed_edges = (
        symmetrize_edges(edges)
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )
    directed_edges = checkpoint(directed_edges.where(col("weight") > 0))
    node_aggs = (count("*").alias("degree"), F.sum("weight").alias("strength"))
    nodes = measure(directed_edges.groupBy(col("dst").alias("node")).agg(*node_aggs))
    uniform_score = 1 / max(nodes.rows, 1)
    contribution_cols = (
        col("node").alias("src"),
        (col("score") / col("strength")).alias("_offer"),
    )

    if can_broadcast(nodes):

        def join_contributions(scores: DataFrame) -> DataFrame:
            return directed_edges.join(
                broadcast(scores.select(*contribution_cols)), "src"
            )

    else:
        num_shards = ceil(col("degree") / ROWS_PER_TASK.get(edges.sparkSession))
        with_degree = lookup(
            directed_edges, nodes.select(col("node").alias("src"), "degree"), "src"
        )
        sharded_edges = checkpoint(
            with_degree.select(
                *directed_edges.columns,
                pmod(xxhash64("dst"), num_shards).alias("_shard"),
            )
        )

        def join_contributions(scores: DataFrame) -> DataFrame:
            contributions = scores.select(
                *contribution_cols,
                explode(sequence(lit(0), num_shards - 1)).alias("_shard"),
            )
            return sharded_edges.join(
                contributions.hint("shuffle_hash"), ["src", "_shard"]
            )

    scores = nodes.frame.withColumn("score", lit(uniform_score))
    score = (1 - damping) * uniform_score + damping * F.sum(
        col("weight") * col("_offer")
    )
    for iteration in range(1, iterations + 1):
        scores = (
            join_contributions(scores)
            .groupBy(col("dst").alias("node"))
            .agg(*node_aggs, score.alias("score"))
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
    return scores


def connected_components(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` that has an edge to another node with its ``component``, the ID of an arbitrary member.

    Each iteration contracts every node into the member of its neighbourhood with the smallest hash, so the graph
    shrinks geometrically and even a long chain needs only O(log n) iterations (Bögeholz et al.,
    "In-database Connected Component Analysis", ICDE 2020).
    """
    with scratch(edges.sparkSession):
        return _label_components(edges, by)


def _label_components(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    def normalize_edges(df: DataFrame) -> DataFrame:
        return (
            symmetrize_edges(df.where(col("src") != col("dst")))
            .select(*by, "src", "dst")
            .distinct()
        )

    def hash_sort_key(endpoint: str, seed: int) -> Column:
        return struct(
            xxhash64(endpoint, lit(seed)).alias("hash"), col(endpoint).alias("node")
        )

    remaining_edges = measure(normalize_edges(edges), store=stage)
    mappings = []
    while remaining_edges.rows:
        # Two iterations share a seed: the first gives a hub its min-hash neighbour's label, the second propagates it.
        seed = len(mappings) // 2
        representative = F.min(
            least(hash_sort_key("src", seed), hash_sort_key("dst", seed))
        )["node"]
        mapping = measure(
            remaining_edges.frame.groupBy(*by, col("src").alias("node")).agg(
                representative.alias("component")
            )
        )
        mappings.append(mapping)
        contracted = remaining_edges.frame.where(col("src") < col("dst"))
        for endpoint in ("src", "dst"):
            relabelled = lookup(
                contracted,
                mapping.select(*by, col("node").alias(endpoint), "component"),
                [*by, endpoint],
            )
            contracted = relabelled.drop(endpoint).withColumnRenamed(
                "component", endpoint
            )
        remaining_edges = measure(normalize_edges(contracted), store=stage)

    if not mappings:
        return checkpoint(
            remaining_edges.frame.select(
                *by, col("src").alias("node"), col("dst").alias("component")
            )
        )
    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.select(
            *by, col("node").alias("component"), col("component").alias("_later")
        )
        resolved = lookup(mapping.frame, final_labels, [*by, "component"], "left")
        labels = measure(
            resolved.select(
                *by, "node", coalesce("_later", "component").alias("component")
            )
        )
    return labels.frame


def breadth_first_search(
    edges: DataFrame, sources: MaterializedFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return each reachable ``node`` with its minimum ``steps`` from ``sources`` and smallest predecessor, ``via``.

    ``edges`` should be materialized and must contain both directions of each edge. A node's neighbours are then at
    most one layer back, so each iteration anti-joins against only the last two layers instead of all visited nodes.
    """
    null_node = lit(None).cast(sources.frame.schema["node"].dataType)
    frontier = sources.select(
        *by, "node", null_node.alias("via"), lit(0).alias("steps")
    )
    layers = [frontier.frame]
    recently_visited = frontier.frame
    depth = 0
    while frontier.rows:
        depth += 1
        previous_layer = frontier.frame
        with scratch(edges.sparkSession):
            outgoing_edges = lookup(
                edges,
                frontier.select(*by, col("node").alias("src")),
                [*by, "src"],
                "left_semi",
            )
            neighbours = outgoing_edges.groupBy(*by, col("dst").alias("node")).agg(
                F.min("src").alias("via")
            )
            frontier = measure(
                neighbours.join(
                    recently_visited, [*by, "node"], "left_anti"
                ).withColumn("steps", lit(depth))
            )
        recently_visited = previous_layer.unionByName(frontier.frame)
        layers.append(frontier.frame)
        if len(layers) > LAYERS_PER_UNION:
            layers = [checkpoint(union_all(layers))]
    return union_all(layers)


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Pair each ``src`` with every other ``dst`` reachable along directed edges, with the shortest ``distance``.

    Each iteration extends the longest known paths by all known paths, which doubles the depth covered. Cycles and
    parallel paths are allowed.
    """
    distinct_edges = (
        edges.select("src", "dst").where(col("src") != col("dst")).distinct()
    )
    with scratch(edges.sparkSession) as stage_in_outer_scope:
        paths = measure(
            distinct_edges.withColumn("distance", lit(1)),
            store=stage,
            longest=F.max("distance"),
        )
        depth = 1
        while paths.metrics["longest"] == depth:
            prefixes = paths.frame.where(col("distance") == depth).select(
                "src", col("dst").alias("_middle")
            )
            suffixes = paths.select(col("src").alias("_middle"), "dst", "distance")
            extended = lookup(prefixes, suffixes, "_middle").select(
                "src", "dst", (col("distance") + depth).alias("distance")
            )
            all_paths = paths.frame.unionByName(
                extended.where(col("src") != col("dst"))
            )
            shortest = all_paths.groupBy("src", "dst").agg(
                F.min("distance").alias("distance")
            )
            paths = measure(shortest, store=stage, longest=F.max("distance"))
            depth *= 2
        return stage_in_outer_scope(paths.frame)
