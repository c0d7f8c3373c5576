"""Graph algorithms implemented as iterative joins and checkpointed to shared storage."""

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from jobloom.operators.balance import SALT_COLUMN, HotKeys, Lookup
from jobloom.session import scoped_settings
from jobloom.sources.storage import RollingCheckpoint, checkpoint, materialize

MAX_PAGERANK_STEPS = 200

_STEPS_PER_JOB = 10
_MIN_EDGES_PER_TASK = 100_000
_BROADCAST_HOPS = 3


def build_star_edges(members: DataFrame, key: str, node: str) -> DataFrame:
    """Connect nodes sharing a key with star edges ``a``, ``b``: n - 1 for n nodes, not all pairs."""
    node_bounds = members.groupBy(key).agg(
        F.min(node).alias("b"), F.max(node).alias("last")
    )
    hubs = Lookup.of(node_bounds.filter(col("b") != col("last")).drop("last"), "hubs")
    return hubs.join(members, [key]).select(col(node).alias("a"), "b")


def _find_components(links: DataFrame) -> Lookup:
    """Map each ``node`` to its connected ``component``, omitting component representatives.

    The graph is contracted until no edges remain: every node takes the label of its minimum
    neighbour under an ordering that changes each step (based on Bögeholz et al., "In-database
    connected component analysis", 2020). Fully contracted components drop out and the rest shrink
    by a constant factor, so a chain of n nodes takes about log n progressively cheaper steps.
    """
    contractions: list[Lookup] = []
    for step in count():
        non_loop_edges = links.filter(col("a") != col("b"))
        canonical_edges = non_loop_edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges = checkpoint(canonical_edges.distinct())
        if contractions and edges.isEmpty():
            break
        contractions.append(
            Lookup.of(_compute_contraction_labels(edges, step), "contraction")
        )
        links = _relabel_nodes(
            _relabel_nodes(edges, "a", contractions[-1]),
            "b",
            contractions[-1],
            keys_like=edges,
        )

    components = Lookup(contractions[-1].rows.limit(0), fits_broadcast=True)
    component_checkpoint = RollingCheckpoint("components")
    for labels in reversed(contractions):
        relabelled_df = _relabel_nodes(
            labels.rows.withColumn("component", col("node")), "component", labels
        )
        resolved_df = _lookup_labels(relabelled_df, "component", components)
        components = Lookup.of(
            resolved_df.union(components.rows).distinct(), component_checkpoint
        )
    return components


def with_component(rows: DataFrame, node: str, links: DataFrame) -> DataFrame:
    """Add a ``component`` ID that rows share if and only if their ``node`` values are connected."""
    labelled_df = rows.withColumn("component", col(node))
    return _lookup_labels(labelled_df, "component", _find_components(links))


def _compute_contraction_labels(edges: DataFrame, step: int) -> DataFrame:
    """Compute the node labels for one contraction step.

    The first step uses natural node order, which collapses ``build_star_edges`` stars immediately.
    """

    def build_sort_key(endpoint: str) -> Column:
        priority = xxhash64(endpoint, lit(step)) if step else lit(0)
        return struct(priority.alias("place"), col(endpoint).alias("node"))

    min_endpoint = least(build_sort_key("a"), build_sort_key("b"))
    max_endpoint = greatest(build_sort_key("a"), build_sort_key("b"))
    return edges.groupBy(max_endpoint["node"].alias("node")).agg(
        F.min(min_endpoint)["node"].alias("component")
    )


def _lookup_labels(
    rows: DataFrame, column: str, labels: Lookup, keys_like: DataFrame | None = None
) -> DataFrame:
    joined_df = labels.renamed(component="_name", node=column).join(
        rows, [column], "left", keys_like
    )
    return joined_df.withColumn(column, coalesce("_name", column)).drop("_name")


def _relabel_nodes(
    rows: DataFrame, column: str, labels: Lookup, keys_like: DataFrame | None = None
) -> DataFrame:
    """Apply one contraction step. Broadcast joins need no shuffle, so they follow several hops."""
    for _ in range(_BROADCAST_HOPS if labels.fits_broadcast else 1):
        rows = _lookup_labels(rows, column, labels, keys_like)
    return rows


def ancestors(nodes: DataFrame) -> DataFrame:
    """Pair each ``node`` with every ``ancestor`` reachable through ``parent``, including itself.

    Unknown parents end a path, and cycles are handled safely. Each iteration doubles the distance
    covered (pointer jumping): a node inherits the known ancestors of the node that far above it.
    """
    valid_parents = nodes.select(col("node").alias("parent"))
    paths = nodes.select(
        "node", col("node").alias("ancestor"), lit(0).alias("steps")
    ).union(
        nodes.join(valid_parents, "parent", "semi").select("node", "parent", lit(1))
    )
    distance = 1
    while True:
        shortest_paths = checkpoint(
            paths.groupBy("node", "ancestor").agg(F.min("steps").alias("steps"))
        )
        frontier = shortest_paths.filter(col("steps") == distance).selectExpr(
            "node", "ancestor AS via"
        )
        if frontier.isEmpty():
            return shortest_paths.drop("steps")
        extended_paths = frontier.join(
            shortest_paths.withColumnRenamed("node", "via"), "via"
        )
        paths = shortest_paths.union(
            extended_paths.select("node", "ancestor", col("steps") + distance)
        )
        distance *= 2


def pagerank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute weighted PageRank over undirected edges ``a``, ``b``, ``weight``.

    Returns ``node``, ``neighbours`` and ``rank`` once every node's relative residual is within
    ``tolerance``. Edges are partitioned once, with high-degree nodes salted across several tasks,
    so each iteration shuffles only per-node values.
    """
    bidirectional_expr = (
        "inline(array(struct(a AS source, b AS node), struct(b AS source, a AS node)))"
    )
    directed_edges = materialize(links, "edges").selectExpr(
        bidirectional_expr, "double(weight) AS weight"
    )
    salted_edges = HotKeys.of(directed_edges, ["source"]).salted(directed_edges)
    degrees = salted_edges.groupBy(col("source").alias("node")).agg(
        F.count("*").alias("neighbours"),
        F.sum("weight").alias("strength"),
        F.max(SALT_COLUMN).alias("last_salt"),
    )
    nodes = materialize(degrees, "nodes")
    self_loops = nodes.selectExpr(
        "node AS source", "node", "0d AS weight", f"0 AS {SALT_COLUMN}"
    )
    edges = materialize(salted_edges.unionByName(self_loops), "salted-edges")

    state = nodes.selectExpr("*", "1d AS rank", "1d AS previous")
    rank_checkpoint = RollingCheckpoint("ranks")
    with scoped_settings(links.sparkSession, _get_non_adaptive_settings(edges)):
        edges = edges.repartition("source", SALT_COLUMN).persist()
        try:
            for _ in range(MAX_PAGERANK_STEPS // _STEPS_PER_JOB):
                for _ in range(_STEPS_PER_JOB):
                    state = _pagerank_step(edges, state, damping)
                state = rank_checkpoint.store(state)
                if state.filter(col("error") > tolerance).isEmpty():
                    rank = (col("rank") / state.count()).alias("rank")
                    return state.select("node", "neighbours", rank)
        finally:
            edges.unpersist()
    raise RuntimeError(f"PageRank did not converge in {MAX_PAGERANK_STEPS} steps")


def _get_non_adaptive_settings(edges: DataFrame) -> dict[str, str]:
    """Return Spark settings that disable adaptive query execution (AQE).

    Identical iterations gain nothing from AQE, and without it they run as a single job.
    """
    num_cores = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        edges.count() // _MIN_EDGES_PER_TASK + 1,
        max(num_cores, edges.rdd.getNumPartitions()),
    )
    return {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
        # Share one generated class across iterations so the JVM compiles it only once.
        "spark.sql.codegen.useIdInClassName": "false",
    }


def _pagerank_step(edges: DataFrame, state: DataFrame, damping: float) -> DataFrame:
    """Run one step of power iteration with momentum.

    On an undirected graph, momentum cuts the number of steps to a third. Each node's own values are
    passed along its zero-weight self-loop, so the query plan reads ``state`` only once.
    """
    momentum = 2 / (1 + math.sqrt(1 - damping**2))
    salt_expr = f"explode(sequence(0, last_salt)) AS {SALT_COLUMN}"
    state_columns = ("neighbours", "strength", "last_salt", "rank", "previous")
    source_state = state.selectExpr("node AS source", salt_expr, *state_columns)
    return (
        edges.join(source_state.hint("shuffle_hash"), ["source", SALT_COLUMN])
        .groupBy("node")
        .agg(
            expr(
                f"1 - {damping}d + {damping}d * sum(weight * rank / strength) AS target"
            ),
            *[
                expr(f"max(if(source = node, {name}, NULL)) AS {name}")
                for name in state_columns
            ],
        )
        .selectExpr(
            "* EXCEPT (rank, previous, target)",
            f"previous + {momentum}d * (target - previous) AS rank",
            "rank AS previous",
            "abs(try_divide(target - rank, target)) AS error",
        )
    )
