"""Connected components of a graph represented as an edge list."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.operators.skew import detect_hot_keys, salted_join
from tidecast.session import checkpoint_to_shared_folder

_VIA_COL = "via"


def _distinct_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return checkpoint_to_shared_folder(
        canonical_edges.filter(F.col("a") != F.col("b")).distinct()
    )


def _select_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Return each ``node`` with its ``degree`` and ``leader``: the lowest-hash node among it and its neighbours."""

    def hash_node(column: str) -> Column:
        return F.xxhash64(F.lit(iteration), column)

    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(hash_node("a") < hash_node("b"), F.col("a"))
        .otherwise(F.col("b"))
        .alias("leader"),
    )
    return endpoints.groupBy("node").agg(
        F.min_by("leader", hash_node("leader")).alias("leader"),
        F.count("*").alias("degree"),
    )


def _build_hot_node_predicate(leaders: DataFrame) -> Column | None:
    """Build a predicate for high-degree nodes, whose edges (and hence the nodes they lead) would skew a join."""
    return detect_hot_keys(
        leaders.withColumnRenamed("node", _VIA_COL), [_VIA_COL], F.col("degree")
    )


def _replace_with_leaders(
    df: DataFrame, column: str, leaders: DataFrame, is_hot: Column | None
) -> DataFrame:
    """Replace each node in ``column`` with its leader, if it has one. Rows matching ``is_hot`` are salted."""
    leader_lookup = leaders.select(
        F.col("node").alias(_VIA_COL), F.col("leader").alias("followed")
    )
    joined = salted_join(
        df.withColumn(_VIA_COL, F.col(column)),
        leader_lookup,
        [_VIA_COL],
        is_hot,
        df.columns,
        "left",
    )
    return joined.withColumn(column, F.coalesce("followed", column)).drop(
        _VIA_COL, "followed"
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node reachable from it.

    Each input row ``(a, b)`` is an undirected edge. Only nodes connected to another node are returned.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Each iteration merges every node into a leader,
    which inherits its edges, so the graph shrinks by a constant factor even if it is one long chain. Every
    iteration is checkpointed to the shared folder.
    """
    edges = _distinct_edges(input_edges)
    contractions = []
    for iteration in itertools.count():
        leaders = checkpoint_to_shared_folder(_select_leaders(edges, iteration))
        is_hot = _build_hot_node_predicate(leaders)
        contractions.append((leaders.drop("degree"), is_hot))
        edges = _distinct_edges(
            _replace_with_leaders(
                _replace_with_leaders(edges, "a", leaders, is_hot), "b", leaders, is_hot
            )
        )
        if edges.isEmpty():
            break
    labels, _ = contractions.pop()
    for prev_leaders, is_hot in reversed(contractions):
        labels = _replace_with_leaders(prev_leaders, "leader", labels, is_hot)
    labels = checkpoint_to_shared_folder(labels)
    component_ids = labels.groupBy("leader").agg(F.min("node").alias("component"))
    return salted_join(
        labels, component_ids, ["leader"], detect_hot_keys(labels, ["leader"]), ["node"]
    ).select("node", "component")
