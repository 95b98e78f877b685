"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis", 2020. Each iteration merges
every node into the member of its neighbourhood with the lowest hash. This is expected to eliminate a constant
fraction of the nodes regardless of graph shape, so even a long chain takes a logarithmic number of iterations,
and the edge count never grows. Alternate iterations rank by id instead, which contracts a star centred on its
lowest node in a single step.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.sources.scratch import Workspace, materialize


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directed_edges = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("other"))
        for src, dst in (("a", "b"), ("b", "a"))
    ]
    return edges.select(F.inline(F.array(*directed_edges)))


def _select_representatives(edges: DataFrame, turn: int) -> DataFrame:
    ranks = {
        endpoint: F.xxhash64(F.lit(turn), endpoint) if turn % 2 else F.lit(0)
        for endpoint in ("node", "other")
    }
    candidates = [
        F.struct(rank.alias("rank"), F.col(endpoint).alias("id"))
        for endpoint, rank in ranks.items()
    ]
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min(F.least(*candidates))["id"].alias("merged_into"))
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    return _normalize_edges(
        edges.join(representatives.toDF("a", "new_a"), "a")
        .join(representatives.toDF("b", "new_b"), "b")
        .select("new_a", "new_b")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    a, b = edges.columns
    return (
        edges.where(F.col(a) != F.col(b))
        .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        .distinct()
    )


def _label_linked_nodes(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each non-isolated ``node`` with a ``label`` that uniquely identifies its component."""
    contractions = []
    edges = workspace.write(_normalize_edges(edges))
    while not contractions or not edges.isEmpty():
        contractions.append(
            workspace.write(_select_representatives(edges, turn=len(contractions)))
        )
        edges, previous_edges = (
            workspace.write(_contract_edges(edges, contractions[-1])),
            edges,
        )
        workspace.release(previous_edges)

    # Later iterations have fewer nodes, so propagating labels in reverse order keeps every join small.
    labels = contractions.pop().toDF("node", "label")
    for representatives in reversed(contractions):
        joined = representatives.join(
            labels.toDF("merged_into", "label"), "merged_into", "left"
        )
        labels = joined.select(
            "node", F.coalesce("label", "merged_into").alias("label")
        )
    return labels


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by its lowest node id, and the component's ``size``.

    ``nodes`` has one column of distinct ids, and ``edges`` has two columns referencing those ids.
    """
    with Workspace(edges.sparkSession) as workspace:
        labels = materialize(_label_linked_nodes(edges, workspace))
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    linked_nodes = labels.join(materialize(components), "label")
    return (
        nodes.toDF("node")
        .join(linked_nodes, "node", "left")
        .select(
            "node",
            F.coalesce("component", "node").alias("component"),
            F.coalesce("size", F.lit(1)).alias("size"),
        )
    )
