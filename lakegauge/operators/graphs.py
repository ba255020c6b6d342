"""Graph algorithms whose iteration count is logarithmic in the path length.

Each iteration is materialized to shared scratch space, so losing an executor costs at most one
iteration.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakegauge.operators.joins import lookup_join, make_lookup_joiner
from lakegauge.sizing import is_broadcastable
from lakegauge.sources.scratch import leaves_only_its_result, materialize


@leaves_only_its_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``src``, ``dst``) with its ``component``.

    The label is one of the component's nodes. Uses randomised contraction (Bögeholz, Brand and
    Todor, 2020): each node merges into the lowest-hash node among itself and its neighbours, which
    shrinks every component by a constant factor per iteration, regardless of topology. Total I/O is
    therefore only a few scans of the graph, and adjacency lists are never collected. The first
    iteration ranks by node ID instead, which resolves cliques and stars centred on their lowest ID.
    """
    edges = _materialize_graph(edges.select("src", "dst"))
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(
            _materialize_graph(_select_merge_targets(edges, seed=len(mappings)))
        )
        edges = _materialize_graph(_contract_edges(edges, mappings[-1]))
    return reduce(_propagate_labels, reversed(mappings))


@leaves_only_its_result
def follow_links(links: DataFrame) -> DataFrame:
    """Follow each ``node``'s single ``successor`` to the first value that is not itself a node.

    Adds that ``destination`` and the number of ``hops``; both are null for paths that enter a
    cycle. Pointer jumping doubles the distance covered in each iteration. Terminating paths have
    contiguous lengths, so once an iteration resolves no path, all remaining paths lead to cycles.
    """
    first_hop = {"reached": F.col("successor"), "hops": F.lit(1).cast("bigint")}
    paths = materialize(links.withColumns({**first_hop, "ended": F.lit(False)}))
    resolved: list[DataFrame] = []
    while not resolved or not (resolved[-1].isEmpty() or paths.isEmpty()):
        extended = materialize(
            _jump_pointers(paths, reduce(DataFrame.unionByName, resolved, paths))
        )
        resolved.append(extended.filter("ended"))
        paths = extended.filter("not ended")
    return reduce(DataFrame.unionByName, resolved, paths).select(
        *links.columns,
        F.when(F.col("ended"), F.col("reached")).alias("destination"),
        F.when(F.col("ended"), F.col("hops")).alias("hops"),
    )


def _materialize_graph(df: DataFrame) -> DataFrame:
    """Materialize the graph, coalescing to one partition to avoid shuffles if it is broadcastable."""
    df = materialize(df)
    return df.coalesce(1) if is_broadcastable(df) else df


def _select_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def rank_endpoint(endpoint: str) -> Column:
        rank = F.xxhash64(F.lit(seed), endpoint) if seed else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(endpoint).alias("node"))

    candidates = edges.select(
        F.explode(F.array("src", "dst")).alias("node"),
        F.least(rank_endpoint("src"), rank_endpoint("dst")).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Map edge endpoints to their components, dropping self-loops and duplicate edges."""
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    join_component = make_lookup_joiner(nodes, mapping, ["node"], "inner")
    src_mapped = join_component(edges.withColumnRenamed("src", "node"))
    both_mapped = join_component(
        src_mapped.selectExpr("dst as node", "component as other")
    )
    cross_edges = both_mapped.filter("component != other")
    endpoints = ("component", "other")
    return cross_edges.select(
        F.least(*endpoints).alias("src"), F.greatest(*endpoints).alias("dst")
    ).distinct()


def _propagate_labels(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Propagate final labels from a later iteration to the nodes of the previous one."""
    labelled = lookup_join(earlier, later.toDF("component", "final"), ["component"])
    return labelled.select("node", F.coalesce("final", "component").alias("component"))


def _jump_pointers(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the known path that starts at its current endpoint."""
    next_segments = known_paths.select(
        F.col("node").alias("reached"),
        F.struct("reached", "hops", "ended").alias("onward"),
    )
    updates = {
        "reached": F.coalesce("onward.reached", "reached"),
        "hops": F.col("hops") + F.zeroifnull("onward.hops"),
        "ended": F.coalesce("onward.ended", F.lit(True)),
    }
    return (
        lookup_join(paths, next_segments, ["reached"])
        .withColumns(updates)
        .drop("onward")
    )
