"""Iterative graph algorithms as chains of DataFrame joins and aggregates.

Links between entities come from shared groups (players sharing a game,
actors sharing a film).  Components and distances propagate over the
bipartite entity-group membership table, so no pairs are materialised;
PageRank needs each node's distinct neighbours and uses the pair list,
which is bounded by the group sizes (a roster, a cast).

Every iteration's state is checkpointed to the shared checkpoint folder,
which cuts the lineage and lets a lost executor recompute one iteration
rather than the whole chain.
"""

from __future__ import annotations

from itertools import count
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.operators.components import link_components
from cumulus.session import shared_root

MEMBERS_PER_TASK = 50_000


def connected_components(members: DataFrame, node: str, group: str) -> DataFrame:
    """Smallest reachable node id per node, through shared groups, with component sizes.

    ``members`` holds ``(node, group)`` rows.  Linking each member of a group to
    the group's smallest member connects the same nodes as linking all pairs.
    """
    shared_root(members.sparkSession)
    m = members.select(node, group).distinct().checkpoint()
    smallest = m.groupBy(group).agg(F.min(node).alias("_first"))
    linked = link_components(m.join(smallest, group).select(node, "_first"), node, "_first")
    labels = (m.select(node).distinct().join(linked.withColumnRenamed("node", node), node, "left")
              .select(node, F.coalesce("component", node).alias("component_id")))
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select(node, "component_id", "component_size")


def undirected_pairs(members: DataFrame, node: str, group: str) -> DataFrame:
    """Distinct ``(src, dst)`` in both directions for nodes sharing a group.

    A membership yields as many pairs as its group has members, so the number
    of tasks follows the number of memberships: a task holds the pairs of about
    ``MEMBERS_PER_TASK`` of them, however large the table.  Each pair is made
    once and turned round at the end.
    """
    shared_root(members.sparkSession)
    m = members.select(node, group).distinct().checkpoint()
    tasks = max(ceil(m.count() / MEMBERS_PER_TASK), 1)
    a = m.select(F.col(node).alias("src"), F.col(group).alias("_g")).repartition(tasks, "_g")
    b = m.select(F.col(node).alias("dst"), F.col(group).alias("_g")).repartition(tasks, "_g")
    once = (a.hint("merge").join(b, "_g").where(F.col("src") < F.col("dst")).select("src", "dst")
            .repartition(tasks, "src", "dst").distinct())
    return once.unionByName(once.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def pagerank(nodes: DataFrame, edges: DataFrame, node: str, damping: float = 0.85,
             tolerance: float = 1e-5) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread over all nodes.

    ``edges`` lists each undirected link in both directions.  Iterates until
    the largest change of any rank relative to its value is below
    ``tolerance`` (the remaining error is then below ``tolerance * damping /
    (1 - damping)``); ranks sum to 1.  One small aggregate per iteration
    returns both the convergence measure and the next dangling mass.  Every
    iteration shrinks the error by ``damping``, so the loop always ends.
    """
    shared_root(nodes.sparkSession)
    nodes = nodes.select(F.col(node).alias("id")).distinct().checkpoint()
    edges = edges.checkpoint()
    n = nodes.count()
    degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    out = edges.join(degree, "src").select("src", "dst", (1.0 / F.col("deg")).alias("w")).checkpoint()
    has_links = degree.select(F.col("src").alias("id"), F.lit(True).alias("_linked"))
    rank = nodes.withColumn("rank", F.lit(1.0 / n)).join(has_links, "id", "left").checkpoint()
    dangling = rank.where(F.col("_linked").isNull()).agg(F.sum("rank")).first()[0] or 0.0
    while True:
        spread = out.join(rank.select(F.col("id").alias("src"), "rank"), "src").groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("w")).alias("_in"))
        base = (1.0 - damping) / n + damping * dangling / n
        new = (rank.select("id", "_linked", F.col("rank").alias("_old"))
               .join(spread.withColumnRenamed("dst", "id"), "id", "left")
               .select("id", "_linked", "_old",
                       (F.lit(base) + damping * F.coalesce("_in", F.lit(0.0))).alias("rank"))
               .checkpoint())
        delta, dangling = new.agg(
            F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank")),
            F.coalesce(F.sum(F.when(F.col("_linked").isNull(), F.col("rank"))), F.lit(0.0))).first()
        rank = new.drop("_old")
        if delta is None or delta < tolerance:
            break
    return rank.select(F.col("id").alias(node), "rank")


def hop_distances(members: DataFrame, node: str, group: str, source) -> DataFrame:
    """Breadth-first hop counts from ``source`` through shared groups (source at 0).

    The joins merge sorted partitions: a broadcast would send the memberships
    through the driver again in every step.
    """
    shared_root(members.sparkSession)
    m = members.select(node, group).distinct().checkpoint().hint("merge")
    visited = m.where(F.col(node) == F.lit(source)).select(node).distinct().withColumn("hops", F.lit(0))
    visited = visited.checkpoint()
    frontier = visited.select(node)
    used_groups = m.limit(0).select(group)
    for hop in count(1):  # ends when nobody new is reached
        groups = m.join(frontier, node).select(group).distinct().hint("merge").join(used_groups, group, "left_anti")
        groups = groups.checkpoint()
        reached = (m.join(groups, group).select(node).distinct().hint("merge")
                   .join(visited.select(node), node, "left_anti").checkpoint())
        if reached.isEmpty():
            break
        visited = visited.unionByName(reached.withColumn("hops", F.lit(hop))).checkpoint()
        used_groups = used_groups.unionByName(groups).checkpoint()
        frontier = reached
    return visited.select(node, F.col("hops").cast("int").alias("hops"))


def costar_pairs(credits: DataFrame) -> DataFrame:
    """Actor pairs sharing films (higher id as subject), with film count and year span."""
    c = credits.select("actorid", "filmid", "year").distinct()
    a = c.select(F.col("actorid").alias("subject_actorid"), "filmid", "year")
    b = c.select(F.col("actorid").alias("object_actorid"), "filmid")
    pairs = a.join(b, "filmid").where(F.col("subject_actorid") > F.col("object_actorid"))
    return pairs.groupBy("subject_actorid", "object_actorid").agg(
        F.count(F.lit(1)).alias("num_films"), F.min("year").alias("first_year"), F.max("year").alias("last_year"))
