"""Connected components of an undirected graph given as an edge list.

Alternating large-star / small-star rounds (Kiveris et al., "Connected Components in
MapReduce and Beyond", SoCC 2014) converge in O(log^2 n) rounds.  Each round is two
aggregations and two joins on node ids, so a node with a huge degree is split by Spark's
partial aggregation and adaptive skew joins instead of landing in one task.  The edge set
is checkpointed to the shared checkpoint folder every round, which keeps plans short and
lets a lost executor's work be recomputed from the last round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import checkpoint_root


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    nbr = _both_ways(edges)
    m = nbr.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (
        nbr.join(m, "u").where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    nbr = _both_ways(edges).where(F.col("v") <= F.col("u"))
    m = nbr.groupBy("u").agg(F.min("v").alias("m"))
    out = nbr.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        m.select("u", F.col("m").alias("v"))
    )
    return out.where(F.col("u") != F.col("v")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("h")).first()
    return (row["n"], row["h"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node with an edge to the smallest node id of its component.

    `edges` has string columns u and v.  Returns columns node, component.
    """
    checkpoint_root(edges.sparkSession)
    cur = edges.select("u", "v").where(F.col("u") != F.col("v")).distinct()
    cur = cur.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct().checkpoint()
    seen = _fingerprint(cur)
    while True:
        nxt = _small_star(_large_star(cur)).checkpoint()
        fp = _fingerprint(nxt)
        cur = nxt
        if fp == seen:
            break
        seen = fp
    # Converged edges form stars: every node points to its component's smallest node.
    nbr = _both_ways(cur)
    roots = nbr.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("component"))
    return roots.select(F.col("u").alias("node"), "component")
