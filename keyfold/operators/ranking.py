"""Ranking the nodes of a graph by the links that lead to them (PageRank).

A node passes its rank on in equal parts along its links; nodes without links
pass theirs to all nodes alike, as does each node with a fixed share. What all
nodes receive alike only scales the result, so it is left out while
ranks are found and made up for by dividing by their sum.

Rank then starts at 1 for every node and spreads along the links, round after
round, ever less of it; a node's rank is the sum of what it received.

What is still to come need not be sent out to be known. If every node received
between `low` and `high` times as much as in the round before, then this also
holds for each later round, since all shares are positive. With `high` below 1,
all later rounds together bring a node between low / (1 - low) and high / (1 - high)
times what it received last. The two soon meet where nodes are well linked, and the
rounds end when they are `tolerance` of any rank apart. They also end if no node
received more than `tolerance`: later rounds then add less than that part of any rank.

State is stored after every round, so a lost executor costs little and plans
stay short. Links are kept as lists of targets, so a round handles a row for each
node, not for each link. A node with very many links has several lists and sends its
rank to several tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.operators.order import require_checkpoint_dir

#: Links of a node that one task handles, on average.
LINKS = 4096


def link_rank(nodes: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 5e-5) -> DataFrame:
    """Rank every node of `nodes` (node) by `links` (source, target), each rank within `tolerance` of the exact one.

    Repeated links count once. Links of a node to itself, and those from or to other nodes than the given ones or NULL, don't count.
    Returns node, n_in and n_out (its links) and rank; ranks sum to 1.
    """
    require_checkpoint_dir(nodes)
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # numbers stand for nodes from here on; the stored table keeps them the same
    named = nodes.select("node").where("node is not null").distinct().checkpoint().withColumn("id", F.monotonically_increasing_id())
    ends = links.select("source", "target").where("source <> target").distinct()
    pairs = (ends.join(named.select(F.col("node").alias("target"), F.col("id").alias("to")), "target")
             .join(named.select(F.col("node").alias("source"), "id"), "source").select("id", "to").checkpoint())
    out = pairs.groupBy("id").agg(F.count("*").alias("n_out"))
    into = pairs.groupBy(F.col("to").alias("id")).agg(F.count("*").alias("n_in"))
    degrees = named.join(out, "id", "left").join(into, "id", "left").na.fill(0, ["n_out", "n_in"]).withColumn(
        "shares", F.expr(f"n_out div {LINKS} + 1")).checkpoint()

    shared = pairs.join(degrees.select("id", "shares"), "id").select("id", F.pmod(F.xxhash64("to"), "shares").alias("share"), "to")
    lists = shared.repartition(parts, "id", "share").groupBy("id", "share").agg(F.collect_list("to").alias("targets")).checkpoint()
    state = degrees.select("id", "n_out", "shares", F.lit(1.0).alias("rank"), F.lit(1.0).alias("fresh"))
    growth = F.when(F.col("before") > 0, F.col("fresh") / F.col("before"))
    while True:
        sent = state.where("fresh > 0 and n_out > 0").select(
            "id", F.explode(F.expr("sequence(0L, shares - 1)")).alias("share"), (damping * F.col("fresh") / F.col("n_out")).alias("sent"))
        received = lists.join(sent, ["id", "share"]).select(F.explode("targets").alias("id"), "sent")
        # one shuffle brings a node's state and what it receives together
        state = received.unionByName(state.withColumnRenamed("fresh", "before"), allowMissingColumns=True).groupBy("id").agg(
            F.max("n_out").alias("n_out"), F.max("shares").alias("shares"), F.max("rank").alias("rank"), F.max("before").alias("before"),
            F.coalesce(F.sum("sent"), F.lit(0.0)).alias("fresh")).withColumn("rank", F.col("rank") + F.col("fresh")).checkpoint()
        low, high, most, part, fresh, total = state.agg(
            F.min(growth), F.max(growth), F.max("fresh"), F.max(F.col("fresh") / F.col("rank")), F.sum("fresh"), F.sum("rank")).first()
        state = state.drop("before")
        if most is None:  # no nodes
            rest, total = 0.0, 1.0
            break
        least, largest = low / (1 - low) if low < 1 else math.inf, high / (1 - high) if high < 1 else math.inf
        if largest < math.inf and (largest - least) * part <= tolerance:
            rest = (least + largest) / 2
            break
        if most <= tolerance:
            rest = 0.0
            break
    ranks = state.select("id", ((F.col("rank") + rest * F.col("fresh")) / F.lit(total + rest * (fresh or 0.0))).alias("rank"))
    return degrees.join(ranks, "id").select("node", "n_in", "n_out", "rank")
