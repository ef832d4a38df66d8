"""The domestic transfer network: connected components and feeder ranks.

The network has one node per club name and one edge per domestic move (a
squad member whose previous club is a known club other than their current
one).  Both algorithms iterate DataFrame steps over the aggregated edge list
(one row per club pair, never per player pair); each round's state is
checkpointed to the shared checkpoint folder, which keeps plans one round
deep and lets a lost executor recompute from the last checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutspark.session import checkpoint_root

DAMPING = 0.85
RANK_TOLERANCE = 1e-10
MAX_RANK_ROUNDS = 500


def domestic_moves(market: DataFrame, known_clubs: DataFrame) -> DataFrame:
    """Weighted directed edges ``club -> prev_club`` (weight = squad rows)
    for moves from a known club (``known_clubs.club``) to a different club."""
    moves = market.where(
        F.col("club").isNotNull() & F.col("prev_club").isNotNull() & (F.col("prev_club") != F.col("club"))
    )
    known = known_clubs.select(F.col("club").alias("prev_club")).distinct()
    return (
        moves.join(known, on="prev_club", how="left_semi")
        .groupBy(F.col("club").alias("src"), F.col("prev_club").alias("dst"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def component_labels(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the undirected edges ``src, dst``,
    where ``component`` is the smallest node it is connected with.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself.
    Edges turn into one star per component; even for a long chain the rounds
    grow with the logarithm of its length.  Only minima are grouped per node,
    so a node with very many edges is no burden for one task.
    """
    checkpoint_root(edges.sparkSession)
    ordered = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")
    )
    loops = edges.where(F.col("src") == F.col("dst")).select(F.col("src").alias("node")).distinct()
    links = ordered.distinct().checkpoint(eager=True)
    state = _edge_state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        raised = both.where(F.col("b") > F.col("a")).join(lowest, on="a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        raised = raised.distinct()
        lowest = raised.groupBy("a").agg(F.min("b").alias("low"))
        lowered = raised.join(lowest, on="a").where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = lowered.unionByName(lowest.withColumnRenamed("low", "b")).distinct().checkpoint(eager=True)
        before, state = state, _edge_state(links)
        if state == before:
            break
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node")).distinct()
    alone = loops.join(members, on="node", how="left_anti")
    return members.unionByName(roots.unionByName(alone).distinct().withColumn("component", F.col("node")))


def _edge_state(links: DataFrame) -> tuple:
    """A summary of the distinct edges that changes when any of them does."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every club touched by an edge with the smallest name in its
    component, and give the component's size."""
    labels = component_labels(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, on="component").select(F.col("node").alias("club"), "component", "size")


def feeder_rank(
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = RANK_TOLERANCE,
    max_rounds: int = MAX_RANK_ROUNDS,
) -> DataFrame:
    """Weighted PageRank over ``src -> dst`` edges.

    A node's score is ``(1 - d) / N`` plus ``d`` times the score flowing in
    along out-weight-normalised edges and the mass of nodes without
    out-edges spread evenly.  Power iteration from the uniform vector until
    the L1 change falls below ``tolerance``; scores sum to 1.

    Each round is checkpointed, so its plan stays one round deep; one small
    aggregate over the checkpoint yields the two scalars the loop needs (the
    mass of nodes without out-edges and the change from the last round).
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    links = (
        edges.join(out_weight, on="src")
        .select("src", "dst", (F.col("weight") / F.col("_out")).alias("share"))
        .checkpoint(eager=True)
    )
    nodes = (
        links.select(F.col("src").alias("node"))
        .unionByName(links.select(F.col("dst").alias("node")))
        .distinct()
        .join(links.select(F.col("src").alias("node")).distinct().withColumn("_has_out", F.lit(True)), on="node", how="left")
        .select("node", F.col("_has_out").isNull().alias("dangling"))
    )
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "club STRING, score DOUBLE")
    scores = nodes.withColumn("score", F.lit(1.0 / n)).checkpoint(eager=True)
    dangling_mass = scores.where(F.col("dangling")).select(F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]
    base = (1.0 - damping) / n
    for _ in range(max_rounds):
        inflow = (
            links.join(scores.select(F.col("node").alias("src"), "score"), on="src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("score") * F.col("share")).alias("_in"))
        )
        spread = base + damping * dangling_mass / n
        scores = (
            scores.join(inflow, on="node", how="left")
            .select(
                "node",
                "dangling",
                (F.lit(spread) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("score"),
                F.col("score").alias("_prev"),
            )
            .checkpoint(eager=True)
        )
        dangling_mass, change = scores.select(
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("score"))), F.lit(0.0)),
            F.sum(F.abs(F.col("score") - F.col("_prev"))),
        ).first()
        scores = scores.drop("_prev")
        if change < tolerance:
            break
    else:
        raise RuntimeError(f"feeder rank still changes by {change} after {max_rounds} rounds; raise the tolerance")
    return scores.select(F.col("node").alias("club"), "score")
