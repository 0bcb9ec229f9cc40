"""Graph jobs as iterated DataFrame joins: connected components and weighted PageRank.

Both keep the vertex state in a DataFrame and advance it with joins and aggregations, several
steps per Spark job; the state is checkpointed after each batch so the lineage (and plan size)
stays bounded, and convergence is tested once per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import bucketed, ensure_checkpoint_dir

STEPS_PER_CHECK = 10


def _propagate(labels: DataFrame, both: DataFrame) -> DataFrame:
    """One step: take the least label among self and neighbours, then jump to label's label."""
    offers = both.join(labels.withColumnRenamed("node", "src"), "src").groupBy(
        F.col("dst").alias("node")).agg(F.min("label").alias("offer"))
    moved = labels.join(offers, "node", "left").select(
        "node", F.least("label", F.coalesce("offer", "label")).alias("label"))
    return moved.alias("m").join(
        moved.select(F.col("node").alias("l"), F.col("label").alias("ll")),
        F.col("m.label") == F.col("l"), "left").select(
        F.col("m.node").alias("node"), F.least("m.label", F.coalesce("ll", "m.label")).alias("label"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component, size)``: component is the least node reachable from each node.

    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst`` (direction ignored).
    Each step every node takes the least label among itself and its neighbours, then jumps to
    its label's label, which halves long paths. The links are written once bucketed by source,
    so steps never reshuffle them. A step reads its input twice, so each step's
    labels are checkpointed (keeping plans linear); the run ends when a step changed no label.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    edges = edges.select("src", "dst").checkpoint()
    both, both_table = bucketed(edges.unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct(),
        "src", "component_links")
    labels = nodes.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        nxt = _propagate(labels, both).join(labels.withColumnRenamed("label", "old"), "node") \
            .checkpoint()
        changed = nxt.where(F.col("label") != F.col("old")).limit(1).count()
        labels = nxt.select("node", "label")
        if changed == 0:
            break
    nodes.sparkSession.sql(f"DROP TABLE IF EXISTS {both_table}")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("node", F.col("label").alias("component"), "size")


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             steps_per_check: int = STEPS_PER_CHECK) -> DataFrame:
    """Stationary weighted PageRank on an undirected graph.

    ``edges`` holds ``(src, dst, weight)`` once per unordered pair; rank held by a node without
    links is spread evenly over all nodes. The stationary vector is ``r = c·x`` with
    ``(I - damping·Pᵀ)x = 1`` (``P`` the link-transition matrix) and ``c`` fixed by
    ``sum(r) = 1``; isolated nodes keep ``x = 1``. Links are undirected, so ``Pᵀ`` is similar to
    a symmetric matrix and the system's eigenvalues lie in ``[1 - damping, 1 + damping]``;
    Chebyshev iteration over that interval converges about three times faster per step than
    power iteration and needs no global sums per step. Each step is one join of the links with
    the vertex state and one aggregation; a self row per node in the link table carries the
    state through the same aggregation, so the state is read once per step. The link table is
    written once bucketed by source, so steps never reshuffle it. Steps run in
    batches per Spark job; after each batch the state is checkpointed and the run ends once
    no rank moved by more than ``tol`` (a bound from one pass) in the batch's last step. Returns ``(node, rank, degree)``.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.select("src", "dst", "weight").checkpoint()
    und = edges.unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    out_w = und.groupBy("src").agg(F.sum("weight").alias("w_out"), F.count(F.lit(1)).alias("degree"))
    vertex = nodes.select("node").distinct().join(
        out_w.select(F.col("src").alias("node"), "degree"), "node", "left").select(
        "node", F.coalesce("degree", F.lit(0)).cast("long").alias("degree")).checkpoint()
    counts = vertex.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("degree") == 0)
                        .alias("isolated")).first()
    n, isolated = counts["n"], counts["isolated"]
    if n == 0:
        return vertex.select("node", F.lit(None).cast("double").alias("rank"), "degree")
    linked = out_w.select(F.col("src").alias("node"))
    links = und.join(out_w, "src").select(
        "src", "dst", (F.col("weight") / F.col("w_out")).alias("p"), F.lit(False).alias("own")
    ).unionByName(linked.select(F.col("node").alias("src"), F.col("node").alias("dst"),
                                F.lit(0.0).alias("p"), F.lit(True).alias("own"))
                  )
    links, links_table = bucketed(links, "src", "pagerank_links")

    # Chebyshev iteration for A·x = 1, A = I - damping·Pᵀ, spectrum within centre ± half.
    centre, half = 1.0, damping
    sigma = centre / half

    def step(state: DataFrame, rho: float, rho_next: float) -> DataFrame:
        # state: (node, x, r, d) with r = 1 - A·x and d the next move.
        gathered = links.join(state.withColumnRenamed("node", "src"), "src").groupBy(
            F.col("dst").alias("node")).agg(
            F.sum(F.when(~F.col("own"), F.col("p") * F.col("d"))).alias("pd"),
            F.max(F.when(F.col("own"), F.col("x"))).alias("x"),
            F.max(F.when(F.col("own"), F.col("r"))).alias("r"),
            F.max(F.when(F.col("own"), F.col("d"))).alias("d"))
        r_new = F.col("r") - (F.col("d") - damping * F.coalesce("pd", F.lit(0.0)))
        return gathered.select(
            "node", (F.col("x") + F.col("d")).alias("x"), r_new.alias("r"),
            (rho_next * rho * F.col("d") + (2.0 * rho_next / half) * r_new).alias("d"),
            F.col("d").alias("moved"))

    # Start from x = 0, so r = 1 and the first move is r / centre.
    state = linked.select("node", F.lit(0.0).alias("x"), F.lit(1.0).alias("r"),
                          F.lit(1.0 / centre).alias("d")).checkpoint()
    rho = 1.0 / sigma
    total = float(isolated)
    while True:
        for _ in range(steps_per_check):
            rho_next = 1.0 / (2.0 * sigma - rho)
            state = step(state, rho, rho_next)
            rho = rho_next
        state = state.checkpoint()
        # One pass: |x/S - (x - m)/S_old| <= max|m|/S_old + max|x|·|1/S - 1/S_old| bounds
        # every rank's change (isolated ranks move by |1/S - 1/S_old|).
        stats = state.agg(F.sum("x").alias("s"), F.sum("moved").alias("m"),
                          F.max(F.abs("x")).alias("x_max"),
                          F.max(F.abs("moved")).alias("m_max")).first()
        total = (stats["s"] or 0.0) + isolated
        total_old = total - (stats["m"] or 0.0)
        shift = abs(1.0 / total - 1.0 / total_old)
        delta = max((stats["m_max"] or 0.0) / total_old + max(stats["x_max"] or 0.0, 1.0) * shift,
                    shift)
        state = state.select("node", "x", "r", "d")
        if delta <= tol:
            break
    spark.sql(f"DROP TABLE IF EXISTS {links_table}")
    return vertex.join(state.select("node", "x"), "node", "left").select(
        "node", (F.coalesce("x", F.lit(1.0)) / F.lit(total)).alias("rank"), "degree")
