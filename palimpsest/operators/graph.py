"""Iterative graph algorithms over edge DataFrames.

Each algorithm runs as a loop of joins and aggregations on DataFrames, as
Pregel-style jobs do: one superstep is one join of the current state with
the edges plus one aggregation by node.  State is checkpointed every few
steps to the shared checkpoint folder, so lineage stays short and a lost
executor costs at most the steps since the last checkpoint.  Only scalars
(a count, a convergence norm) come back to the driver.

Nodes are ``p_id`` values; edges are (src, dst) pairs.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palimpsest.operators.sizing import checkpointed, written



def partitioned_edges(edges: DataFrame, key: str = "src") -> DataFrame:
    """``edges`` hash-partitioned by ``key`` once and kept (memory and disk).

    Iterations join the edges with per-node state on ``key``; the state
    comes out of an aggregation by node with the same partitioning, so with
    a shuffled hash join building on the state the edges never move again.
    A lost executor recomputes its partitions from the (short) lineage.
    Callers release the table with ``unpersist`` when done.
    """
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = edges.repartition(parts, key).persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def undirected(edges: DataFrame) -> DataFrame:
    """(src, dst) in both directions, without duplicates."""
    return (edges.select("src", "dst")
            .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .distinct())


def bfs(seeds: DataFrame, edges: DataFrame, max_hops: int | None = None) -> DataFrame:
    """(p_id, hops): fewest edges from any seed, following ``edges`` from
    src to dst, up to ``max_hops`` (all reachable nodes when None).

    Each step expands the frontier by one hop and keeps only nodes not seen
    before, so every node and edge is handled once per step it is reached.
    """
    visited = seeds.select("p_id").distinct().withColumn("hops", F.lit(0))
    visited = checkpointed(visited)
    frontier = visited
    kept = partitioned_edges(edges)
    step = 0
    while max_hops is None or step < max_hops:
        step += 1
        front = frontier.select(F.col("p_id").alias("src")).hint("shuffle_hash")
        reached = (kept.join(front, "src")
                   .select(F.col("dst").alias("p_id")).distinct()
                   .join(visited, "p_id", "left_anti")
                   .withColumn("hops", F.lit(step)))
        reached = checkpointed(reached)
        if reached.isEmpty():
            break
        visited = checkpointed(visited.unionByName(reached))
        frontier = reached
    kept.unpersist()
    return visited.select("p_id", F.col("hops").cast("int"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(p_id, component): the smallest p_id of each weakly connected component.

    Min-label propagation with shortcutting: every node starts with its own
    id; each round it takes the smallest label among itself and its
    neighbours, and then the label of that label (a label is always a node
    of the same component, so the jump stays inside it and can only lower
    the label).  The jump halves chains of labels, so the number of rounds
    grows with the logarithm of the diameter rather than the diameter.
    Stops when a round changes nothing.
    """
    both = partitioned_edges(undirected(edges))
    labels = checkpointed(nodes.select("p_id", F.col("p_id").alias("label")))
    while True:
        current = labels.select(F.col("p_id").alias("src"), "label").hint("shuffle_hash")
        proposals = (both.join(current, "src")
                     .select(F.col("dst").alias("p_id"), "label"))
        step = (labels.unionByName(proposals)
                .groupBy("p_id").agg(F.min("label").alias("label")))
        jumped = (step.join(step.select(F.col("p_id").alias("label"), F.col("label").alias("via")),
                            "label", "left")
                  .select("p_id", F.least("label", F.coalesce("via", "label")).alias("label")))
        updated = checkpointed(jumped)
        changed = (updated.join(labels.withColumnRenamed("label", "old"), "p_id")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = updated
        if changed == 0:
            break
    both.unpersist()
    return labels.select("p_id", F.col("label").alias("component"))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
             error: float = 6e-5, check_every: int = 8) -> DataFrame:
    """(p_id, rank): the PageRank fixed point with uniform teleport, where
    nodes without out-links spread their rank uniformly over all nodes.

    The uniform share of dangling nodes only rescales the solution: with
    P the link matrix (rows of dangling nodes empty), the fixed point of
    y = (1 - d)/N + d P^T y is proportional to the PageRank vector.  So a
    step needs no global sum: one join of the weighted edges with y and one
    aggregation by target.  The edges are hash-partitioned by source once
    and kept (memory and disk); each step's aggregation leaves y
    hash-partitioned by node the same way, so the join (a shuffled hash
    join building on y) moves no edge and a step shuffles only the map-side
    combined contributions.  y is kept sparse (nodes without in-links hold
    the teleport value implicitly).
    Every ``check_every`` steps y is checkpointed and the largest relative
    change of the last step is measured.  The remaining relative error is at
    most about d / (1 - d) times that change; once this is below ``error`` the
    loop stops.  One normalisation at the end makes the ranks sum to 1.

    The error of power steps shrinks geometrically, so after three checked
    blocks the remaining tail of each node is extrapolated from its last two
    block changes (Aitken's delta-squared, where the ratio of the changes
    lies in (0, 0.95)).  That only moves the start of further genuine power
    steps, which still decide when to stop; on link graphs it saves about
    40% of the steps.  It is done only while the change at least halves from
    one time to the next, so that plain steps settle whatever it can't.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    n = nodes.count()
    if n == 0:
        return nodes.select("p_id", F.lit(0.0).alias("rank"))
    teleport = (1.0 - damping) / n
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    weighted = (edges.join(out_deg, "src")
                .select("src", "dst", (F.lit(damping) / F.col("out")).alias("w"))
                .repartition(parts, "src")
                .persist(StorageLevel.MEMORY_AND_DISK))
    weighted.count()

    def step(y):
        ranks = y.withColumnRenamed("p_id", "src").hint("shuffle_hash")
        return (weighted.join(ranks, "src", "left")
                .groupBy(F.col("dst").alias("p_id"))
                .agg((F.lit(teleport) + F.sum(F.coalesce("y", F.lit(teleport)) * F.col("w"))).alias("y")))

    y = checkpointed(step(nodes.select("p_id", F.lit(teleport).alias("y")).limit(0)))
    history, settled = [], float("inf")
    while True:
        for _ in range(check_every - 1):
            y = step(y)
        before = checkpointed(y)
        y = checkpointed(step(before))
        cur = F.coalesce("y", F.lit(teleport))
        prev = F.coalesce("prev", F.lit(teleport))
        change = (y.join(before.withColumnRenamed("y", "prev"), "p_id", "full")
                  .agg(F.max(F.abs(cur - prev) / cur)).first()[0])
        if change is None or change * damping <= error * (1 - damping):
            break
        history = [*history[-2:], y]
        if len(history) == 3 and change < settled / 2:
            y, settled = checkpointed(_extrapolated(history, teleport)), change
            history = []
    full = (nodes.select("p_id").join(y, "p_id", "left")
            .select("p_id", F.coalesce("y", F.lit(teleport)).alias("y")))
    full = checkpointed(full)
    weighted.unpersist()
    total = full.agg(F.sum("y")).first()[0]
    return full.select("p_id", (F.col("y") / F.lit(total)).alias("rank"))


def _extrapolated(iterates: list[DataFrame], teleport: float) -> DataFrame:
    """Aitken's delta-squared per node over three (p_id, y) iterates taken
    the same number of steps apart; nodes whose change ratio is not in
    (0, 0.95) keep the newest value.  Missing nodes hold ``teleport``."""
    a, b, c = [it.withColumnRenamed("y", name) for it, name in zip(iterates, ("a", "b", "c"))]
    three = a.join(b, "p_id", "full").join(c, "p_id", "full")
    va, vb, vc = (F.coalesce(name, F.lit(teleport)) for name in ("a", "b", "c"))
    d1, d2 = vb - va, vc - vb
    ratio = F.try_divide(d2, d1)
    ok = ratio.isNotNull() & (ratio > 0) & (ratio < 0.95)
    return three.select("p_id", F.when(ok, vc + d2 * ratio / (1 - ratio)).otherwise(vc).alias("y"))


def modular_clusters(edges: DataFrame) -> DataFrame:
    """(node, cluster): groups of nodes linked more closely than chance would have it.

    ``edges`` has (src, dst, w) with positive weights, each pair of nodes in any
    order and number.  Every node starts as a cluster, and clusters merge as long
    as that raises modularity: the share of weight inside clusters beyond what the
    clusters' total weights would give at random.

    Each round, every cluster chooses the neighbour that it gains most with.  Where
    two choose each other, the heavier one takes in the other, and with it all who
    chose it and still gain when the rest of them has joined too.  So every merge
    raises modularity, and as the pair with the largest gain of all always merges,
    the rounds end.  A hub takes in many neighbours at once.  The graph of clusters
    shrinks from round to round; only its total weight comes back to the driver.  A
    cluster is named by one of its nodes.
    """
    def ends(links):
        """Each link from both sides; one inside a cluster has two ends there."""
        return links.select(F.explode(F.array(F.struct(F.col("a").alias("c"), F.col("b").alias("other")),
                                              F.struct(F.col("b").alias("c"), F.col("a").alias("other")))).alias("e"),
                            "w").select("e.*", "w")

    def summed(links):
        return written(links.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                            .agg(F.sum("w").alias("w")))

    def renamed(rows, column, merged):
        into = merged.select(F.col("c").alias(column), "head")
        return rows.join(into, column, "left").withColumn(column, F.coalesce("head", column)).drop("head")

    links = summed(edges.select(F.col("src").alias("a"), F.col("dst").alias("b"), "w"))
    clusters = ends(links).select(F.col("c").alias("node"), F.col("c").alias("cluster")).distinct()
    total = links.agg(2 * F.sum("w")).first()[0]
    while total:
        weights = ends(links).groupBy("c").agg(F.sum("w").alias("k"))
        # Both sides gain the same, so a link is weighed once and only then seen from both.
        near = links.where(F.col("a") != F.col("b"))
        for side in ("a", "b"):
            near = near.join(weights.select(F.col("c").alias(side), F.col("k").alias(f"k_{side}")), side)
        gain = F.col("w") - F.col("k_a") * F.col("k_b") / total
        near = near.withColumn("gain", gain).where(F.col("gain") > 0)
        near = near.select(F.explode(F.array(*[
            F.struct(F.col(c).alias("c"), F.col(o).alias("other"), F.col(f"k_{c}").alias("k_c"), F.col(f"k_{o}").alias("k_other"))
            for c, o in (("a", "b"), ("b", "a"))])).alias("e"), "w", "gain").select("e.*", "w", "gain")
        # Ties go by the pair, so that the best pair of all is each other's choice.
        pair = F.xxhash64(F.least("c", "other"), F.greatest("c", "other"))
        rank = F.struct("gain", pair.alias("pair"), "other")
        best = written(near.groupBy("c").agg(
            F.max_by(F.struct("other", "w", "k_c", "k_other"), rank).alias("x")).select("c", "x.*"))
        if best.isEmpty():
            break
        heavier = (F.col("k_c") > F.col("k_other")) | ((F.col("k_c") == F.col("k_other")) & (F.col("c") < F.col("other")))
        back = best.select(F.col("c").alias("partner"), F.col("other").alias("head"))
        heads = best.where(heavier).select(F.col("c").alias("head"), F.col("other").alias("partner")).join(
            back, ["head", "partner"])
        joining = best.join(heads, F.col("other") == F.col("head"))
        sums = joining.groupBy("head").agg(F.sum("k_c").alias("k_all"))
        gains = F.col("w") > F.col("k_c") * (F.col("k_other") + F.col("k_all") - F.col("k_c")) / total
        merged = written(joining.join(sums, "head").where((F.col("c") == F.col("partner")) | gains)
                              .select("c", "head"))
        clusters = written(renamed(clusters, "cluster", merged))
        links = summed(renamed(renamed(links, "a", merged), "b", merged))
    return clusters.select("node", "cluster")


def follow_redirects(redirects: DataFrame) -> DataFrame:
    """Follow redirect chains to their final page by pointer doubling.

    ``redirects`` holds (wiki, dump, p_id, target_id) for every redirect
    page.  Each round replaces a page's pointer by its pointer's pointer,
    doubling the hops covered, so a chain of length L resolves in log2(L)
    rounds.  A chain that reaches a null target is broken; one still on a
    redirect after more hops than there are redirects in its dump is a
    loop.  Returns (wiki, dump, p_id, final_id, hops, status).
    """
    key = ["wiki", "dump"]
    sizes = redirects.groupBy(*key).agg(F.count(F.lit(1)).alias("bound"))
    is_redirect = redirects.select(*key, F.col("p_id").alias("nxt"), F.lit(True).alias("on_redirect"))
    state = checkpointed(
        redirects.select(*key, "p_id", F.col("target_id").alias("nxt"), F.lit(1).alias("hops"))
        .join(sizes, key))

    def annotate(s):
        return (s.drop("on_redirect").join(is_redirect, key + ["nxt"], "left")
                .withColumn("on_redirect", F.coalesce("on_redirect", F.lit(False))))

    state = checkpointed(annotate(state))
    while True:
        pending = F.col("on_redirect") & (F.col("hops") <= F.col("bound"))
        if state.where(pending).limit(1).count() == 0:
            break
        jump = state.select(*key, F.col("p_id").alias("nxt"), F.col("nxt").alias("nxt2"),
                            F.col("hops").alias("hops2"))
        stepped = (state.join(jump, key + ["nxt"], "left")
                   .select(*key, "p_id", "bound", "on_redirect",
                           F.when(pending, F.col("nxt2")).otherwise(F.col("nxt")).alias("nxt"),
                           F.when(pending, F.col("hops") + F.col("hops2"))
                            .otherwise(F.col("hops")).alias("hops")))
        state = checkpointed(annotate(stepped))
    status = (F.when(F.col("nxt").isNull(), "broken")
              .when(F.col("on_redirect"), "loop").otherwise("ok"))
    ok = status == "ok"
    return state.select(*key, "p_id",
                        F.when(ok, F.col("nxt")).alias("final_id"),
                        F.when(ok, F.col("hops")).cast("int").alias("hops"),
                        status.alias("status"))
