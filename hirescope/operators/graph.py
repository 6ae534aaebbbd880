"""Iterative graph jobs as DataFrame loops: weighted PageRank and connected components.

Every iteration is a join of the current values with the edge list followed by an
aggregation, so the work is distributed however large the graph. Lineage is cut with
``checkpoint()`` into the shared checkpoint folder every few iterations (a lost executor costs
at most those iterations), and convergence is checked with one small aggregate at those points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A graph of fewer edges than this for each shuffle partition is kept in fewer files.
EDGES_PER_TASK = 10_000


def _normalised(x: DataFrame) -> DataFrame:
    total = x.agg(F.sum("rank").alias("__total"))
    return x.crossJoin(F.broadcast(total)).select("node", (F.col("rank") / F.col("__total")).alias("rank"))


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    check_every: int = 25,
    max_iterations: int = 10_000,
) -> DataFrame:
    """Stationary PageRank of ``nodes`` (column ``node``) over weighted directed ``edges``
    (``src``, ``dst``, ``weight``); give both directions for an undirected graph.

    A node passes its rank to its out-neighbours in proportion to edge weight; a node without
    out-edges spreads its rank evenly over all nodes; teleportation is uniform. Because the
    dangling and teleport distributions are both uniform, the PageRank vector is the normalised
    solution of x = (1 - d)/n + d·Pᵀx in which dangling nodes simply lose their mass. Iterating
    that system reads the previous vector once per step (a linear plan) and needs no global
    leak term; iteration stops when the normalised vector changes by less than ``tolerance`` in
    total over one step, and fails after ``max_iterations``. Returns (node, rank).
    """
    nodes = nodes.select("node").distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("w_out"))
    links = (
        edges.join(out_weight, "src")
        .select("src", "dst", (F.col("weight") / F.col("w_out")).alias("p"))
        .checkpoint()
    )
    base_rows = nodes.select("node", F.lit((1.0 - damping) / n).alias("part")).checkpoint()
    x = nodes.select("node", F.lit(1.0 / n).alias("rank")).checkpoint()

    def step(v: DataFrame) -> DataFrame:
        flow = links.join(v.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), (F.lit(damping) * F.col("rank") * F.col("p")).alias("part")
        )
        return base_rows.unionByName(flow).groupBy("node").agg(F.sum("part").alias("rank"))

    done = 0
    while done < max_iterations:
        for _ in range(check_every - 1):
            x = step(x)
            done += 1
        before = x.checkpoint()
        x = step(before).checkpoint()
        done += 1
        change = (
            _normalised(x).alias("a")
            .join(_normalised(before).alias("b"), "node")
            .agg(F.sum(F.abs(F.col("a.rank") - F.col("b.rank"))).alias("d"))
            .first()["d"]
        )
        if change is not None and change < tolerance:
            return _normalised(x)
    raise RuntimeError(f"the ranks still change by {change} after {done} iterations")


def components(edges: DataFrame, tasks: int | None = None) -> DataFrame:
    """Connected components of an undirected graph given as rows (``a``, ``b``).

    Alternates two steps until nothing changes: every node links its larger neighbours to its
    smallest one, then its smaller neighbours and itself. The graph becomes one star around the
    smallest node of each component after a number of rounds that grows with the logarithm of its
    size, also for long chains. Returns (node, component) for every node with an edge.

    A caller who knows that the edges are few gives the number of ``tasks`` that first keep them."""
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = (edges.coalesce(tasks) if tasks else edges).checkpoint()
    # No round makes more edges than there were.
    tasks = edges.count() // EDGES_PER_TASK + 1
    edges = edges.coalesce(tasks)

    def with_smallest(rows: DataFrame) -> DataFrame:
        """``rows`` with ``m``, the smallest ``b`` of each ``a``. A graph that fits one task needs no
        shuffle for it; in a larger one a node may have too many neighbours for a window."""
        if tasks == 1:
            return rows.withColumn("m", F.min("b").over(Window.partitionBy("a")))
        return rows.join(rows.groupBy("a").agg(F.min("b").alias("m")), "a")

    def only_stars(rows: DataFrame) -> bool:
        """Whether every node either has a single smaller neighbour or none but larger ones."""
        ends = rows.select(F.inline(F.array(
            F.struct(F.col("a").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")),
            F.struct(F.col("b").alias("node"), F.lit(0).alias("smaller"), F.lit(1).alias("larger")))))
        counts = ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
        return counts.where("smaller + larger > 1 and smaller > 0").count() == 0

    def two_edges(rows: DataFrame, one: tuple[str, str], other: tuple[str, str]) -> DataFrame:
        """For each row the edges between two pairs of its columns."""
        edge = lambda a, b: F.struct(F.col(a).alias("a"), F.col(b).alias("b"))
        return rows.select(F.inline(F.array(edge(*one), edge(*other))))

    while not only_stars(edges):
        near = with_smallest(two_edges(edges, ("a", "b"), ("b", "a"))).where("b > a")
        near = with_smallest(near.select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        edges = two_edges(near, ("b", "m"), ("a", "m")).where("a != b").distinct().coalesce(tasks).checkpoint().coalesce(tasks)
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", F.col("node").alias("component")))


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Connected components of ``nodes`` (column ``node``, a number) joined through shared
    ``links`` rows (``node``, ``via``): nodes sharing a ``via`` value are connected.

    Each node is linked to the smallest node of each of its vias, so no pairs are formed however
    many nodes share one. Returns (node, component), the component being its smallest node."""
    links = links.select("node", "via").distinct()
    first = links.groupBy("via").agg(F.min("node").alias("b"))
    found = components(links.join(first, "via").select(F.col("node").alias("a"), "b"))
    return nodes.select("node").distinct().join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
