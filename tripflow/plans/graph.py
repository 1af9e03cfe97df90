"""The ride network as a graph: PageRank of docks and connected components.

Nodes are the station ids seen in hires; edges are the directed pairs with their
ride counts (round trips left out). Both algorithms iterate joins and
aggregations over the edge table, whose size is bounded by the square of the
number of stations; the per-node tables are bounded by the number of stations
and their size is checked before they are broadcast. The values of every
iteration are checkpointed to the shared checkpoint folder, which cuts the
lineage so the plan does not grow with the iterations and a lost executor only
recomputes from the last checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.components import connected_components
from tripflow.operators.lookups import DEFAULT_MAX_BROADCAST_ROWS, broadcast_if_small
from tripflow.session import checkpoint_dir
from tripflow.sources import tables

DAMPING = 0.85


def ride_graph(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges): station ids in hires, and weighted directed edges a -> b with a != b."""
    trips = tables.load_trips(spark, folder)
    nodes = (
        trips.select(F.explode(F.array("start_station_id", "end_station_id")).alias("id"))
        .where(F.col("id").isNotNull())
        .distinct()
    )
    edges = (
        trips.where(
            F.col("start_station_id").isNotNull()
            & F.col("end_station_id").isNotNull()
            & (F.col("start_station_id") != F.col("end_station_id"))
        )
        .groupBy(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst"))
        .agg(F.count(F.lit(1)).alias("w"))
    )
    return nodes, edges


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = DAMPING,
    tol: float = 1e-9,
    max_iter: int = 300,
    check_every: int = 10,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread over all nodes.

    Iterates until the largest change of a rank in one iteration is below
    ``tol`` (relative to 1/N). The remaining error is then about 0.85 / 0.15 of
    that change, well within 1e-6 of the ranks. Raises if ``max_iter`` iterations
    don't get there.
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    nodes = nodes.checkpoint()
    n = nodes.count()
    out = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    norm = edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")).checkpoint()
    has_out = broadcast_if_small(norm.select(F.col("src").alias("id")).distinct().checkpoint(), max_broadcast_rows)
    rank = nodes.select("id", F.lit(1.0 / n).alias("rank"))
    for i in range(1, max_iter + 1):
        prev = rank
        # One rank per node: n was counted above.
        r = F.broadcast(prev) if n <= max_broadcast_rows else prev
        contrib = norm.join(r.withColumnRenamed("id", "src"), "src").groupBy(F.col("dst").alias("id")).agg(
            F.sum(F.col("rank") * F.col("p")).alias("c")
        )
        dangling = prev.join(has_out, "id", "left_anti").select(F.coalesce(F.sum("rank"), F.lit(0.0)))
        d = dangling.scalar()
        rank = (
            nodes.join(contrib, "id", "left")
            .select(
                "id",
                (F.lit((1 - damping) / n) + damping * (F.coalesce("c", F.lit(0.0)) + d / n)).alias("rank"),
            )
            .checkpoint()
        )
        if i % check_every == 0 or i == max_iter:
            old = prev.withColumnRenamed("rank", "old")
            delta = rank.join(old, "id").select(F.max(F.abs(F.col("rank") - F.col("old")))).first()[0]
            if delta is None or delta * n < tol:
                return rank.select(F.col("id").alias("station_id"), "rank")
    raise RuntimeError(f"PageRank did not settle within {max_iter} iterations")


def station_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of every dock in the directed, ride-weighted network (damping 0.85)."""
    nodes, edges = ride_graph(spark, folder)
    return pagerank(nodes, edges)


def component_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component_id): the smallest id reachable from each node, ignoring edge direction."""
    linked = connected_components(edges, "src", "dst").withColumnRenamed("node", "id")
    return nodes.join(linked, "id", "left").select("id", F.coalesce("component", "id").alias("component_id"))


def station_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected parts of the ride network: each dock with its component's smallest id and size."""
    nodes, edges = ride_graph(spark, folder)
    comp = component_labels(nodes, edges)
    sizes = comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component_id").select(F.col("id").alias("station_id"), "component_id", "size")


# DuckDB statement of the component labels, by recursive reachability.

STATION_COMPONENTS_SQL = """
WITH RECURSIVE nodes AS (
  SELECT DISTINCT unnest([start_station_id, end_station_id]) AS id FROM hires),
nn AS (SELECT id FROM nodes WHERE id IS NOT NULL),
e AS (SELECT DISTINCT start_station_id AS a, end_station_id AS b FROM hires
      WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL AND start_station_id <> end_station_id
      UNION SELECT DISTINCT end_station_id, start_station_id FROM hires
      WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL AND start_station_id <> end_station_id),
reach(id, r) AS (
  SELECT id, id FROM nn
  UNION SELECT reach.id, e.b FROM reach JOIN e ON e.a = reach.r),
comp AS (SELECT id, min(r) AS component_id FROM reach GROUP BY id)
SELECT id AS station_id, component_id, count(*) OVER (PARTITION BY component_id)::BIGINT AS size FROM comp
"""
