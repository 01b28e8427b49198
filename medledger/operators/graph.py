"""Connected components of large graphs.

Links are rewired in alternating large-star and small-star steps (Kiveris et
al., "Connected Components in MapReduce and Beyond", 2014) until every node
hangs on the smallest node of its component. The number of steps grows with
the logarithm of the component size, also for long chains, and the number of
links never grows. Minima are pre-aggregated, so a node with very many links
is no burden, and every step's links are written to the checkpoint folder,
which cuts the lineage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, functions as F

from ..runtime import materialize

log = logging.getLogger("medledger")

LINKS_PER_FILE = 1_000_000

# Up to so many links, the smallest neighbours are sent to every task. Each step sends them
# through the driver, so this stays a few megabytes however large the graph is.
BROADCAST_ROWS = 20_000


def _stars(links: DataFrame, rows: int) -> DataFrame:
    """One large-star and one small-star step over ``rows`` links ``(a, b)`` with ``a > b``."""
    # the smallest neighbours are at most as many as the ends of the links; while few, they go to the links
    how = "broadcast" if rows <= BROADCAST_ROWS else "merge"
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = both.where("b > a").join(smallest.hint(how), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    smallest = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(smallest.hint(how), "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return small.union(smallest.select("a", F.col("m").alias("b"))).distinct()


def link_components(links: DataFrame) -> DataFrame:
    """Label the ends of the ``(a, b)`` links with the smallest node of their component.

    Returns ``node, label``, one row per node that has a link to another one.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = materialize(links, "component-links")
    cores = links.sparkSession.sparkContext.defaultParallelism
    state = None
    while True:
        now = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        log.info("components: %d links", now[0])
        if now == state or not now[0]:
            break
        # files as large as the links need, not one for every shuffle partition
        files = max(cores, now[0] // LINKS_PER_FILE)
        state, links = now, materialize(_stars(links, now[0]).coalesce(files), "component-links")
    own = links.select(F.col("b").alias("node")).distinct().withColumn("label", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("label")).union(own)


def connected_components(nodes: DataFrame, edges: DataFrame, node_col: str = "node",
                         attr_col: str = "attr") -> DataFrame:
    """Label every node with the smallest node id of its component; nodes are linked by shared attribute values.

    ``nodes`` has one row per node id; ``edges`` has ``(node, attr)`` rows.
    Returns ``node, label``; a node without edges is its own component. Each
    value links its nodes to the smallest of them, so a value shared by many
    nodes gives as many links, not pairs.
    """
    e = edges.select(F.col(node_col).alias("a"), F.col(attr_col).alias("attr")).where(F.col("attr").isNotNull())
    links = e.join(e.groupBy("attr").agg(F.min("a").alias("b")), "attr").select("a", "b")
    nodes = nodes.select(F.col(node_col).alias("node")).distinct()
    return nodes.join(link_components(links), "node", "left").select(
        "node", F.coalesce("label", "node").alias("label"))
