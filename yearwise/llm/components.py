"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearwise.sinks.workspace import materialize


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Hang the larger (or the smaller) neighbours of each node on its smallest one."""
    if larger:
        links = links.union(links.select("b", "a").toDF("a", "b"))
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    pairs = links.join(smallest, "a")
    if larger:
        moved = pairs.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = pairs.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            smallest.select("a", F.col("m").alias("b")))
    return moved.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two columns of longs).

    The component is the smallest node that links reach.  Each pass hangs
    neighbours on the smallest node nearby and stores the links, which about
    halves the depth; it ends when every node hangs on its smallest one.
    Nodes without a link to another node are not returned.
    """
    a, b = links.columns
    at = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    at, before = materialize(at, "components"), None
    while True:
        at = materialize(_star(_star(at, True), False), "components")
        now = at.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = at.select(F.col("b").alias("a")).distinct().select("a", F.col("a").alias("b"))
    return at.union(roots).toDF("node", "component")
