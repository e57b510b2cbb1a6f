"""Connected components of a graph of links, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.sources.tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component` (its smallest node) for the nodes of `links` (columns a, b).

    In each round every component joins its smallest neighbour, and the links between
    components get fewer, until none is left. Only their number reaches the driver.
    """
    links = materialize(links.select("a", "b").where("a <> b").distinct(), "links")
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    nodes = materialize(nodes, "components")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        joins = both.groupBy(F.col("a").alias("component")).agg(F.min("b").alias("to")).where("to < component")
        # Follow one more step at once, which halves the length of chains.
        further = joins.select(F.col("component").alias("to"), F.col("to").alias("then"))
        joins = joins.join(further, "to", "left").select("component", F.coalesce("then", "to").alias("to"))
        joins = materialize(joins, "joins")
        nodes = nodes.join(joins, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
        nodes = materialize(nodes, "components")
        a, b = (joins.select(F.col("component").alias(c), F.col("to").alias(f"{c}_to")) for c in "ab")
        links = (
            links.join(a, "a", "left")
            .join(b, "b", "left")
            .select(F.coalesce("a_to", "a").alias("a"), F.coalesce("b_to", "b").alias("b"))
            .where("a <> b")
            .distinct()
        )
        links = materialize(links, "links")
    return nodes
