"""Connected components of a link table, with DataFrame joins and aggregations only.

Alternates two steps until the links form stars: every node hands its larger
neighbours to the smallest node it sees, then hands its smaller ones on likewise
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). Each round
takes a few shuffles of the links, the number of rounds grows with the logarithm of
a component's size, and no component is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heldout.llm.storage import Run


def connected_components(links: DataFrame, run: Run) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; the component is its smallest node.

    Links may come in either direction, repeated, or from a node to itself (ignored);
    those with a null end are ignored too. No links give no rows.
    """
    edges = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .distinct()
    )
    edges = run.save(edges, "links")
    state = _state(edges)
    while state[0]:
        edges = run.save(_small_star(_large_star(edges)), "links")
        previous, state = state, _state(edges)
        if state == previous:
            break
    roots = edges.select(F.col("lo").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)


def _state(edges: DataFrame) -> tuple:
    """Number and order-free hash sums of the links: equal before and after a round once nothing moves."""
    h = F.xxhash64("hi", "lo")
    return tuple(
        edges.agg(
            F.count("*"),
            F.sum(h.bitwiseAND(F.lit(0xFFFFFFFF))),
            F.sum(F.shiftrightunsigned(h, 32)),
        ).first()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and all its neighbours."""
    both = edges.select(F.col("hi").alias("n"), F.col("lo").alias("x")).unionByName(
        edges.select(F.col("lo").alias("n"), F.col("hi").alias("x"))
    )
    smallest = both.groupBy("n").agg(F.min("x").alias("m")).select("n", F.least("n", "m").alias("m"))
    return (
        edges.join(smallest, edges["lo"] == smallest["n"]).select("hi", F.col("m").alias("lo")).where("hi <> lo").distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = edges.join(smallest, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.unionByName(smallest.select("hi", F.col("m").alias("lo"))).distinct()
