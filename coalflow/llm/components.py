"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coalflow.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges ``one``, ``two`` (longs).

    In each round every node ties its neighbours and itself to the smallest node it knows.  Edges never grow
    in number beyond twice the nodes and edges, paths halve about once a round, and each round is written to
    the checkpoint folder.  Rounds end when one changes nothing, which a count and a hash over all edges show;
    only these two numbers reach the driver.
    """
    held = materialize(_directed(edges.select("one", "two")))
    state, before = _state(held), None
    while state != before:
        both = held.selectExpr("stack(2, one, two, two, one) as (one, two)")
        least = both.groupBy("one").agg(F.min("two").alias("two")).select("one", F.least("one", "two").alias("least"))
        tied = both.join(least, "one").selectExpr("stack(2, two, least, one, least) as (one, two)")
        held = materialize(_directed(tied))
        state, before = _state(held), state
    roots = held.select(F.col("two").alias("node")).distinct()
    return held.toDF("node", "component").union(roots.select("node", F.col("node").alias("component")))


def _directed(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node, without loops."""
    return edges.select(F.greatest("one", "two").alias("one"), F.least("one", "two").alias("two")).where("one != two").distinct()


def _state(edges: DataFrame) -> tuple[int, int | None]:
    """The number of edges and a hash of them all, in any order."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("one", "two"))).first())
