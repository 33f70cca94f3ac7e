"""Joins to master data with a checked broadcast.

Master tables are small, but the truck and barge lists grow with the fleet.  A side is broadcast only after
a bounded count shows it has at most ``max_rows`` rows; otherwise the join is left to the planner, which
shuffles both sides (and adaptive execution may still switch to a broadcast once it has measured them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 200_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1`` of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its size is checked to be small, else ``df`` unchanged."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, cols: dict[str, str],
           max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Left join ``fact`` to ``dim`` on exact key equality and add ``cols`` (dimension column -> new name).

    Facts without a match keep their row with nulls.  The dimension key must be unique.
    """
    side = dim.select(F.col(dim_key).alias("_lookup_key"), *[F.col(c).alias(a) for c, a in cols.items()])
    joined = fact.join(small(side, max_rows), fact[fact_key] == F.col("_lookup_key"), "left")
    return joined.drop("_lookup_key")
