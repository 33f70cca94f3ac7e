"""Latest whole row per key: the central operator of every current-state query.

The newest row is the one with the greatest timestamp; among rows sharing that timestamp, the one greatest
in its remaining columns compared in table order, with nulls lowest.  That is exactly the maximum of the
struct ``(timestamp, other columns...)``, so a single ``max`` aggregate finds it.  The aggregate is split
into a partial step before the shuffle and a final step after it, so a key that holds a third of all rows
sends one partial row per task across the network rather than all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coalflow.functions.clock import upto


def latest_per_key(
    df: DataFrame,
    keys: str | Sequence[str],
    as_of: datetime | str | None = None,
    ts: str = "timestamp",
) -> DataFrame:
    """One row per key: the newest row with ``timestamp <= as_of`` (all rows when ``as_of`` is None).

    Output columns are the input columns in their original order.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if as_of is not None:
        df = upto(df, as_of, ts)
    rest = [c for c in df.columns if c not in keys and c != ts]
    packed = F.max(F.struct(F.col(ts), *[F.col(c) for c in rest])).alias("_latest")
    picked = df.groupBy(*keys).agg(packed)
    fields = {c: F.col(f"_latest.{c}").alias(c) for c in [ts, *rest]}
    return picked.select(*[F.col(c) if c in keys else fields[c] for c in df.columns])
