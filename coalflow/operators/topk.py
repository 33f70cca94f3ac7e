"""Top-k with rank numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ranked(df: DataFrame, order: list, k: int, name: str = "rank_no") -> DataFrame:
    """The first ``k`` rows of ``df`` by ``order`` (a total order), numbered from 1.

    ``orderBy().limit()`` plans as a per-task top-k followed by a merge, so no full sort happens; the
    numbering window then runs over at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)))
