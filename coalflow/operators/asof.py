"""As-of lookup: attach to each probe row the newest lookup row of the same key at or before its time.

Spark has no as-of join.  Instead of a range join (which pairs every probe with every earlier reading), the
probe and lookup rows are put in one frame keyed by the lookup key, ordered by time with lookups first at
equal times, and the last lookup value is carried forward (see :func:`carried_forward`).  Work is linear in
the rows and spread over (key, time bucket) tasks; the probe row travels inside the frame, so nothing is
joined back afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coalflow.operators.sequence import DEFAULT_BUCKET_SECONDS, carried_forward


def as_of_lookup(
    probes: DataFrame,
    probe_key: str,
    lookups: DataFrame,
    lookup_key: str,
    carry: Sequence[str],
    ts: str = "timestamp",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Probe rows, each with ``_found``: a struct of ``_at`` (the lookup row's time) and ``carry`` from the
    newest lookup row whose key equals the probe key exactly and whose time is at or before the probe's.
    Among lookup rows at the same time the greatest in its remaining columns wins, nulls lowest.  Probes
    with a null key, or with no lookup row that old, get a null ``_found``.
    """
    lookup_cols = [c for c in lookups.columns if c not in (lookup_key, ts)]
    val = F.struct(F.col(ts).alias("_at"), *[F.col(c) for c in carry])
    probe = F.struct(*[F.col(c) for c in probes.columns])
    lk = lookups.select(
        F.col(lookup_key).alias("_k"), F.col(ts).alias("_t"), F.lit(0).alias("_kind"),
        F.struct(*[F.col(c) for c in lookup_cols]).alias("_tie"), val.alias("_val"),
    )
    val_type, tie_type = lk.schema["_val"].dataType, lk.schema["_tie"].dataType
    lk = lk.withColumn("_probe", F.lit(None).cast(probes.select(probe.alias("p")).schema["p"].dataType))
    pk = probes.where(F.col(probe_key).isNotNull()).select(
        F.col(probe_key).alias("_k"), F.col(ts).alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast(tie_type).alias("_tie"), F.lit(None).cast(val_type).alias("_val"), probe.alias("_probe"),
    )
    # Lookup rows (kind 0) sort before probes (kind 1) at the same time; their remaining columns order ties.
    seq = carried_forward(lk.unionByName(pk), ["_k"], ["_t", "_kind", "_tie"], "_val", ts="_t",
                          bucket_seconds=bucket_seconds)
    matched = seq.where(F.col("_kind") == 1).select("_probe.*", F.col("_carried").alias("_found"))
    unkeyed = probes.where(F.col(probe_key).isNull()).withColumn("_found", F.lit(None).cast(val_type))
    return matched.unionByName(unkeyed)
