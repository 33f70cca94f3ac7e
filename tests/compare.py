"""Compare a Spark result with a DuckDB result as multisets of rows.

Timestamps are compared as UTC epoch microseconds and dates as ISO text, so neither side's session time
zone matters.  Doubles match within a relative tolerance of 1e-9.
"""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coalflow.sources.tables import SCHEMAS

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def spark_rows(df: DataFrame, drop: tuple[str, ...] = ()) -> tuple[list[str], list[tuple]]:
    cols = []
    for f in df.schema.fields:
        if f.name in drop:
            continue
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    out = df.select(*cols)
    return out.columns, [tuple(r) for r in out.collect()]


def _norm_duck(v):
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        delta = v - EPOCH
        return delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds
    if isinstance(v, date):
        return v.isoformat()
    if hasattr(v, "is_finite") and not isinstance(v, float):
        return float(v)
    return v


def duck_rows(sql: str, root: str, drop: tuple[str, ...] = ()) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    keep = [i for i, n in enumerate(names) if n not in drop]
    rows = [tuple(_norm_duck(r[i]) for i in keep) for r in cur.fetchall()]
    return [names[i] for i in keep], rows


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(got: tuple[list[str], list[tuple]], want: tuple[list[str], list[tuple]], ordered=False):
    gcols, grows = got
    wcols, wrows = want
    assert gcols == wcols, f"columns differ: {gcols} vs {wcols}"
    assert len(grows) == len(wrows), f"row counts differ: {len(grows)} vs {len(wrows)}"
    if not ordered:
        grows, wrows = sorted(grows, key=_key), sorted(wrows, key=_key)
    bad = [(g, w) for g, w in zip(grows, wrows) if not all(_same(x, y) for x, y in zip(g, w))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
