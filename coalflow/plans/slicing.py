"""Evaluate any of the seventeen measures under any grouping and any dimension slicers.

Slicers are lists of allowed values for dimension attributes (or fact columns).  Filters flow from a
dimension to the facts related to it and never the reverse: a truck-type slicer narrows the hauling fact and
leaves stockpile and shipping measures alone.  With a slicer set, facts whose key matches no dimension row
drop out.  A measure with a status condition of its own puts it in place of any status slicer or grouping: total
tonnage under status "loaded" is that of unloaded trips, as it always is.  Each fact family is enriched only with the dimensions its grouping and slicers need (broadcast
after a size check), aggregated on its own, and the families are then joined on the grouping columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coalflow.functions.columns import in_exact, safe_divide
from coalflow.operators.joins import lookup
from coalflow.plans import measures as M
from coalflow.plans import star
from coalflow.sources.tables import Lake

# Dimension attributes reachable from each fact: attribute -> (dimension, fact key, dimension key).
_DATE = {c: ("dim_date", "date_key", "date_key") for c in
         ("full_date", "year", "month", "day", "month_name", "week_of_year", "day_name")}
RELATED = {
    "hauling": {
        **_DATE,
        **{c: ("dim_truck", "truck_id", "truck_id") for c in ("truck_name", "truck_type", "operator_name",
                                                               "max_payload_ton")},
        **{c: ("dim_route", "route", "route_name") for c in ("route_id", "origin", "destination", "distance_km",
                                                              "route_category")},
    },
    "stockpile": {
        **_DATE,
        **{c: ("dim_stockpile", "stockpile_id", "stockpile_id") for c in ("stockpile_name", "location",
                                                                           "coal_quality_spec")},
    },
    "shipping": {
        **_DATE,
        **{c: ("dim_barge", "barge_id", "barge_id") for c in ("barge_name", "owner", "vessel_type")},
        **{c: ("dim_jetty", "jetty_id", "jetty_id") for c in ("jetty_name", "location", "conveyor_count",
                                                               "max_loading_rate_tph")},
    },
}
# Measures whose own condition replaces slicers and groupings of a column.
REPLACES = {
    "status": ("total_tonnage", "total_trips", "avg_payload_per_trip", "tonnage_vs_target", "active_trucks", "idle_trucks",
               "barges_completed", "total_shipped"),
}
FAMILY_MEASURES = {"hauling": M.HAULING_MEASURES, "stockpile": M.STOCKPILE_MEASURES, "shipping": M.SHIPPING_MEASURES}


@dataclass
class StarTables:
    fact_hauling: DataFrame
    fact_stockpile: DataFrame
    fact_barge_loading: DataFrame
    dims: dict[str, DataFrame]

    @classmethod
    def from_lake(cls, lake: Lake, as_of: datetime | str) -> "StarTables":
        return cls(
            fact_hauling=star.fact_hauling(lake.hauling),
            fact_stockpile=star.fact_stockpile(lake.stockpile),
            fact_barge_loading=star.fact_barge_loading(lake.barge),
            dims={"dim_truck": lake.dim_truck, "dim_route": lake.dim_route, "dim_stockpile": lake.dim_stockpile,
                  "dim_barge": lake.dim_barge, "dim_jetty": lake.dim_jetty,
                  "dim_date": star.dim_date(lake.spark, as_of)},
        )

    def fact(self, family: str) -> DataFrame:
        return {"hauling": self.fact_hauling, "stockpile": self.fact_stockpile,
                "shipping": self.fact_barge_loading}[family]


def _enrich(tables: StarTables, family: str, columns: Sequence[str]) -> DataFrame:
    fact = tables.fact(family)
    needed: dict[str, list[str]] = {}
    for c in columns:
        if c in fact.columns:
            continue
        if c not in RELATED[family]:
            raise ValueError(f"{c!r} is not related to the {family} fact")
        needed.setdefault(RELATED[family][c][0], []).append(c)
    for dim, cols in needed.items():
        _, fact_key, dim_key = RELATED[family][cols[0]]
        fact = lookup(fact, tables.dims[dim], fact_key, dim_key, {c: c for c in cols})
    return fact


def _family_measures(tables: StarTables, family: str, by: list[str], slicers: dict[str, list], trucks: bool = False) -> DataFrame:
    """All measures of one family under plain slicers, with the number of ``_trucks`` if asked for."""
    # An empty list means no slicer on that attribute.
    own = {c: v for c, v in slicers.items() if v and (c in tables.fact(family).columns or c in RELATED[family])}
    fact = _enrich(tables, family, [*by, *own])
    for c, values in own.items():
        fact = fact.where(in_exact(c, values) if values and isinstance(values[0], str) else F.col(c).isin(values))
    if family == "hauling":
        return M.hauling_measures(fact, by, "_trucks" if trucks else None)
    if family == "shipping":
        return M.shipping_measures(fact, by)
    dim = tables.dims["dim_stockpile"]
    for c, values in own.items():
        if c in dim.columns:
            dim = dim.where(F.col(c).isin(values))
    return M.stockpile_measures(fact.select(*tables.fact_stockpile.columns, *[c for c in by if c not in
                                                                                  tables.fact_stockpile.columns]),
                                dim, by)


def _combine(a: DataFrame, b: DataFrame, by: Sequence[str]) -> DataFrame:
    """Two results side by side, matched on ``by``; groups that only one of them has stay."""
    if not by:
        return a.crossJoin(b)
    joined = a.join(b, [a[c].eqNullSafe(b[c]) for c in by], "full")
    keys = [F.coalesce(a[c], b[c]).alias(c) for c in by]
    return joined.select(*keys, *[a[c] for c in a.columns if c not in by], *[b[c] for c in b.columns if c not in by])


def _in_context(tables: StarTables, family: str, names: list[str], by: list[str], slicers: dict[str, list]) -> DataFrame:
    """Measures of one family, each under the slicers and groupings that reach it."""
    freed = [n for n in names if n in REPLACES["status"]]
    split = family != "stockpile" and ("status" in by or slicers.get("status"))
    if not split or not (freed or "truck_utilization" in names):
        return _family_measures(tables, family, by, slicers).select(*by, *names)
    # Utilization is the working trucks, whatever their status slicer, over the trucks that the slicer shows.
    free_by, free_slicers = [c for c in by if c != "status"], {c: v for c, v in slicers.items() if c != "status"}
    with_utilization = "truck_utilization" in names
    free = _family_measures(tables, family, free_by, free_slicers)
    free = free.select(*free_by, *freed, *([F.col("active_trucks").alias("_working")] if with_utilization else []))
    bound = _family_measures(tables, family, by, slicers, trucks=with_utilization)
    bound = bound.select(*by, *[n for n in names if n not in freed and n != "truck_utilization"], *(["_trucks"] if with_utilization else []))
    if "status" in by:  # every status shows the free measures of its group
        match = [bound[c].eqNullSafe(free[c]) for c in free_by]
        joined = bound.join(free, match, "left") if match else bound.crossJoin(free)
        joined = joined.select(*[bound[c] for c in bound.columns], *[free[c] for c in free.columns if c not in free_by])
    else:
        joined = _combine(bound, free, by)
    if with_utilization:
        joined = joined.withColumn("truck_utilization", F.coalesce(safe_divide("_working", "_trucks"), F.lit(0.0)))
    return joined.select(*by, *names)


def evaluate_measures(tables: StarTables, names: Sequence[str], by: Sequence[str] = (),
                      slicers: dict[str, list] | None = None) -> DataFrame:
    """The named measures per ``by`` group under ``slicers``; one row when ``by`` is empty.

    A slicer on a column that no fact is related to is an error; one that only other facts are related to leaves a
    measure alone.
    """
    by, slicers = list(by), dict(slicers or {})
    unknown = [n for n in names if n not in M.ALL_MEASURES]
    if unknown:
        raise ValueError(f"unknown measures: {unknown}")
    related = {c for family in RELATED for c in (*RELATED[family], *tables.fact(family).columns)}
    if strange := sorted(set(slicers) - related):
        raise ValueError(f"no fact is related to the slicers {strange}")
    parts = []
    for family, members in FAMILY_MEASURES.items():
        wanted = [n for n in names if n in members]
        if wanted:
            parts.append(_in_context(tables, family, wanted, by, slicers))
    return reduce(lambda a, b: _combine(a, b, by), parts).select(*by, *names)
