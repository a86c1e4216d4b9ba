"""Meeting a demand from capped supplies in order: the continuous knapsack.

Filling the cheapest (or cleanest) technology first up to its cap is optimal
for a linear objective with per-item caps (Dantzig, 1957), so no solver is
needed: a running sum over each supplier's few technologies gives every
allocation.  The technologies are an array in the supplier's row, so nothing
is shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def filled_sql(order_by: list[str]) -> str:
    """The array `options` (tech, max_kwh, lcoe, co2e) in `order_by` order, each
    entry with its `alloc_kwh` of the row's `demand_kwh`.

    Each option gets min(max_kwh, demand - kWh that earlier options offer),
    never below 0.
    """
    fields = [*order_by, *(c for c in ("tech", "max_kwh", "lcoe", "co2e") if c not in order_by)]
    entry = ", ".join(f"'{c}', o.{c}" for c in fields)
    offered_before = "aggregate(slice(ordered, 1, i), 0.0D, (kwh, p) -> kwh + p.max_kwh)"
    fill = (f"transform(ordered, (o, i) -> named_struct('tech', o.tech, 'fill_order', i + 1, 'lcoe', o.lcoe, "
            f"'co2e', o.co2e, 'alloc_kwh', greatest(0.0D, least(o.max_kwh, demand_kwh - least(demand_kwh, {offered_before})))))")
    return f"flatten(transform(array(array_sort(transform(options, o -> named_struct({entry})))), ordered -> {fill}))"


def greedy_fill(suppliers: DataFrame, order_by: list[str]) -> DataFrame:
    """Allocates each supplier's `demand_kwh` (above 0) over its `options`, one row each.

    Suppliers without options (null or empty) get one row with a null tech,
    0 kWh and all demand unmet.
    """
    filled = suppliers.selectExpr("supplier_id", "demand_kwh", f"{filled_sql(order_by)} AS filled")
    return filled.selectExpr(
        "supplier_id", "demand_kwh - coalesce(aggregate(filled, 0.0D, (kwh, o) -> kwh + o.alloc_kwh), 0.0D) AS unmet_kwh",
        "explode_outer(filled) AS o").selectExpr(
        "supplier_id", "o.tech", "o.fill_order", "coalesce(o.alloc_kwh, 0.0D) AS alloc_kwh",
        "o.alloc_kwh * o.lcoe AS cost", "o.alloc_kwh * o.co2e / 1e6D AS tco2e", "unmet_kwh")
