"""Cost against emissions: how far each supplier's emissions fall for every extra
dollar, and how one budget for all suppliers avoids the most.

Filling a demand by falling value for money is best for any price put on a
tonne, so the curve of a supplier has a corner wherever a rising price changes
the order of two technologies that it could take.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.allocation import filled_sql
from ..sources.scratch import materialize
from .inputs import Inputs
from .planning import demand_with_options

# Prices that differ by no more than this part are one price.
SAME_PRICE = 1e-9
# Two mixes are the same if neither of their totals differs by more than this part.
SAME_MIX = 1e-12


def tradeoff_curves(demand: DataFrame) -> DataFrame:
    """The corners of each supplier's curve, from its cheapest to its greenest mix.

    `demand` is what ``demand_with_options`` gives.  `step_price` is the price
    in USD per gram at which a corner follows the one before, null for the first.
    """
    pairs = ("flatten(transform(options, a -> transform(filter(options, b -> b.lcoe > a.lcoe AND b.co2e < a.co2e), "
             "b -> (b.lcoe - a.lcoe) / (a.co2e - b.co2e))))")
    prices = demand.where("size(options) > 0").selectExpr("*", f"array_sort(array_distinct({pairs})) AS prices").selectExpr(
        "* EXCEPT (prices)", f"filter(prices, (p, i) -> i = size(prices) - 1 OR get(prices, i + 1) > p * (1 + {SAME_PRICE}D)) AS prices")
    # Between two prices no order changes, so any price there gives the mix of the corner.
    steps = ("concat(array(struct(CAST(NULL AS DOUBLE) AS step_price, 0.0D AS price)), transform(prices, (p, i) -> "
             "struct(p AS step_price, coalesce((p + get(prices, i + 1)) / 2, 2 * p + 1) AS price)))")
    rows = prices.selectExpr("supplier_id", "country_key", "demand_kwh", "options", f"inline({steps})")
    priced = rows.selectExpr("supplier_id", "country_key", "demand_kwh", "step_price",
                             "transform(options, o -> named_struct('price', o.lcoe + price * o.co2e, 'tech', o.tech, 'max_kwh', o.max_kwh, "
                             "'lcoe', o.lcoe, 'co2e', o.co2e)) AS options")
    total = "aggregate(filled, 0.0D, (total, o) -> total + o.alloc_kwh * o.{})"
    mixes = priced.selectExpr("supplier_id", "country_key", "step_price", f"{filled_sql(['price', 'co2e', 'tech'])} AS filled").selectExpr(
        "supplier_id", "country_key", "step_price", f"{total.format('lcoe')} AS cost", f"{total.format('co2e')} / 1e6D AS tco2e")
    by_price = "OVER (PARTITION BY supplier_id ORDER BY step_price NULLS FIRST)"
    moved = " OR ".join(f"abs({c} - {c}_before) > {SAME_MIX}D * greatest(abs({c}), abs({c}_before))" for c in ("cost", "tco2e"))
    return mixes.selectExpr("*", *[f"lag({c}) {by_price} AS {c}_before" for c in ("cost", "tco2e")]).where(
        f"step_price IS NULL OR {moved}").selectExpr(
        "supplier_id", "country_key", f"CAST(row_number() {by_price} AS INT) AS point", "step_price", "cost", "tco2e",
        "cost_before", "tco2e_before")


def mix_tradeoff_curve(spark: SparkSession, path: str) -> DataFrame:
    """Each supplier's least emissions at every cost, as the corners of a line
    from its cheapest to its greenest energy mix."""
    inputs = Inputs(spark, path, measures=("grid_kwh",), stats=())
    return tradeoff_curves(demand_with_options(inputs)).selectExpr(
        "supplier_id", "point", "cost", "tco2e", "step_price * 1e6D AS usd_per_tonne")


def spend_budget(curves: DataFrame, share: float) -> DataFrame:
    """Moves all suppliers along their `curves` with `share` of what it would cost
    to take all of them to the end, so that it avoids the most.

    The cheapest tonnes are bought first.  Prices follow from countries'
    factors, so there are few, however many suppliers: money is dealt out by
    price, and each supplier looks up how much of each of its steps is paid.
    """
    steps = curves.where("step_price IS NOT NULL").groupBy("step_price").agg(F.expr("sum(cost - cost_before) AS extra"))
    prices = steps.selectExpr(
        "*", f"coalesce(step_price > lag(step_price) OVER (ORDER BY step_price) * (1 + {SAME_PRICE}D), true) AS new").selectExpr(
        "step_price", "extra", "sum(CAST(new AS INT)) OVER (ORDER BY step_price) AS price_group")
    groups = prices.groupBy("price_group").agg(F.sum("extra").alias("extra")).selectExpr(
        "price_group", "extra", f"sum(extra) OVER () * {share}D AS budget",
        "coalesce(sum(extra) OVER (ORDER BY price_group ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0D) AS before")
    paid = materialize(prices.select("step_price", "price_group").join(groups, "price_group").selectExpr(
        "step_price", "CASE WHEN extra > 0 THEN greatest(0.0D, least(1.0D, (budget - before) / extra)) ELSE 0.0D END AS paid"), "paid")
    return curves.join(paid, "step_price", "left").groupBy("supplier_id").agg(
        F.min("country_key").alias("country_key"),
        F.expr("sum(coalesce(paid * (cost - cost_before), 0.0D)) AS extra_cost"),
        F.expr("sum(coalesce(paid * (tco2e_before - tco2e), 0.0D)) AS avoided_tco2e"),
        F.expr("max(CASE WHEN point = 1 THEN struct(cost, tco2e) END) AS start")).selectExpr(
        "supplier_id", "country_key", "extra_cost", "avoided_tco2e", "start.cost + extra_cost AS cost",
        "start.tco2e - avoided_tco2e AS tco2e")


BUDGET_SHARE = 0.1


def spend_green_budget(spark: SparkSession, path: str) -> DataFrame:
    """Divides a tenth of what the greenest mixes of all suppliers would cost
    extra among them, so that it avoids the most CO2e."""
    inputs = Inputs(spark, path, measures=("grid_kwh",), stats=())
    return spend_budget(materialize(tradeoff_curves(demand_with_options(inputs)), "tradeoff-curves"), BUDGET_SHARE)
