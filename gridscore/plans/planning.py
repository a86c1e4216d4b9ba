"""Planning jobs: green opportunities, relocation options, least-cost and
least-emission energy mixes, and a forecast of country carbon efficiency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.formulas import FACTOR_TECHS, GREEN_CANDIDATES, grid_amount
from ..operators.allocation import filled_sql, greedy_fill
from ..operators.joins import maybe_broadcast
from .country import outlook
from .inputs import FOOTPRINT_MEASURES, GRID_AND_GREEN_STATS, GRID_STATS, Inputs
from .model_sql import MODEL_CTES


def country_opportunities(inputs: Inputs) -> DataFrame:
    """Per country: renewables with outlook +1 and a known cost above 0,
    with their factors and difference from coal per kWh.  At most five rows
    per country."""
    c = F.col
    entries = F.array(*[F.struct(F.lit(t).alias("tech"), c(f"{t}_indicator").alias("indicator"),
                                 c(f"{t}_lcoe").alias("lcoe"), c(f"{t}_co2e").alias("co2e"))
                        for t in GREEN_CANDIDATES])
    long = inputs.country_table.select("country_key", "coal_lcoe", "coal_co2e", F.inline(entries))
    good = long.where((c("indicator") == 1) & (c("lcoe") > 0))
    return good.select("country_key", "tech", "lcoe", "co2e",
                       (c("lcoe") - c("coal_lcoe")).alias("cost_delta_per_kwh"),
                       (c("co2e") - c("coal_co2e")).alias("co2e_delta_per_kwh"))


def green_opportunities(spark: SparkSession, path: str) -> DataFrame:
    """For each matched supplier, the renewables with a good outlook and a
    known cost in its country, and their cost and CO2e difference from coal."""
    inputs = Inputs(spark, path, stats=GRID_AND_GREEN_STATS, measures=())
    opps = maybe_broadcast(country_opportunities(inputs), inputs.small_tables_fit)
    suppliers = inputs.current.select("supplier_id", "country_key")
    return suppliers.join(opps, "country_key").select(
        "supplier_id", "tech", "lcoe", "co2e", "cost_delta_per_kwh", "co2e_delta_per_kwh")


def relocation_targets(inputs: Inputs, k: int = 3) -> DataFrame:
    """Per country: the k best-ranked countries with a higher future score.

    Candidates for a country are all countries with a strictly higher future
    score, ordered by outlook rank then key.  Since the outlook rank orders
    by future score first, those candidates are a prefix of the global
    order, so the first k of the global order (a k-row table) hold every
    answer: each country keeps the entries of that table that beat its
    score, at most k rows per country.
    """
    ranked = outlook(inputs)
    table = inputs.country_table.select("country_key", "grid_co2e_weight", "grid_lcoe_weight")
    leaders = (ranked.orderBy("outlook_rank", "country_key").limit(k)
               .select(F.col("country_key").alias("target_country"),
                       F.col("future_score").alias("target_score"),
                       F.col("outlook_rank").alias("target_rank"))
               .join(table.withColumnRenamed("country_key", "target_country"), "target_country"))
    here = ranked.select("country_key", "future_score")
    pairs = here.join(F.broadcast(leaders), F.col("target_score") > F.col("future_score"))
    order = Window.partitionBy("country_key").orderBy("target_rank", "target_country")
    return pairs.select("country_key", "target_country",
                        F.col("target_score").alias("future_score"),
                        "grid_co2e_weight", "grid_lcoe_weight",
                        F.row_number().over(order).cast("int").alias("option_rank"))


def relocation_options(spark: SparkSession, path: str, k: int = 3) -> DataFrame:
    """For each matched supplier, the k best-ranked countries with a better
    future score, and its change in grid emissions and cost there."""
    inputs = Inputs(spark, path, stats=GRID_AND_GREEN_STATS, measures=FOOTPRINT_MEASURES)
    m = inputs.mode
    targets = maybe_broadcast(relocation_targets(inputs, k), inputs.small_tables_fit)
    fp = inputs.footprint.select("supplier_id", "country_key", "grid_kwh", "grid_tco2e",
                                 "grid_cost")
    return fp.join(targets, "country_key").selectExpr(
        "supplier_id", "option_rank", "target_country", "future_score",
        f"{grid_amount('grid_kwh', 'grid_co2e_weight', m.tonnes_divisor)} - grid_tco2e"
        " AS delta_grid_tco2e",
        f"{grid_amount('grid_kwh', 'grid_lcoe_weight', m.cost_divisor)} - grid_cost"
        " AS delta_grid_cost")


def demand_with_options(inputs: Inputs) -> DataFrame:
    """Matched suppliers that buy grid electricity: `demand_kwh`, and as
    `options` the technologies they could take it from and their country has
    factors for (at most one entry per technology and assessed potential)."""
    offers = (inputs.raw("green_potential").where("max_kwh IS NOT NULL").groupBy("supplier_id")
              .agg(F.expr("collect_set(named_struct('tech', tech, 'max_kwh', greatest(0.0D, max_kwh))) AS offers")))
    factor = {k: "CASE o.tech " + " ".join(f"WHEN '{t}' THEN {t}_{k}" for t in FACTOR_TECHS) + " END"
              for k in ("lcoe", "co2e")}
    options = (f"filter(transform(offers, o -> named_struct('tech', o.tech, 'max_kwh', o.max_kwh, 'lcoe', {factor['lcoe']}, "
               f"'co2e', {factor['co2e']})), o -> o.lcoe IS NOT NULL AND o.co2e IS NOT NULL)")
    return inputs.matched.where("grid_kwh > 0").join(offers, "supplier_id", "left").selectExpr(
        "supplier_id", "country_key", "grid_kwh AS demand_kwh", f"{options} AS options")


CHEAPEST_FIRST = ["lcoe", "co2e", "tech"]
GREENEST_FIRST = ["co2e", "lcoe", "tech"]


def _mix(spark: SparkSession, path: str, order_by: list[str]) -> DataFrame:
    return greedy_fill(demand_with_options(Inputs(spark, path, measures=("grid_kwh",), stats=())), order_by)


def cheapest_mix(spark: SparkSession, path: str) -> DataFrame:
    """Each matched supplier's grid demand met from its assessed potential at
    least cost (fill by lcoe, co2e, tech), with any unmet demand."""
    return _mix(spark, path, CHEAPEST_FIRST)


def greenest_mix(spark: SparkSession, path: str) -> DataFrame:
    """Each matched supplier's grid demand met from its assessed potential
    with least emissions (fill by co2e, lcoe, tech), with any unmet demand."""
    return _mix(spark, path, GREENEST_FIRST)


def abatement_cost_curve(spark: SparkSession, path: str) -> DataFrame:
    """What each avoided tonne costs when a country's suppliers move from the
    cheapest to the greenest energy mix, cheapest tonnes first.

    Countries that avoid less than a kilogram have no cost per tonne and no
    place on the curve.  The window runs over one row per country.
    """
    both = demand_with_options(Inputs(spark, path, measures=("grid_kwh",), stats=())).selectExpr(
        "country_key", "demand_kwh", f"{filled_sql(CHEAPEST_FIRST)} AS cheapest", f"{filled_sql(GREENEST_FIRST)} AS greenest")
    total = "sum(coalesce(aggregate({mix}, 0.0D, (total, o) -> total + {value}), 0.0D)) AS {name}"
    sums = [total.format(mix=mix, value=value, name=f"{mix}_{name}") for mix in ("cheapest", "greenest")
            for name, value in (("cost", "o.alloc_kwh * o.lcoe"), ("tco2e", "o.alloc_kwh * o.co2e / 1e6D"))]
    countries = both.groupBy("country_key").agg(
        F.count("*").alias("n_suppliers"), F.sum("demand_kwh").alias("demand_kwh"),
        F.expr(total.format(mix="cheapest", value="o.alloc_kwh", name="supplied_kwh")), *map(F.expr, sums))
    curve = "OVER (PARTITION BY usd_per_tonne IS NULL ORDER BY round(usd_per_tonne, 2), country_key ROWS UNBOUNDED PRECEDING)"
    return countries.selectExpr("*", "cheapest_tco2e - greenest_tco2e AS avoided").selectExpr(
        "*", "CASE WHEN avoided >= 0.001D THEN (greenest_cost - cheapest_cost) / avoided END AS usd_per_tonne").selectExpr(
        "* EXCEPT (avoided)", f"CASE WHEN usd_per_tonne IS NOT NULL THEN CAST(row_number() {curve} AS BIGINT) END AS curve_position",
        f"CASE WHEN usd_per_tonne IS NOT NULL THEN sum(avoided) {curve} END AS cumulative_tco2e")


def country_efficiency_forecast(spark: SparkSession, path: str) -> DataFrame:
    """Each country's grid mix after its outlook has moved every share by half
    of itself per step, and its rank by grams of CO2e per kWh, lowest first."""
    techs = ("nuclear", "hydro", "wind", "solar")
    moved = Inputs(spark, path, stats=GRID_STATS).country_table.selectExpr(
        "*", *[f"mix_{t} * (1 + {OUTLOOK_GROWTH}D * {t}_indicator) AS moved_{t}" for t in techs])
    future = moved.selectExpr("*", f"{' + '.join(f'moved_{t}' for t in techs)} AS moved").selectExpr(
        "*", *[f"moved_{t} * 100 / greatest(100.0D, moved) AS future_{t}" for t in techs],
        "CASE WHEN 100 - moved < 1e-9D THEN 0.0D ELSE 100 - moved END AS future_fossil")
    grams = " + ".join(f"CASE WHEN future_{t} = 0 THEN 0.0D ELSE future_{t} * {f}_co2e END"
                       for t, f in (*zip(techs, techs), ("fossil", "coal")))
    return future.selectExpr("country_key", *[f"future_{t}" for t in (*techs, "fossil")],
                             f"({grams}) / 100 AS forecast_g_per_kwh").selectExpr(
        "*", "CASE WHEN forecast_g_per_kwh IS NOT NULL THEN CAST(rank() OVER (ORDER BY forecast_g_per_kwh ASC NULLS LAST) "
             "AS BIGINT) END AS efficiency_rank")


# ---- result SQL (DuckDB, over the input tables as views) ---------------

GREEN_OPPORTUNITIES_SQL = MODEL_CTES + (
    "SELECT m.supplier_id, g.tech, g.lcoe, g.co2e, g.lcoe - m.coal_lcoe AS cost_delta_per_kwh, "
    "g.co2e - m.coal_co2e AS co2e_delta_per_kwh FROM matched m JOIN green_candidates g "
    "ON g.country_key = m.country_key WHERE g.ind = 1 AND g.lcoe > 0")
RELOCATION_OPTIONS_SQL = MODEL_CTES + (
    ", outlook AS (SELECT country_key, future_score, co2e_weight, lcoe_weight, "
    "rank() OVER (ORDER BY future_score DESC, grid_g_per_kwh ASC NULLS LAST) AS outlook_rank "
    "FROM country_model), opts AS (SELECT f.supplier_id, f.grid_kwh, f.grid_tco2e, f.grid_cost, "
    "o.country_key AS target_country, o.future_score, o.co2e_weight, o.lcoe_weight, "
    "row_number() OVER (PARTITION BY f.supplier_id ORDER BY o.outlook_rank, o.country_key) AS rn "
    "FROM footprint f JOIN outlook o ON o.future_score > f.future_score) "
    "SELECT supplier_id, CAST(rn AS INTEGER) AS option_rank, target_country, future_score, "
    "grid_kwh * co2e_weight / 1e8 - grid_tco2e AS delta_grid_tco2e, "
    "grid_kwh * lcoe_weight / 100 - grid_cost AS delta_grid_cost FROM opts WHERE rn <= 3")


def _mix_sql(order: str) -> str:
    return MODEL_CTES + (
        ", demand AS (SELECT supplier_id, country_key, grid_kwh AS demand_kwh FROM matched "
        "WHERE grid_kwh > 0), pot AS (SELECT DISTINCT supplier_id, tech, greatest(0, max_kwh) "
        "AS max_kwh FROM (SELECT DISTINCT * FROM green_potential) WHERE max_kwh IS NOT NULL), "
        "fl AS (" + " UNION ALL ".join(
            f"SELECT country_key, '{t}' AS tech, {t}_lcoe AS lcoe, {t}_co2e AS co2e "
            f"FROM country_model" for t in FACTOR_TECHS) + "), "
        "opt AS (SELECT d.supplier_id, p.tech, p.max_kwh, f.lcoe, f.co2e, d.demand_kwh "
        "FROM demand d JOIN pot p ON p.supplier_id = d.supplier_id JOIN fl f "
        "ON f.country_key = d.country_key AND f.tech = p.tech "
        "WHERE f.lcoe IS NOT NULL AND f.co2e IS NOT NULL), "
        "ordered AS (SELECT *, row_number() OVER w AS fill_order, "
        "coalesce(sum(max_kwh) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) "
        "AS before FROM opt WINDOW w AS (PARTITION BY supplier_id ORDER BY " + order + ")), "
        "alloc AS (SELECT *, greatest(0, least(max_kwh, demand_kwh - least(demand_kwh, before))) "
        "AS alloc_kwh FROM ordered) "
        "SELECT supplier_id, tech, CAST(fill_order AS INTEGER) AS fill_order, alloc_kwh, "
        "alloc_kwh * lcoe AS cost, alloc_kwh * co2e / 1e6 AS tco2e, "
        "demand_kwh - sum(alloc_kwh) OVER (PARTITION BY supplier_id) AS unmet_kwh FROM alloc "
        "UNION ALL SELECT supplier_id, NULL, NULL, 0, NULL, NULL, demand_kwh FROM demand "
        "WHERE supplier_id NOT IN (SELECT supplier_id FROM opt)")


CHEAPEST_MIX_SQL = _mix_sql("lcoe, co2e, tech")
GREENEST_MIX_SQL = _mix_sql("co2e, lcoe, tech")
ABATEMENT_COST_CURVE_SQL = MODEL_CTES + (
    f", cheapest AS (SELECT supplier_id, sum(cost) AS cost, sum(tco2e) AS tco2e, sum(alloc_kwh) AS kwh "
    f"FROM ({CHEAPEST_MIX_SQL}) GROUP BY supplier_id), greenest AS (SELECT supplier_id, sum(cost) AS cost, "
    f"sum(tco2e) AS tco2e FROM ({GREENEST_MIX_SQL}) GROUP BY supplier_id), totals AS ("
    "SELECT m.country_key, count(*) AS n_suppliers, sum(m.grid_kwh) AS demand_kwh, sum(c.kwh) AS supplied_kwh, "
    "coalesce(sum(c.cost), 0) AS cheapest_cost, coalesce(sum(c.tco2e), 0) AS cheapest_tco2e, "
    "coalesce(sum(g.cost), 0) AS greenest_cost, coalesce(sum(g.tco2e), 0) AS greenest_tco2e FROM matched m "
    "JOIN cheapest c ON c.supplier_id = m.supplier_id JOIN greenest g ON g.supplier_id = m.supplier_id GROUP BY m.country_key), "
    "priced AS (SELECT *, CASE WHEN cheapest_tco2e - greenest_tco2e >= 0.001 THEN (greenest_cost - cheapest_cost) "
    "/ (cheapest_tco2e - greenest_tco2e) END AS usd_per_tonne FROM totals), "
    "curve AS (SELECT country_key, row_number() OVER w AS curve_position, sum(cheapest_tco2e - greenest_tco2e) OVER w "
    "AS cumulative_tco2e FROM priced WHERE usd_per_tonne IS NOT NULL "
    "WINDOW w AS (ORDER BY round(usd_per_tonne, 2), country_key ROWS UNBOUNDED PRECEDING)) "
    "SELECT p.*, curve_position, cumulative_tco2e FROM priced p LEFT JOIN curve c ON c.country_key = p.country_key")
COUNTRY_EFFICIENCY_FORECAST_SQL = MODEL_CTES + (
    ", moved AS (SELECT *, mix_nuclear * (1 + nuclear_indicator / 2) AS n, mix_hydro * (1 + hydro_indicator / 2) AS h, "
    "mix_wind * (1 + wind_indicator / 2) AS w, mix_solar * (1 + solar_indicator / 2) AS s FROM country_model), "
    "future AS (SELECT *, n / greatest(1, (n + h + w + s) / 100) AS future_nuclear, h / greatest(1, (n + h + w + s) / 100) "
    "AS future_hydro, w / greatest(1, (n + h + w + s) / 100) AS future_wind, s / greatest(1, (n + h + w + s) / 100) AS future_solar, "
    "CASE WHEN 100 - (n + h + w + s) >= 1e-9 THEN 100 - (n + h + w + s) ELSE 0 END AS future_fossil FROM moved), "
    "grams AS (SELECT *, (" + " + ".join(
        f"CASE WHEN future_{t} = 0 THEN 0 ELSE future_{t} * {f}_co2e END"
        for t, f in (("nuclear", "nuclear"), ("hydro", "hydro"), ("wind", "wind"), ("solar", "solar"), ("fossil", "coal")))
    + ") / 100 AS g FROM future) SELECT country_key, future_nuclear, future_hydro, future_wind, future_solar, future_fossil, "
    "g AS forecast_g_per_kwh, CASE WHEN g IS NOT NULL THEN rank() OVER (ORDER BY g NULLS LAST) END AS efficiency_rank FROM grams")


# Relative change of a technology's grid share per outlook step (+1 grows
# the share by half, -1 shrinks it by half) in the efficiency forecast.
OUTLOOK_GROWTH = 0.5


def predict_country_efficiency(spark: SparkSession, path: str,
                               growth: float = OUTLOOK_GROWTH) -> DataFrame:
    """Forecast of which countries will be the most carbon-efficient.

    Each country's published nuclear, hydro, wind and solar shares move
    with their outlook indicators: share x (1 + growth x indicator), then
    scaled to fit 100 with fossil (coal factors) as the rest, as in the grid
    mix.  The projected grid g CO2e/kWh follows with the country's emission
    factors.  For the matched suppliers of each country the same projection
    gives their carbon intensity (tonnes per MWh of all energy used, grid
    and on-site).  Countries are ranked by projected grid g/kWh, lowest
    first, nulls last.
    """
    inputs = Inputs(spark, path, stats=GRID_AND_GREEN_STATS)
    shares = {"nuclear": "nuclear_share", "hydro": "hydro_share", "wind": "wind_share",
              "solar": "solar_share"}
    moved = {t: f"greatest(0.0D, coalesce({s}, 0.0D) * (1 + {growth!r}D * {t}_indicator))"
             for t, s in shares.items()}
    total = " + ".join(moved.values())
    scale = f"(100.0D / greatest(100.0D, {total}))"
    proj = inputs.country_table.selectExpr(
        "country_key", "grid_g_per_kwh", *[f"{moved[t]} * {scale} AS p_{t}" for t in shares],
        *[f"{t}_co2e" for t in ("nuclear", "hydro", "wind", "solar", "coal")])
    proj = proj.selectExpr("*", "greatest(0.0D, 100.0D - p_nuclear - p_hydro - p_wind - p_solar)"
                                " AS p_fossil")
    terms = [f"CASE WHEN p_{t} = 0 THEN 0.0D ELSE p_{t} * {f}_co2e END"
             for t, f in (("nuclear", "nuclear"), ("hydro", "hydro"), ("wind", "wind"),
                          ("solar", "solar"), ("fossil", "coal"))]
    proj = proj.selectExpr("country_key", "grid_g_per_kwh",
                           f"({' + '.join(terms)}) / 100 AS projected_g_per_kwh")
    energy = ("coalesce(grid_kwh, 0.0D) + coalesce(waste_kwh, 0.0D) + coalesce(solar_kwh, 0.0D)"
              " + coalesce(fossil_kwh, 0.0D)")
    per_country = inputs.footprint.groupBy("country_key").agg(
        F.count(F.lit(1)).alias("n_suppliers"),
        F.expr("sum(total_tco2e)").alias("_t"),
        F.expr(f"sum({energy})").alias("_kwh"),
        F.expr("sum(coalesce(grid_kwh, 0.0D))").alias("_grid"),
        F.expr("sum(coalesce(onsite_tco2e, 0.0D))").alias("_onsite"))
    per_country = maybe_broadcast(per_country, inputs.small_tables_fit)
    joined = proj.join(per_country, "country_key", "left")
    order = Window.orderBy(F.col("projected_g_per_kwh").asc_nulls_last(), "country_key")
    return joined.selectExpr(
        "country_key", "coalesce(n_suppliers, 0) AS n_suppliers", "grid_g_per_kwh",
        "projected_g_per_kwh",
        "CASE WHEN _kwh > 0 THEN _t / _kwh * 1000 END AS supplier_t_per_mwh",
        "CASE WHEN _kwh > 0 THEN (_grid * projected_g_per_kwh / 1e6 + _onsite) / _kwh * 1000 END"
        " AS projected_supplier_t_per_mwh").withColumn(
        "efficiency_rank", F.rank().over(order).cast("long"))
