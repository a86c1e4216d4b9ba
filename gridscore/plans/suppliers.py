"""Supplier-level jobs: current surveys, matching to countries, footprint,
scores, savings and the scorecard itself.

The surveys are the only large input.  They are reduced to one current row
per supplier with a map-side-combined aggregate, then joined to the country
table as a checked broadcast, so a country holding many suppliers causes no
skewed shuffle.  Score bounds are a scalar subquery inside the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.formulas import GRID_TECHS, budget, factor_for, saved_tco2e
from ..operators import surveys as ops
from ..operators.joins import maybe_broadcast
from ..sources.schemas import FACTOR_COLUMNS, ONSITE_SOURCES, SURVEY_MEASURES
from ..sources.scratch import materialize
from .inputs import (ENERGY_SOURCE_COLUMNS, FOOTPRINT_MEASURES, GRID_AND_GREEN_STATS, GRID_STATS, INDICATOR_COLUMNS,
                     SCORECARD_COLUMNS, Inputs, compat_inputs)
from .model_sql import MODEL_CTES, keyed


def harmonize_countries(spark: SparkSession, path: str) -> DataFrame:
    """Every survey row's raw country spelling with its country key."""
    inputs = Inputs(spark, path, stats=())
    rows = inputs.surveys.select("supplier_id", "submission_id", "country")
    return inputs.keyed(rows, large=True)


def current_surveys(spark: SparkSession, path: str) -> DataFrame:
    """One current row per supplier: newest survey year, then latest
    submission time, then greatest submission id.  The table is written to the
    shared folder and returned as written."""
    return materialize(Inputs(spark, path, stats=()).current, "current-surveys")


def fill_missing_usage(spark: SparkSession, path: str) -> DataFrame:
    """Current surveys with blank on-site kWh as 0, grid and costs unchanged."""
    cur = ops.fill_missing_usage(Inputs(spark, path, stats=(), measures=("grid_kwh", "waste_kwh", "solar_kwh", "fossil_kwh", "waste_cost", "solar_cost", "fossil_cost", "onsite_cost")).current)
    return cur.select("supplier_id", "grid_kwh", *[f"{s}_kwh" for s in ONSITE_SOURCES],
                      *[f"{s}_cost" for s in ONSITE_SOURCES], "onsite_cost")


def attach_factors(spark: SparkSession, path: str) -> DataFrame:
    """Current suppliers with their country's factors; suppliers whose
    country has none are dropped."""
    return Inputs(spark, path, stats=(), measures=FOOTPRINT_MEASURES).matched.select("supplier_id", "country_key", *FACTOR_COLUMNS)


def unmatched_suppliers(spark: SparkSession, path: str) -> DataFrame:
    """Current suppliers the scorecard drops: no factors row for their key."""
    return Inputs(spark, path, stats=(), measures=()).unmatched.select("supplier_id", "submission_id", "country",
                                                "country_key")


def supplier_countries(spark: SparkSession, path: str) -> DataFrame:
    """Distinct country keys of matched suppliers, with how many each has."""
    return (Inputs(spark, path, stats=(), measures=FOOTPRINT_MEASURES).matched.groupBy("country_key")
            .agg(F.count(F.lit(1)).alias("n_suppliers")))


def enrich_suppliers(spark: SparkSession, path: str) -> DataFrame:
    """Matched suppliers with their country's indicators, shares and total capacity."""
    return Inputs(spark, path, measures=FOOTPRINT_MEASURES).matched.select(
        "supplier_id", "country_key", *INDICATOR_COLUMNS, "nuclear_share", "hydro_share",
        "wind_share", "solar_share", "total_capacity_mw")


def grid_emissions(spark: SparkSession, path: str) -> DataFrame:
    """Yearly tonnes CO2e of each matched supplier's grid electricity."""
    return Inputs(spark, path, stats=GRID_STATS, measures=FOOTPRINT_MEASURES).footprint.select("supplier_id", "grid_tco2e")


def grid_cost(spark: SparkSession, path: str) -> DataFrame:
    """Yearly USD cost of each matched supplier's grid electricity."""
    return Inputs(spark, path, stats=GRID_STATS, measures=FOOTPRINT_MEASURES).footprint.select("supplier_id", "grid_cost")


def footprint_totals(spark: SparkSession, path: str) -> DataFrame:
    """Grid plus on-site emissions and cost per matched supplier."""
    return Inputs(spark, path, stats=GRID_STATS, measures=FOOTPRINT_MEASURES).footprint.select("supplier_id", "grid_tco2e", "grid_cost",
                                                "total_tco2e", "total_cost")


def onsite_emissions(spark: SparkSession, path: str) -> DataFrame:
    """On-site tonnes per source recomputed from kWh with fixed factors."""
    return ops.onsite_emissions(Inputs(spark, path, stats=(), measures=("waste_kwh", "solar_kwh", "fossil_kwh")).current)


def onsite_cost(spark: SparkSession, path: str) -> DataFrame:
    """On-site energy priced with the country's tariffs per source."""
    inputs = Inputs(spark, path, stats=(), measures=("waste_kwh", "solar_kwh", "fossil_kwh"))
    tariffs = maybe_broadcast(inputs.tariffs_by_key, inputs.small_tables_fit)
    return ops.onsite_costs(inputs.current.join(tariffs, "country_key", "left"))


def total_energy(spark: SparkSession, path: str) -> DataFrame:
    """Grid plus on-site kWh per current supplier."""
    return ops.total_energy(Inputs(spark, path, stats=(), measures=("grid_kwh", "waste_kwh", "solar_kwh", "fossil_kwh")).current)


def energy_by_source(spark: SparkSession, path: str) -> DataFrame:
    """Each matched supplier's kWh by source, grid and on-site together."""
    inputs = Inputs(spark, path, stats=GRID_STATS, measures=("grid_kwh", "waste_kwh", "solar_kwh", "fossil_kwh"))
    cols = inputs.energy_by_source_columns()
    return inputs.matched.select("supplier_id", *[v.alias(k) for k, v in cols.items()])


def score_bounds(spark: SparkSession, path: str) -> DataFrame:
    """Global minimum and maximum of total cost and emissions (one row)."""
    return Inputs(spark, path, stats=GRID_STATS, measures=FOOTPRINT_MEASURES).footprint.agg(
        F.min("total_cost").alias("min_cost"), F.max("total_cost").alias("max_cost"),
        F.min("total_tco2e").alias("min_tco2e"), F.max("total_tco2e").alias("max_tco2e"))


def minmax_scores(spark: SparkSession, path: str) -> DataFrame:
    """Total cost and emissions scaled to 1 (best) .. 10 (worst)."""
    return Inputs(spark, path, stats=GRID_STATS, measures=FOOTPRINT_MEASURES).scored.select("supplier_id", "cost_score", "co2e_score")


def investment_savings(spark: SparkSession, path: str) -> DataFrame:
    """Tonnes avoided by spending 10% of total cost on the country's best
    green technology instead of coal."""
    spend = budget("total_cost", "10")
    return Inputs(spark, path, stats=GRID_AND_GREEN_STATS, measures=FOOTPRINT_MEASURES).footprint.selectExpr(
        "supplier_id", f"{spend} AS budget", "best_tech", f"{saved_tco2e(spend)} AS saved_tco2e")


# Budget shares of total cost for the investment-benefit curve, percent.
CURVE_PERCENTS = tuple(range(5, 55, 5))


def investment_benefit_curve(spark: SparkSession, path: str) -> DataFrame:
    """Avoided tonnes for budgets of 5% .. 50% of total cost, per supplier."""
    fp = Inputs(spark, path, stats=GRID_AND_GREEN_STATS, measures=FOOTPRINT_MEASURES).footprint
    pcts = ", ".join(str(p) for p in CURVE_PERCENTS)
    rows = fp.selectExpr("supplier_id", "total_cost", "coal_co2e", "coal_lcoe", "best_ratio",
                         f"explode(array({pcts})) AS pct")
    spend = budget("total_cost", "pct")
    return rows.selectExpr("supplier_id", "CAST(pct AS INT) AS pct", f"{spend} AS budget",
                           f"{saved_tco2e(spend)} AS saved_tco2e")


def supplier_breakdown(inputs: Inputs) -> DataFrame:
    """Per supplier and source: kWh, tonnes and cost, grid technologies and
    on-site sources, eight rows each."""
    entries = []
    for t in GRID_TECHS:
        kwh = f"(grid_kwh * mix_{t} / 100)"
        co2e, lcoe = factor_for(t, "co2e"), factor_for(t, "lcoe")
        entries.append(
            f"named_struct('source', 'grid_{t}', 'kwh', {kwh}, "
            f"'tco2e', CASE WHEN {kwh} = 0 THEN 0.0D ELSE {kwh} * {co2e} / 1000000.0D END, "
            f"'cost', CASE WHEN {kwh} = 0 THEN 0.0D ELSE {kwh} * {lcoe} END)")
    for s in ONSITE_SOURCES:
        entries.append(f"named_struct('source', 'onsite_{s}', 'kwh', {s}_kwh, "
                       f"'tco2e', {s}_tco2e, 'cost', {s}_cost)")
    return inputs.matched.selectExpr("supplier_id", f"inline(array({', '.join(entries)}))")


def supplier_energy_breakdown(spark: SparkSession, path: str) -> DataFrame:
    """Each matched supplier's energy, emissions and cost by grid technology
    and on-site source, for reporting."""
    return supplier_breakdown(Inputs(spark, path, stats=GRID_STATS, measures=(
        "grid_kwh", "waste_kwh", "solar_kwh", "fossil_kwh", "waste_tco2e", "solar_tco2e",
        "fossil_tco2e", "waste_cost", "solar_cost", "fossil_cost")))


def supplier_scorecard(spark: SparkSession, path: str) -> DataFrame:
    """The whole job: every matched supplier scored on yearly emissions and
    energy cost, with the CO2e a 10% investment saves.  The scorecard table
    is written to the shared folder and returned as written."""
    return materialize(Inputs(spark, path).scorecard, "scorecard")


def scorecard_history(spark: SparkSession, path: str) -> DataFrame:
    """The scorecard of every survey year, from each supplier's newest
    submission for that year, to follow suppliers over time.  The table is
    written to the shared folder and returned as written."""
    return materialize(Inputs(spark, path, by_year=True).scorecard_by_year, "scorecard-history")


def extended_scorecard(spark: SparkSession, path: str) -> DataFrame:
    """The scorecard plus each supplier's kWh per energy source, written to
    the shared folder and returned as written."""
    inputs = Inputs(spark, path)
    cols = inputs.energy_by_source_columns()
    base = ops.fill_missing_usage(inputs.scored)
    extended = base.select(*SCORECARD_COLUMNS, *[cols[k].alias(k) for k in ENERGY_SOURCE_COLUMNS])
    return materialize(extended, "extended-scorecard")


# Extra kWh-by-source columns of the compatibility layout.
COMPAT_SOURCE_COLUMNS = ("all_solar_kwh", "all_fossil_kwh", "all_hydro_kwh", "all_nuclear_kwh",
                         "all_wind_kwh")


def supplier_scorecard_compat(spark: SparkSession, path: str) -> DataFrame:
    """The scorecard with the original job's arithmetic, defects included,
    for comparison with its saved results.  Adds the kWh-by-source columns
    of its extended result file, which take the published solar share."""
    inputs = compat_inputs(spark, path)
    c = F.col
    g = c("grid_kwh")

    def own(s):
        return F.coalesce(c(f"{s}_kwh"), F.lit(0.0))
    extra = {
        "all_solar_kwh": own("solar") + g * F.coalesce(c("solar_share"), F.lit(0.0)) / F.lit(100),
        "all_fossil_kwh": own("fossil") + g * c("mix_fossil") / F.lit(100),
        "all_hydro_kwh": g * c("mix_hydro") / F.lit(100),
        "all_nuclear_kwh": g * c("mix_nuclear") / F.lit(100),
        "all_wind_kwh": g * c("mix_wind") / F.lit(100),
    }
    return inputs.scored.select(*SCORECARD_COLUMNS, *[v.alias(k) for k, v in extra.items()])




# ---- result SQL (DuckDB, over the input tables as views) ---------------

_SURVEY_COLS = ("supplier_id, submission_id, supplier_name, country, survey_year, submitted_at, "
                "source_format, " + ", ".join(SURVEY_MEASURES))
HARMONIZE_COUNTRIES_SQL = ("SELECT supplier_id, submission_id, country, country_key FROM "
                           + keyed("energy_surveys"))
CURRENT_SURVEYS_SQL = MODEL_CTES + f"SELECT {_SURVEY_COLS}, country_key FROM cur"
FILL_MISSING_USAGE_SQL = MODEL_CTES + (
    "SELECT supplier_id, grid_kwh, coalesce(waste_kwh, 0) AS waste_kwh, "
    "coalesce(solar_kwh, 0) AS solar_kwh, coalesce(fossil_kwh, 0) AS fossil_kwh, waste_cost, "
    "solar_cost, fossil_cost, onsite_cost FROM cur")
ATTACH_FACTORS_SQL = MODEL_CTES + f"SELECT supplier_id, country_key, {', '.join(FACTOR_COLUMNS)} FROM matched"
UNMATCHED_SUPPLIERS_SQL = MODEL_CTES + (
    "SELECT supplier_id, submission_id, country, country_key FROM cur "
    "WHERE country_key IS NULL OR country_key NOT IN (SELECT country_key FROM scope)")
SUPPLIER_COUNTRIES_SQL = MODEL_CTES + (
    "SELECT country_key, count(*) AS n_suppliers FROM matched GROUP BY country_key")
ENRICH_SUPPLIERS_SQL = MODEL_CTES + (
    "SELECT supplier_id, country_key, solar_indicator, wind_indicator, hydro_indicator, "
    "geo_indicator, nuclear_indicator, waste_indicator, gas_indicator, nuclear_share, "
    "hydro_share, wind_share, solar_share, total_capacity_mw FROM matched")
GRID_EMISSIONS_SQL = MODEL_CTES + "SELECT supplier_id, grid_tco2e FROM footprint"
GRID_COST_SQL = MODEL_CTES + "SELECT supplier_id, grid_cost FROM footprint"
FOOTPRINT_TOTALS_SQL = MODEL_CTES + (
    "SELECT supplier_id, grid_tco2e, grid_cost, total_tco2e, total_cost FROM footprint")
ONSITE_EMISSIONS_SQL = MODEL_CTES + (
    "SELECT supplier_id, w AS waste_tco2e, s AS solar_tco2e, f AS fossil_tco2e, "
    "w + s + f AS onsite_tco2e FROM (SELECT supplier_id, coalesce(waste_kwh, 0) * 80 / 1e6 AS w, "
    "coalesce(solar_kwh, 0) * 48 / 1e6 AS s, coalesce(fossil_kwh, 0) * 1100 / 1e6 AS f FROM cur)")
ONSITE_COST_SQL = MODEL_CTES + (
    "SELECT supplier_id, w AS waste_cost, s AS solar_cost, f AS fossil_cost, "
    "coalesce(w, 0) + coalesce(s, 0) + coalesce(f, 0) AS onsite_cost FROM ("
    "SELECT c.supplier_id, "
    "CASE WHEN c.waste_kwh <> 0 THEN c.waste_kwh * t.waste_tariff END AS w, "
    "CASE WHEN c.solar_kwh <> 0 THEN c.solar_kwh * t.solar_tariff END AS s, "
    "CASE WHEN c.fossil_kwh <> 0 THEN c.fossil_kwh * t.fossil_tariff END AS f "
    f"FROM cur c LEFT JOIN {keyed('onsite_tariffs')} t ON t.country_key = c.country_key)")
TOTAL_ENERGY_SQL = MODEL_CTES + (
    "SELECT supplier_id, coalesce(grid_kwh, 0) + coalesce(waste_kwh, 0) + coalesce(solar_kwh, 0) "
    "+ coalesce(fossil_kwh, 0) AS total_kwh FROM cur")
_ENERGY_BY_SOURCE = (
    "coalesce(solar_kwh, 0) + coalesce(grid_kwh, 0) * mix_solar / 100 AS all_solar_kwh, "
    "coalesce(fossil_kwh, 0) + coalesce(grid_kwh, 0) * mix_fossil / 100 AS all_fossil_kwh, "
    "coalesce(grid_kwh, 0) * mix_hydro / 100 AS all_hydro_kwh, "
    "coalesce(grid_kwh, 0) * mix_nuclear / 100 AS all_nuclear_kwh, "
    "coalesce(grid_kwh, 0) * mix_wind / 100 AS all_wind_kwh, "
    "coalesce(waste_kwh, 0) AS all_waste_kwh")
ENERGY_BY_SOURCE_SQL = MODEL_CTES + f"SELECT supplier_id, {_ENERGY_BY_SOURCE} FROM matched"
SCORE_BOUNDS_SQL = MODEL_CTES + "SELECT * FROM bounds"
MINMAX_SCORES_SQL = MODEL_CTES + "SELECT supplier_id, cost_score, co2e_score FROM scored"
INVESTMENT_SAVINGS_SQL = MODEL_CTES + "SELECT supplier_id, budget, best_tech, saved_tco2e FROM scored"
INVESTMENT_BENEFIT_CURVE_SQL = MODEL_CTES + (
    "SELECT supplier_id, pct, total_cost * pct / 100 AS budget, "
    "CASE WHEN total_cost IS NOT NULL AND best_ratio IS NOT NULL AND coal_co2e IS NOT NULL "
    "AND coal_lcoe IS NOT NULL AND coal_lcoe <> 0 THEN (total_cost * pct / 100 * coal_co2e / "
    "coal_lcoe - total_cost * pct / 100 / best_ratio) / 1e6 END AS saved_tco2e "
    "FROM footprint CROSS JOIN (SELECT CAST(unnest(range(5, 55, 5)) AS INTEGER) AS pct)")
SUPPLIER_ENERGY_BREAKDOWN_SQL = MODEL_CTES + " UNION ALL ".join(
    [f"SELECT supplier_id, 'grid_{t}' AS source, grid_kwh * mix_{t} / 100 AS kwh, "
     f"CASE WHEN grid_kwh * mix_{t} / 100 = 0 THEN 0 ELSE grid_kwh * mix_{t} / 100 * {f}_co2e / 1e6 END AS tco2e, "
     f"CASE WHEN grid_kwh * mix_{t} / 100 = 0 THEN 0 ELSE grid_kwh * mix_{t} / 100 * {f}_lcoe END AS cost "
     f"FROM matched" for t, f in (("nuclear", "nuclear"), ("hydro", "hydro"), ("wind", "wind"),
                                  ("solar", "solar"), ("fossil", "coal"))]
    + [f"SELECT supplier_id, 'onsite_{s}' AS source, {s}_kwh AS kwh, {s}_tco2e AS tco2e, "
       f"{s}_cost AS cost FROM matched" for s in ONSITE_SOURCES])
SUPPLIER_SCORECARD_SQL = MODEL_CTES + "SELECT * FROM scorecard"
EXTENDED_SCORECARD_SQL = MODEL_CTES + (
    f"SELECT sc.*, {_ENERGY_BY_SOURCE.replace('solar_kwh, 0)', 'm.solar_kwh, 0)').replace('fossil_kwh, 0)', 'm.fossil_kwh, 0)').replace('waste_kwh, 0)', 'm.waste_kwh, 0)').replace('grid_kwh', 'm.grid_kwh')} "
    "FROM scorecard sc JOIN matched m ON m.supplier_id = sc.supplier_id")
