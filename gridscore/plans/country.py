"""Country-level jobs: cleaned statistics and factors, outlook indicators,
capacity and grid-mix figures, the country profile and validation reports.

All of them work on the small country tables (one row per country), so
their windows and joins are bounded by the number of countries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.cleaning import factors_long as _factors_long
from ..operators.cleaning import key_conflicts, stats_cells, unparseable_cells
from ..sources.schemas import STATS_COLUMNS
from ..sources.scratch import materialize
from ..functions.formulas import FACTOR_TECHS
from .inputs import GREEN_STATS, GRID_AND_GREEN_STATS, GRID_STATS, MIX_COLUMNS, Inputs
from .model_sql import CLEAN_FACTORS_SELECT, MODEL_CTES, clean_stats_select, keyed


def _clean(table: str):
    def job(spark: SparkSession, path: str) -> DataFrame:
        return Inputs(spark, path).stats(table)
    job.__name__ = f"clean_{table}"
    job.__doc__ = (f"Raw {table} as typed numbers, one row per source row, with its "
                   "country key (non-numeric text and no-data marks become null).")
    return job


clean_solar_stats = _clean("solar_stats")
clean_wind_stats = _clean("wind_stats")
clean_hydro_stats = _clean("hydro_stats")
clean_geo_stats = _clean("geo_stats")
clean_nuclear_stats = _clean("nuclear_stats")
clean_waste_stats = _clean("waste_stats")
clean_gas_stats = _clean("gas_stats")


def clean_factors(spark: SparkSession, path: str) -> DataFrame:
    """Per-country cost and emission factors; a negative (-1) cost is null."""
    return Inputs(spark, path).factors


def factors_long(spark: SparkSession, path: str) -> DataFrame:
    """One row per country and technology with its cost and emission factor."""
    return _factors_long(Inputs(spark, path).factors)


def _profile_columns(*cols: str, stats: tuple[str, ...]):
    def job(spark: SparkSession, path: str) -> DataFrame:
        return Inputs(spark, path, stats=stats).country_table.select("country_key", *cols)
    return job


solar_indicator = _profile_columns("solar_indicator", stats=("solar_stats",))
solar_indicator.__doc__ = "Solar outlook per country in scope from consumption against generation."
wind_indicator = _profile_columns("wind_indicator", stats=("wind_stats",))
wind_indicator.__doc__ = "Wind outlook per country in scope from consumption against generation."
hydro_indicator = _profile_columns("hydro_indicator", stats=("hydro_stats",))
hydro_indicator.__doc__ = "Hydro outlook per country in scope from generation against consumption."
geo_indicator = _profile_columns("geo_indicator", stats=("geo_stats",))
geo_indicator.__doc__ = "Geothermal outlook per country in scope from electric capacity."
nuclear_indicator = _profile_columns("nuclear_indicator", stats=("nuclear_stats",))
nuclear_indicator.__doc__ = "Nuclear outlook per country in scope from reactors being built."
waste_indicator = _profile_columns("waste_indicator", stats=("waste_stats",))
waste_indicator.__doc__ = "Waste-to-energy outlook per country in scope from capacity."
gas_indicator = _profile_columns("gas_indicator", stats=("gas_stats",))
gas_indicator.__doc__ = "Natural gas outlook per country in scope from years of reserves."
implied_total_capacity = _profile_columns("total_capacity_mw", stats=("wind_stats",))
implied_total_capacity.__doc__ = "Total installed capacity implied by wind capacity and share."
hydro_share = _profile_columns("hydro_share", stats=("wind_stats", "hydro_stats"))
hydro_share.__doc__ = "Hydro share of the implied total installed capacity."
grid_mix = _profile_columns(*MIX_COLUMNS, stats=GRID_STATS)
grid_mix.__doc__ = "Effective grid mix per country: shares scaled to fit 100, fossil the rest."
best_green_tech = _profile_columns("best_tech", "best_ratio", stats=GREEN_STATS)
best_green_tech.__doc__ = ("Per country, the renewable with a good outlook that emits least per "
                           "dollar (largest cost / emissions ratio).")


def country_profile(spark: SparkSession, path: str) -> DataFrame:
    """The country profile that supplier jobs join: indicators, shares, grid
    mix, best green technology and outlook.  Fails on a repeated country key
    in any statistics table or in the factors.  The profile table is written
    to the shared folder and returned as written."""
    return materialize(Inputs(spark, path).profile, "country-profile")


def outlook(inputs: Inputs) -> DataFrame:
    """future_score, grid g/kWh and outlook_rank per country in scope.

    Higher future score first, then lower grid emissions (nulls last);
    countries equal in both share a rank.  The window runs over the
    country table, one row per country.
    """
    order = Window.orderBy(F.col("future_score").desc(), F.col("grid_g_per_kwh").asc_nulls_last())
    return inputs.profile.select("country_key", "future_score", "grid_g_per_kwh",
                                 F.rank().over(order).cast("long").alias("outlook_rank"))


def country_outlook(spark: SparkSession, path: str) -> DataFrame:
    """Countries scored on future renewable potential and ranked best first."""
    return outlook(Inputs(spark, path, stats=GRID_AND_GREEN_STATS))


def compare_grid_mix(spark: SparkSession, path: str) -> DataFrame:
    """Per technology: each country's share, its rank (largest first) and
    its gap to the mean share over countries in scope."""
    p = Inputs(spark, path, stats=GRID_STATS).profile
    entries = F.array(*[F.struct(F.lit(m.removeprefix("mix_")).alias("tech"), F.col(m).alias("share"))
                        for m in MIX_COLUMNS])
    long = p.select("country_key", F.inline(entries))
    per_tech = Window.partitionBy("tech")
    return long.select(
        "country_key", "tech", "share",
        F.rank().over(per_tech.orderBy(F.col("share").desc())).cast("long").alias("share_rank"),
        (F.col("share") - F.avg("share").over(per_tech)).alias("gap_to_mean"))


def stats_parse_report(spark: SparkSession, path: str) -> DataFrame:
    """Every statistics cell holding text that is neither a number nor a
    no-data mark: the cells that cleaning turns into null."""
    inputs = Inputs(spark, path)
    cells = reduce(DataFrame.unionByName,
                   [stats_cells(inputs.raw(t), t) for t in STATS_COLUMNS])
    return unparseable_cells(cells)


KEYED_TABLES = ("country_factors", "onsite_tariffs") + tuple(STATS_COLUMNS)


def country_key_conflicts(spark: SparkSession, path: str) -> DataFrame:
    """Country keys held by more than one row of a country table, with the
    spellings that collide.  Empty when every table is safe to join."""
    inputs = Inputs(spark, path)
    parts = [key_conflicts(inputs.keyed(inputs.raw(t).select("country")), t)
             for t in KEYED_TABLES]
    return reduce(DataFrame.unionByName, parts)



# ---- result SQL (DuckDB, over the input tables as views) ---------------

CLEAN_SOLAR_STATS_SQL = clean_stats_select("solar_stats")
CLEAN_WIND_STATS_SQL = clean_stats_select("wind_stats")
CLEAN_HYDRO_STATS_SQL = clean_stats_select("hydro_stats")
CLEAN_GEO_STATS_SQL = clean_stats_select("geo_stats")
CLEAN_NUCLEAR_STATS_SQL = clean_stats_select("nuclear_stats")
CLEAN_WASTE_STATS_SQL = clean_stats_select("waste_stats")
CLEAN_GAS_STATS_SQL = clean_stats_select("gas_stats")
CLEAN_FACTORS_SQL = CLEAN_FACTORS_SELECT
FACTORS_LONG_SQL = MODEL_CTES + " " + " UNION ALL ".join(
    f"SELECT country, country_key, '{t}' AS tech, {t}_lcoe AS lcoe, {t}_co2e AS co2e "
    f"FROM clean_factors" for t in FACTOR_TECHS)
SOLAR_INDICATOR_SQL = MODEL_CTES + "SELECT country_key, solar_indicator FROM country_model"
WIND_INDICATOR_SQL = MODEL_CTES + "SELECT country_key, wind_indicator FROM country_model"
HYDRO_INDICATOR_SQL = MODEL_CTES + "SELECT country_key, hydro_indicator FROM country_model"
GEO_INDICATOR_SQL = MODEL_CTES + "SELECT country_key, geo_indicator FROM country_model"
NUCLEAR_INDICATOR_SQL = MODEL_CTES + "SELECT country_key, nuclear_indicator FROM country_model"
WASTE_INDICATOR_SQL = MODEL_CTES + "SELECT country_key, waste_indicator FROM country_model"
GAS_INDICATOR_SQL = MODEL_CTES + "SELECT country_key, gas_indicator FROM country_model"
IMPLIED_TOTAL_CAPACITY_SQL = MODEL_CTES + "SELECT country_key, total_capacity_mw FROM country_model"
HYDRO_SHARE_SQL = MODEL_CTES + "SELECT country_key, hydro_share FROM country_model"
GRID_MIX_SQL = MODEL_CTES + ("SELECT country_key, mix_nuclear, mix_hydro, mix_wind, mix_solar, "
                             "mix_fossil FROM country_model")
BEST_GREEN_TECH_SQL = MODEL_CTES + "SELECT country_key, best_tech, best_ratio FROM country_model"
COUNTRY_PROFILE_SQL = MODEL_CTES + (
    "SELECT country_key, solar_indicator, wind_indicator, hydro_indicator, geo_indicator, "
    "nuclear_indicator, waste_indicator, gas_indicator, nuclear_share, hydro_share, wind_share, "
    "solar_share, total_capacity_mw, mix_nuclear, mix_hydro, mix_wind, mix_solar, mix_fossil, "
    "best_tech, best_ratio, future_score, grid_g_per_kwh FROM country_model")
COUNTRY_OUTLOOK_SQL = MODEL_CTES + (
    "SELECT country_key, future_score, grid_g_per_kwh, "
    "rank() OVER (ORDER BY future_score DESC, grid_g_per_kwh ASC NULLS LAST) AS outlook_rank "
    "FROM country_model")
COMPARE_GRID_MIX_SQL = MODEL_CTES + "SELECT country_key, tech, share, " \
    "rank() OVER (PARTITION BY tech ORDER BY share DESC) AS share_rank, " \
    "share - avg(share) OVER (PARTITION BY tech) AS gap_to_mean FROM (" + " UNION ALL ".join(
        f"SELECT country_key, '{t}' AS tech, mix_{t} AS share FROM country_model"
        for t in ("nuclear", "hydro", "wind", "solar", "fossil")) + ")"
STATS_PARSE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, country, '{c}' AS column_name, {c} AS raw_value FROM {t} "
    f"WHERE {c} IS NOT NULL AND regexp_replace({c}, '[%\\s]', '', 'g') NOT IN ('', '-') "
    f"AND NOT regexp_full_match(regexp_replace({c}, '[%\\s]', '', 'g'), '[+-]?[0-9]+(\\.[0-9]+)?')"
    for t, cols in STATS_COLUMNS.items() for c in cols if c not in ("_c6", "_c7"))
COUNTRY_KEY_CONFLICTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, country_key, count(*) AS n_rows, "
    f"list_sort(list(DISTINCT country)) AS spellings FROM {keyed(t)} "
    f"GROUP BY country_key HAVING count(*) >= 2" for t in KEYED_TABLES)
