"""The scorecard model as plain SQL (DuckDB dialect), for testing the jobs.

These statements restate, table by table, what each job computes: country
keys, cleaned statistics and factors, the country profile, current surveys,
the footprint and the scores.  They run over the input tables registered as
views under their own names.  They are written independently of the Spark
expression builders, so comparing both checks the jobs against the rules.
"""

from __future__ import annotations

from ..sources.schemas import FACTOR_COLUMNS, STATS_COLUMNS

FACTOR_TECHS = ("solar", "wind", "geo", "hydro", "waste", "nuclear", "gas", "coal")
SURVEY_MEASURES = ("total_kwh", "grid_kwh", "waste_kwh", "solar_kwh", "fossil_kwh",
                   "waste_tco2e", "solar_tco2e", "fossil_tco2e", "onsite_tco2e",
                   "waste_cost", "solar_cost", "fossil_cost", "onsite_cost")


def number(col: str) -> str:
    """Parsed number of a raw text cell."""
    s = f"regexp_replace({col}, '[%\\s]', '', 'g')"
    return f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST({s} AS DOUBLE) END)"


def count(col: str) -> str:
    v = number(col)
    return f"(CASE WHEN {v} = floor({v}) THEN CAST({v} AS INTEGER) END)"


def keyed(table: str) -> str:
    """A table with its country key (trim, alias lookup, blank -> null)."""
    return (f"(SELECT t.* EXCLUDE (trimmed_country), CASE WHEN t.trimmed_country <> '' "
            f"THEN coalesce(a.canonical, t.trimmed_country) END AS country_key "
            f"FROM (SELECT *, regexp_replace(country, '^\\s+|\\s+$', '', 'g') AS trimmed_country "
            f"FROM {table}) t LEFT JOIN country_aliases a ON a.alias = t.trimmed_country)")


def clean_stats_select(table: str) -> str:
    cols = [c for c in STATS_COLUMNS[table] if c not in ("_c6", "_c7")]
    parsed = [f"{count(c) if table == 'nuclear_stats' and c.startswith('reactors') else number(c)} AS {c}"
              for c in cols]
    return f"SELECT country, country_key, {', '.join(parsed)} FROM {keyed(table)}"


CLEAN_FACTORS_SELECT = ("SELECT country, country_key, " + ", ".join(
    f"CASE WHEN {t}_lcoe >= 0 THEN {t}_lcoe END AS {t}_lcoe, {t}_co2e" for t in FACTOR_TECHS)
    + f" FROM {keyed('country_factors')}")


def _mix_term(mix: str, factor: str) -> str:
    return f"(CASE WHEN {mix} = 0 THEN 0.0 ELSE {mix} * {factor} END)"


def _weight(kind: str) -> str:
    return " + ".join(_mix_term(f"mix_{t}", f"{'coal' if t == 'fossil' else t}_{kind}")
                      for t in ("nuclear", "hydro", "wind", "solar", "fossil"))


_CANDIDATES = ("waste", "geo", "hydro", "wind", "solar")

MODEL_CTES = f"""
WITH
clean_factors AS ({CLEAN_FACTORS_SELECT}),
clean_solar AS ({clean_stats_select('solar_stats')}),
clean_wind AS ({clean_stats_select('wind_stats')}),
clean_hydro AS ({clean_stats_select('hydro_stats')}),
clean_geo AS ({clean_stats_select('geo_stats')}),
clean_nuclear AS ({clean_stats_select('nuclear_stats')}),
clean_waste AS ({clean_stats_select('waste_stats')}),
clean_gas AS ({clean_stats_select('gas_stats')}),
scope AS (SELECT DISTINCT country_key FROM clean_factors WHERE country_key IS NOT NULL),
p0 AS (
  SELECT s.country_key,
    so.consumption_gwh AS so_c, so.generation_gwh AS so_g, so.share AS solar_share,
    wi.consumption_gwh AS wi_c, wi.generation_gwh AS wi_g, wi.share AS wind_share,
    wi.capacity_mw AS wi_cap, hy.capacity_mw AS hy_cap, hy.generation_gwh AS hy_g,
    hy.consumption_gwh AS hy_c, ge.capacity_mw AS geo_cap, nu.reactors_building AS nu_rb,
    nu.share AS nuclear_share, wa.capacity_mw AS wa_cap, ga.rp_years AS rp
  FROM scope s
  LEFT JOIN clean_solar so ON so.country_key = s.country_key
  LEFT JOIN clean_wind wi ON wi.country_key = s.country_key
  LEFT JOIN clean_hydro hy ON hy.country_key = s.country_key
  LEFT JOIN clean_geo ge ON ge.country_key = s.country_key
  LEFT JOIN clean_nuclear nu ON nu.country_key = s.country_key
  LEFT JOIN clean_waste wa ON wa.country_key = s.country_key
  LEFT JOIN clean_gas ga ON ga.country_key = s.country_key),
p1 AS (
  SELECT *,
    CASE WHEN so_c IS NULL OR so_g IS NULL THEN -1 WHEN so_c - so_g < -100 THEN -1
         WHEN so_c - so_g < 100 THEN 0 ELSE 1 END AS solar_indicator,
    CASE WHEN wi_c IS NULL OR wi_g IS NULL THEN -1 WHEN wi_c - wi_g < -100 THEN -1
         WHEN wi_c - wi_g < 100 THEN 0 ELSE 1 END AS wind_indicator,
    CASE WHEN hy_g IS NULL OR hy_g < 100 THEN -1 WHEN hy_c IS NULL THEN 1
         WHEN hy_g - hy_c < 100 THEN 0 ELSE 1 END AS hydro_indicator,
    CASE WHEN geo_cap IS NULL THEN -1 WHEN geo_cap < 10 THEN 0 ELSE 1 END AS geo_indicator,
    CASE WHEN nu_rb IS NULL THEN -1 WHEN nu_rb = 0 THEN -1 WHEN nu_rb < 3 THEN 0 ELSE 1 END
      AS nuclear_indicator,
    CASE WHEN wa_cap IS NULL THEN -1 WHEN wa_cap < 100 THEN 0 ELSE 1 END AS waste_indicator,
    CASE WHEN rp IS NULL THEN -1 WHEN rp < 20 THEN -1 WHEN rp < 50 THEN 0 ELSE 1 END AS gas_indicator,
    CASE WHEN wind_share <> 0 THEN wi_cap * 100 / wind_share END AS total_capacity_mw
  FROM p0),
p2 AS (SELECT *, CASE WHEN total_capacity_mw <> 0 THEN hy_cap * 100 / total_capacity_mw END
         AS hydro_share FROM p1),
p3 AS (SELECT *, coalesce(nuclear_share, 0) AS n0, coalesce(hydro_share, 0) AS h0,
         coalesce(wind_share, 0) AS w0, coalesce(solar_share, 0) AS s0 FROM p2),
p4 AS (SELECT *, 100.0 / greatest(100.0, n0 + h0 + w0 + s0) AS f FROM p3),
p5 AS (SELECT *, n0 * f AS mix_nuclear, h0 * f AS mix_hydro, w0 * f AS mix_wind,
         s0 * f AS mix_solar FROM p4),
p6 AS (SELECT *, greatest(0.0, 100.0 - mix_nuclear - mix_hydro - mix_wind - mix_solar)
         AS mix_fossil FROM p5),
country_full AS (
  SELECT p6.*, cf.* EXCLUDE (country, country_key)
  FROM p6 JOIN clean_factors cf ON cf.country_key = p6.country_key),
green_candidates AS (
  {' UNION ALL '.join(f"SELECT country_key, '{t}' AS tech, {i} AS pos, {t}_indicator AS ind, {t}_lcoe AS lcoe, {t}_co2e AS co2e FROM country_full" for i, t in enumerate(_CANDIDATES))}),
best AS (
  SELECT country_key, tech AS best_tech, ratio AS best_ratio FROM (
    SELECT country_key, tech, lcoe / co2e AS ratio,
      row_number() OVER (PARTITION BY country_key ORDER BY lcoe / co2e DESC, pos) AS rn
    FROM green_candidates WHERE ind = 1 AND lcoe > 0 AND co2e > 0) WHERE rn = 1),
country_model AS (
  SELECT c.*, b.best_tech, b.best_ratio,
    CAST(waste_indicator + geo_indicator + hydro_indicator + wind_indicator + solar_indicator
         AS INTEGER) AS future_score,
    ({_weight('co2e')}) AS co2e_weight, ({_weight('lcoe')}) AS lcoe_weight,
    ({_weight('co2e')}) / 100 AS grid_g_per_kwh
  FROM country_full c LEFT JOIN best b ON b.country_key = c.country_key),
current_raw AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY supplier_id
      ORDER BY survey_year DESC, submitted_at DESC, submission_id DESC) AS rn
    FROM energy_surveys) WHERE rn = 1),
cur AS (SELECT * FROM {keyed("current_raw")}),
matched AS (
  SELECT cu.*, m.* EXCLUDE (country_key)
  FROM cur cu JOIN country_model m ON m.country_key = cu.country_key),
fp0 AS (SELECT *, grid_kwh * co2e_weight / 1e8 AS grid_tco2e,
          grid_kwh * lcoe_weight / 100 AS grid_cost FROM matched),
footprint AS (SELECT *, grid_tco2e + coalesce(onsite_tco2e, 0) AS total_tco2e,
                grid_cost + coalesce(onsite_cost, 0) AS total_cost FROM fp0),
bounds AS (SELECT min(total_cost) AS min_cost, max(total_cost) AS max_cost,
             min(total_tco2e) AS min_tco2e, max(total_tco2e) AS max_tco2e FROM footprint),
scored AS (
  SELECT fp.*,
    CASE WHEN total_cost IS NULL THEN NULL WHEN max_cost = min_cost THEN 1.0
         ELSE 1 + 9 * (total_cost - min_cost) / (max_cost - min_cost) END AS cost_score,
    CASE WHEN total_tco2e IS NULL THEN NULL WHEN max_tco2e = min_tco2e THEN 1.0
         ELSE 1 + 9 * (total_tco2e - min_tco2e) / (max_tco2e - min_tco2e) END AS co2e_score,
    total_cost * 10 / 100 AS budget,
    CASE WHEN total_cost IS NOT NULL AND best_ratio IS NOT NULL AND coal_co2e IS NOT NULL
              AND coal_lcoe IS NOT NULL AND coal_lcoe <> 0
         THEN (total_cost * 10 / 100 * coal_co2e / coal_lcoe - total_cost * 10 / 100 / best_ratio)
              / 1e6 END AS saved_tco2e
  FROM footprint fp CROSS JOIN bounds),
scorecard AS (
  SELECT country_key, {', '.join(FACTOR_COLUMNS)}, supplier_id, submission_id, supplier_name,
    total_kwh, grid_kwh, coalesce(waste_kwh, 0) AS waste_kwh, coalesce(solar_kwh, 0) AS solar_kwh,
    coalesce(fossil_kwh, 0) AS fossil_kwh, waste_tco2e, solar_tco2e, fossil_tco2e,
    onsite_tco2e, waste_cost, solar_cost, fossil_cost, onsite_cost, solar_indicator,
    wind_indicator, hydro_indicator, geo_indicator, nuclear_indicator, waste_indicator,
    gas_indicator, nuclear_share, hydro_share, wind_share, solar_share, total_capacity_mw,
    grid_tco2e, grid_cost, total_tco2e, total_cost, cost_score, co2e_score, best_tech,
    saved_tco2e
  FROM scored)
"""
