"""The shared model behind every job: cleaned tables, country profile,
current surveys, matched suppliers and their footprint.

``Inputs`` reads each table once per job and builds the intermediate
DataFrames lazily, so a job pays only for what it uses and Catalyst sees one
plan.  Country-level tables are guarded against repeated keys inside the
plan and are broadcast to the survey side only after a size check.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import indicators as ind
from ..functions.formulas import (COMPAT, CORRECTED, FACTOR_TECHS, GREEN_CANDIDATES, Arithmetic,
                                  best_green, budget, grid_amount, grid_mix, grid_weight,
                                  minmax_score, saved_tco2e)
from ..functions.sql import ident
from ..operators.cleaning import (clean_factors, clean_stats, stats_value_columns,
                                  stats_value_sql, with_country_key)
from ..operators.joins import MAX_BROADCAST_ROWS, maybe_broadcast, require_unique_key, row_counts
from ..operators.surveys import fill_missing_usage, latest_per_supplier
from ..sources.schemas import FACTOR_COLUMNS, STATS_COLUMNS, SURVEY_COLUMNS, SURVEY_MEASURES
from ..sources.scratch import materialize
from ..sources.tables import read_table

# Short prefixes for the statistics tables when their columns meet in one row.
STATS_PREFIX = {t: t.removesuffix("_stats") for t in STATS_COLUMNS}
INDICATOR_COLUMNS = ("solar_indicator", "wind_indicator", "hydro_indicator", "geo_indicator",
                     "nuclear_indicator", "waste_indicator", "gas_indicator")
SHARE_COLUMNS = ("nuclear_share", "hydro_share", "wind_share", "solar_share")
MIX_COLUMNS = ("mix_nuclear", "mix_hydro", "mix_wind", "mix_solar", "mix_fossil")
PROFILE_COLUMNS = (("country_key",) + INDICATOR_COLUMNS
                   + ("nuclear_share", "hydro_share", "wind_share", "solar_share",
                      "total_capacity_mw") + MIX_COLUMNS
                   + ("best_tech", "best_ratio", "future_score", "grid_g_per_kwh"))
SCORECARD_COLUMNS = (("country_key",) + FACTOR_COLUMNS
                     + ("supplier_id", "submission_id", "supplier_name") + SURVEY_MEASURES
                     + INDICATOR_COLUMNS
                     + ("nuclear_share", "hydro_share", "wind_share", "solar_share",
                        "total_capacity_mw", "grid_tco2e", "grid_cost", "total_tco2e",
                        "total_cost", "cost_score", "co2e_score", "best_tech", "saved_tco2e"))
ENERGY_SOURCE_COLUMNS = ("all_solar_kwh", "all_fossil_kwh", "all_hydro_kwh", "all_nuclear_kwh",
                         "all_wind_kwh", "all_waste_kwh")
# Survey columns every job keeps: ids, recency order and country.
SURVEY_KEY_COLUMNS = ("supplier_id", "submission_id", "country", "survey_year", "submitted_at")
# Measures the footprint needs.
FOOTPRINT_MEASURES = ("grid_kwh", "onsite_tco2e", "onsite_cost")
# Columns of the written footprint: everything the scores, the scorecards and
# the summaries read.
FOOTPRINT_TABLE_COLUMNS = (SCORECARD_COLUMNS[:SCORECARD_COLUMNS.index("grid_tco2e")]
                           + ("grid_tco2e", "grid_cost", "total_tco2e", "total_cost",
                              "best_tech", "best_ratio") + MIX_COLUMNS)
SMALL_TABLES = ("country_aliases", "country_factors", "onsite_tariffs") + tuple(STATS_COLUMNS)
# Statistics behind the grid mix, and those behind the outlook of renewables.
GRID_STATS = ("solar_stats", "wind_stats", "hydro_stats", "nuclear_stats")
GREEN_STATS = ("solar_stats", "wind_stats", "hydro_stats", "geo_stats", "waste_stats")
# All but the gas statistics, which only the gas outlook reads.
GRID_AND_GREEN_STATS = GRID_STATS + ("geo_stats", "waste_stats")


class Inputs:
    """Lazily built DataFrames over one folder of input tables."""

    def __init__(self, spark: SparkSession, folder: str, mode: Arithmetic = CORRECTED,
                 surveys: DataFrame | None = None, measures: tuple[str, ...] | None = None,
                 tables: dict[str, DataFrame] | None = None,
                 stats: tuple[str, ...] = tuple(STATS_COLUMNS), by_year: bool = False,
                 footprint: DataFrame | None = None):
        """`surveys` replaces the folder's energy_surveys table when given
        (streaming jobs pass the rows of a batch).  `footprint` is a stored
        footprint table to score, in place of the surveys.  `measures` names
        the survey measures a job needs: the newest-wins merge carries every
        column it is given, so narrowing here lets the scan read only those
        columns (plus ids, recency and country).  `stats` names the statistics
        tables a job needs; the others are not read, and what follows from
        them is as if they were empty.  With `by_year`, suppliers have a
        current survey for each survey year."""
        self.spark = spark
        self.folder = folder
        self.mode = mode
        self.measures = measures
        self.stats_tables = stats
        self.survey_keys = ("survey_year", "supplier_id") if by_year else ("supplier_id",)
        self._stored_footprint = footprint
        self._raw: dict[str, DataFrame] = dict(tables or {})
        if surveys is not None:
            self._raw["energy_surveys"] = surveys

    # ---- raw tables -------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_table(self.spark, self.folder, name)
        return self._raw[name]

    @cached_property
    def small_tables_fit(self) -> bool:
        """True when every country-level table is within the broadcast bound.

        One Spark job returns only the row counts.
        """
        return self._checked_tables[0]

    @cached_property
    def _checked_tables(self) -> tuple[bool, bool]:
        """(all country tables within the bound, aliases unique): one job
        returning counts only, made anew for each set of inputs."""
        small = [t for t in SMALL_TABLES if t not in STATS_COLUMNS or t in self.stats_tables]
        tables = {t: self.raw(t) for t in small}
        tables["distinct aliases"] = self.raw("country_aliases").select("alias").distinct()
        counts = row_counts(tables)
        fit = all(counts[t] <= MAX_BROADCAST_ROWS for t in small)
        return fit, counts["distinct aliases"] == counts["country_aliases"]

    @cached_property
    def aliases(self) -> DataFrame:
        """The alias table; a spelling listed twice would multiply the rows
        it matches, so the job fails before planning when that happens."""
        if not self._checked_tables[1]:
            raise ValueError("country_aliases lists an alias more than once")
        return self.raw("country_aliases")

    def keyed(self, df: DataFrame, large: bool = False) -> DataFrame:
        """Adds country_key.  Against a large input the alias table goes as a
        broadcast after the size check; between country tables Spark's own
        size estimate picks the join."""
        return with_country_key(df, self.aliases,
                                broadcast_aliases=self.small_tables_fit if large else False)

    # ---- cleaned country tables ------------------------------------------
    def stats(self, table: str) -> DataFrame:
        return clean_stats(self.raw(table), table, self.aliases)

    @cached_property
    def factors(self) -> DataFrame:
        """Cleaned factors (negative cost -> null), or raw costs in compat mode."""
        if self.mode.strict_green_candidates:
            return clean_factors(self.raw("country_factors"), self.aliases)
        return self.keyed(self.raw("country_factors")).select("country", "country_key",
                                                               *FACTOR_COLUMNS)

    @cached_property
    def tariffs_by_key(self) -> DataFrame:
        t = self.keyed(self.raw("onsite_tariffs")).drop("country")
        return require_unique_key(t, "country_key", "onsite_tariffs")

    def _country_items(self) -> DataFrame:
        """All country tables in one long table (source, country, item, value):
        factor and statistic values, parsed, with prefixed item names."""
        parts = []
        for table in self.stats_tables:
            p = STATS_PREFIX[table]
            entries = ", ".join(
                f"named_struct('item', '{p}_{col}', 'value', "
                f"CAST({stats_value_sql(table, col)} AS DOUBLE))"
                for col in stats_value_columns(table))
            parts.append(self.raw(table).selectExpr(f"'{table}' AS source", "country",
                                                    f"inline(array({entries}))"))
        entries = []
        for col in FACTOR_COLUMNS:
            v = col
            if self.mode.strict_green_candidates and col.endswith("_lcoe"):
                v = f"CASE WHEN {col} >= 0 THEN {col} END"
            entries.append(f"named_struct('item', '{col}', 'value', {v})")
        parts.append(self.raw("country_factors").selectExpr(
            "'country_factors' AS source", "country", f"inline(array({', '.join(entries)}))"))
        return reduce(DataFrame.unionByName, parts)

    @cached_property
    def country_values(self) -> DataFrame:
        """One row per country in scope (a non-null key of the factors) with
        every factor and parsed statistic as a column.

        The country tables are unpivoted, keyed with one alias join and
        pivoted back by a single aggregate.  The same aggregate counts each
        table's rows per key; a key held by two rows of one table fails the
        job, since it would otherwise multiply rows downstream.
        """
        items = self.keyed(self._country_items()).where("country_key IS NOT NULL")
        names = [f"{STATS_PREFIX[t]}_{c}" for t in STATS_COLUMNS
                 for c in stats_value_columns(t)] + list(FACTOR_COLUMNS)
        first_item = {t: f"{STATS_PREFIX[t]}_{STATS_COLUMNS[t][0]}" for t in self.stats_tables}
        first_item["country_factors"] = FACTOR_COLUMNS[0]
        agg = items.groupBy("country_key").agg(
            *[F.expr(f"max(CASE WHEN item = '{n}' THEN value END) AS {n}") for n in names],
            *[F.expr(f"count(CASE WHEN item = '{i}' THEN 1 END) AS _rows_{t}")
              for t, i in first_item.items()])
        rows = ", ".join(["0", *(f"_rows_{t}" for t in first_item)])
        # The guard is part of the filter, so that it also sees countries out of scope.
        in_scope = (f"CASE WHEN greatest({rows}) > 1 THEN CAST(raise_error(concat("
                    f"'country key held by more than one row of a country table: ', country_key)) AS BOOLEAN) "
                    f"ELSE _rows_country_factors >= 1 END")
        return agg.where(in_scope).select("country_key", *names)

    @cached_property
    def country_table(self) -> DataFrame:
        """One row per country in scope: factors, statistics, indicators,
        shares, grid mix, best green technology and grid weights."""
        m = self.mode
        t = self.country_values.selectExpr(
            "*",
            f"{ind.demand_gap_outlook('solar_consumption_gwh', 'solar_generation_gwh')} AS solar_indicator",
            f"{ind.demand_gap_outlook('wind_consumption_gwh', 'wind_generation_gwh')} AS wind_indicator",
            f"{ind.hydro_outlook('hydro_generation_gwh', 'hydro_consumption_gwh')} AS hydro_indicator",
            f"{ind.capacity_outlook('geo_capacity_mw', 10.0)} AS geo_indicator",
            f"{ind.construction_outlook('nuclear_reactors_building', null_is_poor=not m.null_indicators_propagate)} AS nuclear_indicator",
            f"{ind.capacity_outlook('waste_capacity_mw', 100.0)} AS waste_indicator",
            f"{ind.reserves_outlook('gas_rp_years', null_is_poor=not m.null_indicators_propagate)} AS gas_indicator",
            "CASE WHEN wind_share <> 0 THEN wind_capacity_mw * 100 / wind_share END AS total_capacity_mw")
        t = t.selectExpr("*", "CASE WHEN total_capacity_mw <> 0 THEN hydro_capacity_mw * 100 "
                              "/ total_capacity_mw END AS hydro_share")
        mix = grid_mix("nuclear_share", "hydro_share", "wind_share", "solar_share", m)
        t = t.selectExpr("*", *[f"{sql} AS {name}" for name, sql in mix[:4]])
        t = t.selectExpr("*", f"{mix[4][1]} AS {mix[4][0]}")
        t = t.selectExpr(
            "*", f"{best_green(m)} AS _best",
            "CAST(waste_indicator + geo_indicator + hydro_indicator + wind_indicator "
            "+ solar_indicator AS INT) AS future_score",
            f"{grid_weight('co2e', m)} AS grid_co2e_weight",
            f"{grid_weight('lcoe', m)} AS grid_lcoe_weight")
        ratio = "_best.ratio" if m.strict_green_candidates else \
            "CASE WHEN _best.ratio <> 0 THEN _best.ratio END"
        return t.selectExpr("* EXCEPT (_best)", f"CASE WHEN ({ratio}) IS NOT NULL THEN _best.tech END AS best_tech",
                            f"{ratio} AS best_ratio", "grid_co2e_weight / 100 AS grid_g_per_kwh")

    @cached_property
    def profile(self) -> DataFrame:
        return self.country_table.select(*PROFILE_COLUMNS)

    # ---- suppliers --------------------------------------------------------
    @cached_property
    def surveys(self) -> DataFrame:
        return self.raw("energy_surveys")

    @cached_property
    def survey_columns(self) -> tuple[str, ...]:
        if self.measures is None:
            return SURVEY_COLUMNS
        keep = set(SURVEY_KEY_COLUMNS) | set(self.measures)
        return tuple(c for c in SURVEY_COLUMNS if c in keep)

    @cached_property
    def current(self) -> DataFrame:
        """The current surveys: one row per supplier, newest submission wins,
        with its country key."""
        cols = self.survey_columns
        newest = latest_per_supplier(self.surveys.select(*cols), self.survey_keys)
        return self.keyed(newest, large=True).select(*cols, "country_key")

    @cached_property
    def matched(self) -> DataFrame:
        """Current surveys whose country key has a factors row, with the
        country table's columns (broadcast after the size check)."""
        countries = maybe_broadcast(self.country_table, self.small_tables_fit)
        return self.current.join(countries, "country_key", "inner")

    @cached_property
    def unmatched(self) -> DataFrame:
        keys = maybe_broadcast(self.country_values.select("country_key"), self.small_tables_fit)
        return self.current.join(keys, "country_key", "left_anti")

    @cached_property
    def footprint(self) -> DataFrame:
        """Matched suppliers with grid and total emissions and cost."""
        return self._with_totals(self.matched)

    def footprint_of(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """The footprint of survey rows that the caller chose, with every column
        they have.  With `how` left, rows of countries without factors stay,
        and their totals are null."""
        countries = maybe_broadcast(self.country_table, self.small_tables_fit)
        return self._with_totals(self.keyed(rows, large=True).join(countries, "country_key", how))

    def _with_totals(self, matched: DataFrame) -> DataFrame:
        m = self.mode
        e = "CAST(CAST(grid_kwh AS BIGINT) AS DOUBLE)" if m.truncate_factors else "grid_kwh"
        fp = matched.selectExpr(
            "*", f"{grid_amount(e, 'grid_co2e_weight', m.tonnes_divisor)} AS grid_tco2e",
            f"{grid_amount(e, 'grid_lcoe_weight', m.cost_divisor)} AS grid_cost")
        return fp.selectExpr("*", "grid_tco2e + coalesce(onsite_tco2e, 0.0D) AS total_tco2e",
                             "grid_cost + coalesce(onsite_cost, 0.0D) AS total_cost")

    @cached_property
    def footprint_table(self) -> DataFrame:
        """The footprint written once to the shared folder and read back, for
        jobs that read it more than once (global bounds, ranks).  Only the
        columns later steps use are written."""
        if self._stored_footprint is not None:
            return self._stored_footprint
        fp = self.footprint
        keep = [c for c in dict.fromkeys((*self.survey_keys, *FOOTPRINT_TABLE_COLUMNS)) if c in fp.columns]
        return materialize(fp.select(*keep), "footprint")

    @cached_property
    def bounds(self) -> DataFrame:
        """One row: min_cost, max_cost, min_tco2e, max_tco2e over matched suppliers."""
        return self.footprint_table.agg(
            F.min("total_cost").alias("min_cost"), F.max("total_cost").alias("max_cost"),
            F.min("total_tco2e").alias("min_tco2e"), F.max("total_tco2e").alias("max_tco2e"))

    @cached_property
    def scored(self) -> DataFrame:
        """Footprint with 1..10 scores and the saving of a 10% investment.

        The global bounds enter as one scalar subquery (a one-row aggregate
        evaluated once inside the plan): no cross join, no single-partition
        window, nothing through the Spark driver's Python side.
        """
        b = self.bounds.select(F.struct("min_cost", "max_cost", "min_tco2e", "max_tco2e")).scalar()
        fp = self.footprint_table
        with_bounds = fp.withColumns({f"_{k}": b[k] for k in
                                      ("min_cost", "max_cost", "min_tco2e", "max_tco2e")})
        return self._with_scores(with_bounds)

    def _with_scores(self, with_bounds: DataFrame) -> DataFrame:
        """Scores and savings of footprint rows that carry their bounds."""
        spend = budget("total_cost", "10") if self.mode.strict_green_candidates \
            else "total_cost / 10"
        return with_bounds.selectExpr(
            *[ident(c) for c in self.footprint_table.columns],
            f"{minmax_score('total_cost', '_min_cost', '_max_cost')} AS cost_score",
            f"{minmax_score('total_tco2e', '_min_tco2e', '_max_tco2e')} AS co2e_score",
            f"{spend} AS budget", f"{saved_tco2e(spend)} AS saved_tco2e")

    @cached_property
    def scorecard(self) -> DataFrame:
        """One row per matched supplier with the scorecard columns."""
        return fill_missing_usage(self.scored).select(*SCORECARD_COLUMNS)

    @cached_property
    def scorecard_by_year(self) -> DataFrame:
        """The scorecard of each survey year, scaled to that year's own bounds.

        The bounds, one row a year, are written first: Spark then knows how
        small they are and sends them to the suppliers.
        """
        fp = self.footprint_table
        bounds = materialize(fp.groupBy(F.col("survey_year").alias("_year")).agg(
            F.min("total_cost").alias("_min_cost"), F.max("total_cost").alias("_max_cost"),
            F.min("total_tco2e").alias("_min_tco2e"), F.max("total_tco2e").alias("_max_tco2e")), "year-bounds")
        scored = self._with_scores(fp.join(bounds, F.col("survey_year").eqNullSafe(F.col("_year"))))
        return fill_missing_usage(scored).select("survey_year", *SCORECARD_COLUMNS)

    def energy_by_source_columns(self) -> dict:
        """all_<source>_kwh columns over matched rows, grid and on-site together."""
        c = F.col
        g = F.coalesce(c("grid_kwh"), F.lit(0.0))

        def own(s):
            return F.coalesce(c(f"{s}_kwh"), F.lit(0.0))

        def grid_part(mix):
            return g * c(mix) / F.lit(100)
        return {
            "all_solar_kwh": own("solar") + grid_part("mix_solar"),
            "all_fossil_kwh": own("fossil") + grid_part("mix_fossil"),
            "all_hydro_kwh": grid_part("mix_hydro"),
            "all_nuclear_kwh": grid_part("mix_nuclear"),
            "all_wind_kwh": grid_part("mix_wind"),
            "all_waste_kwh": own("waste"),
        }


def inputs_from_frames(spark: SparkSession, tables: dict[str, DataFrame],
                       mode: Arithmetic = CORRECTED) -> Inputs:
    """The model over DataFrames the caller already has, keyed by table name
    (energy_surveys, country_factors, country_aliases, onsite_tariffs,
    green_potential and the seven <tech>_stats tables)."""
    return Inputs(spark, "frames", mode, tables=tables)


def compat_inputs(spark: SparkSession, folder: str) -> Inputs:
    return Inputs(spark, folder, COMPAT)


__all__ = ["Inputs", "compat_inputs", "PROFILE_COLUMNS", "SCORECARD_COLUMNS",
           "ENERGY_SOURCE_COLUMNS", "INDICATOR_COLUMNS", "MIX_COLUMNS", "GREEN_CANDIDATES",
           "FACTOR_TECHS"]
