"""Rankings and summaries of the scored suppliers.

Ranks are computed without funnelling suppliers into one task (see
``operators.ranking``); summaries are map-side-combined aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import utc_month
from ..operators.ranking import lowest_k_per_group, overall_rank, running_totals
from ..sources.scratch import materialize
from .inputs import FOOTPRINT_MEASURES, GRID_STATS, Inputs
from .model_sql import MODEL_CTES

# Percentiles reported for the score distributions.
SCORE_PERCENTILES = (0.1, 0.25, 0.5, 0.75, 0.9)
# Their ranks are off by at most one in so many rows.
QUANTILE_ACCURACY = 10_000


def rank_suppliers(spark: SparkSession, path: str) -> DataFrame:
    """Every matched supplier ranked on total emissions and on total cost,
    lowest first; equal totals share a rank, null totals get none."""
    footprint = Inputs(spark, path, stats=GRID_STATS, measures=FOOTPRINT_MEASURES).footprint
    totals = materialize(footprint.select("supplier_id", "total_tco2e", "total_cost"), "totals")
    ranked = overall_rank(overall_rank(totals, "total_tco2e", "co2e_rank"), "total_cost", "cost_rank")
    return ranked.select("supplier_id", "total_tco2e", "co2e_rank", "total_cost", "cost_rank")


def rank_suppliers_by_country(spark: SparkSession, path: str, k: int = 3) -> DataFrame:
    """The k lowest-emitting matched suppliers of each country, ties included."""
    footprint = Inputs(spark, path, stats=GRID_STATS, measures=FOOTPRINT_MEASURES).footprint
    fp = materialize(footprint.select("country_key", "supplier_id", "total_tco2e"), "totals")
    top = lowest_k_per_group(fp, "country_key", "total_tco2e", k, "country_rank")
    return top.select("country_key", "supplier_id", "total_tco2e", "country_rank")


def country_emission_summary(spark: SparkSession, path: str) -> DataFrame:
    """Scorecard sums per country plus one grand-total row (null country)."""
    scored = Inputs(spark, path, stats=GRID_STATS, measures=FOOTPRINT_MEASURES).scored
    sums = ("grid_kwh", "total_tco2e", "total_cost", "co2e_score")
    countries = scored.groupBy("country_key").agg(
        F.count(F.lit(1)).alias("n_suppliers"), F.count("co2e_score").alias("n_scores"),
        *[F.sum(c).alias(c) for c in sums])
    # An aggregate without keys has its row even if there are no suppliers.
    total = countries.agg(F.coalesce(F.sum("n_suppliers"), F.lit(0)).alias("n_suppliers"),
                          F.sum("n_scores").alias("n_scores"), *[F.sum(c).alias(c) for c in sums])
    rows = countries.unionByName(total.withColumn("country_key", F.lit(None).cast("string")))
    return rows.select("country_key", "n_suppliers", *sums[:-1],
                       F.expr("try_divide(co2e_score, n_scores)").alias("mean_co2e_score"))


def score_percentiles_approx(spark: SparkSession, path: str) -> DataFrame:
    """Approximate percentiles of emission and cost scores; every value is
    an actual score, within 1/10000 of n in rank."""
    scored = Inputs(spark, path, stats=GRID_STATS, measures=FOOTPRINT_MEASURES).scored
    probs = list(SCORE_PERCENTILES)
    one = scored.agg(*[F.percentile_approx(m, probs, QUANTILE_ACCURACY).alias(m)
                       for m in ("co2e_score", "cost_score")])
    entries = [F.struct(F.lit(m).alias("measure"), F.lit(p).alias("p"), F.col(m)[i].alias("value"))
               for m in ("co2e_score", "cost_score") for i, p in enumerate(probs)]
    return one.select(F.inline(F.array(*entries)))


def approx_distinct_suppliers_by_country(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct suppliers per country key (HyperLogLog++, 1%
    relative standard deviation), from all submissions."""
    inputs = Inputs(spark, path)
    keyed = inputs.keyed(inputs.surveys.select("supplier_id", "country"), large=True)
    return keyed.groupBy("country_key").agg(
        F.approx_count_distinct("supplier_id", rsd=0.01).alias("n_suppliers"))


def with_peers(suppliers: DataFrame) -> DataFrame:
    """(`supplier_id`, `total_kwh`, `total_tco2e`) rows with the number of suppliers
    that use from half to double as much energy, and their emissions per kWh.

    Running totals by usage answer this without comparing suppliers: those up
    to double a usage, less those below half of it.  Suppliers without
    emissions or usage have no peers and are nobody's.
    """
    emitting = "total_tco2e IS NOT NULL AND total_kwh > 0"
    sizes = suppliers.where(emitting).groupBy("total_kwh").agg(
        F.count("*").alias("n"), F.sum("total_tco2e").alias("tco2e"), F.expr("total_kwh * count(*) AS kwh"))
    # At equal usage, what lies below half of it is asked before, and what goes up to double of it after.
    events = sizes.selectExpr("""inline(array(
        struct(total_kwh AS at, 1 AS turn, n, tco2e, kwh, CAST(NULL AS DOUBLE) AS asked),
        struct(total_kwh / 2 AS at, 0 AS turn, 0L AS n, 0.0D AS tco2e, 0.0D AS kwh, total_kwh AS asked),
        struct(total_kwh * 2 AS at, 2 AS turn, 0L AS n, 0.0D AS tco2e, 0.0D AS kwh, total_kwh AS asked)))""")
    answers = running_totals(events, ["at", "turn"], ["n", "tco2e", "kwh"]).where("asked IS NOT NULL").groupBy("asked").agg(
        *[F.expr(f"sum(IF(turn = 2, before_{c}, -before_{c})) AS {c}") for c in ("n", "tco2e", "kwh")])
    known = suppliers.where(emitting).join(answers, F.col("total_kwh") == F.col("asked")).selectExpr(
        "supplier_id", "total_kwh", "total_tco2e * 1e6D / total_kwh AS g_per_kwh", "n AS n_peers", "tco2e * 1e6D / kwh AS peer_g_per_kwh")
    others = suppliers.where(f"NOT coalesce({emitting}, false)").selectExpr(
        "supplier_id", "total_kwh", "CAST(NULL AS DOUBLE) AS g_per_kwh", "0L AS n_peers", "CAST(NULL AS DOUBLE) AS peer_g_per_kwh")
    return known.unionByName(others)


def peer_comparison(spark: SparkSession, path: str) -> DataFrame:
    """Each matched supplier's emissions per kWh beside those of all suppliers of similar size."""
    usage = ("grid_kwh", "waste_kwh", "solar_kwh", "fossil_kwh")
    footprint = Inputs(spark, path, stats=GRID_STATS, measures=(*FOOTPRINT_MEASURES, *usage)).footprint
    total = " + ".join(f"coalesce({c}, 0.0D)" for c in usage)
    return with_peers(materialize(footprint.selectExpr("supplier_id", f"{total} AS total_kwh", "total_tco2e"), "totals"))


PERIOD_MEASURES = ("total_tco2e", "total_cost")
# Size of the monthly sketches.  Their ranks are off by some 0.15 percent, far from the one percent allowed.
SKETCH_SIZE = 2000


def monthly_sketches(footprints: DataFrame) -> DataFrame:
    """One quantile sketch (KLL) and exact count per `month` and measure."""
    per_month = footprints.groupBy("month").agg(*[F.expr(sql) for m in PERIOD_MEASURES for sql in (
        f"count({m}) AS n_{m}", f"kll_sketch_agg_double({m}, {SKETCH_SIZE}) AS s_{m}")])
    entries = ", ".join(f"struct('{m}' AS measure, n_{m} AS n, s_{m} AS sketch)" for m in PERIOD_MEASURES)
    return per_month.selectExpr("month", f"inline(array({entries}))")


def percentiles_of_periods(sketches: DataFrame) -> DataFrame:
    """Percentiles for every run of months, from the monthly sketches alone."""
    months = sketches.select("month").distinct()
    periods = months.selectExpr("month AS first_month").join(months.selectExpr("month AS last_month"), F.expr("first_month <= last_month"))
    merged = periods.join(sketches, F.expr("month BETWEEN first_month AND last_month")).groupBy(
        "first_month", "last_month", "measure").agg(
        F.sum("n").alias("n"), F.expr(f"kll_merge_agg_double(sketch, {SKETCH_SIZE}) AS sketch"))
    values = ", ".join(f"struct({p}D AS p, CASE WHEN n > 0 THEN kll_sketch_get_quantile_double(sketch, {p}D) END AS value)"
                       for p in SCORE_PERCENTILES)
    return merged.selectExpr("first_month", "last_month", "measure", "n", f"inline(array({values}))").select(
        "first_month", "last_month", "measure", "p", "n", "value")


def footprint_percentiles_by_period(spark: SparkSession, path: str) -> DataFrame:
    """Typical and extreme footprints of the surveys of any run of months.

    One sketch per month is stored, and every period is answered by merging
    those of its months, without the surveys.
    """
    inputs = Inputs(spark, path, stats=GRID_STATS)
    rows = inputs.surveys.select("supplier_id", "submission_id", "submitted_at", "country", *FOOTPRINT_MEASURES).distinct()
    footprints = inputs.footprint_of(rows).selectExpr(f"{utc_month('submitted_at')} AS month", *PERIOD_MEASURES)
    return percentiles_of_periods(materialize(monthly_sketches(footprints), "monthly-sketches"))


# ---- result SQL (DuckDB, over the input tables as views) ---------------

RANK_SUPPLIERS_SQL = MODEL_CTES + (
    "SELECT supplier_id, total_tco2e, "
    "CASE WHEN total_tco2e IS NOT NULL THEN rank() OVER (PARTITION BY total_tco2e IS NULL "
    "ORDER BY total_tco2e) END AS co2e_rank, total_cost, "
    "CASE WHEN total_cost IS NOT NULL THEN rank() OVER (PARTITION BY total_cost IS NULL "
    "ORDER BY total_cost) END AS cost_rank FROM footprint")
RANK_SUPPLIERS_BY_COUNTRY_SQL = MODEL_CTES + (
    "SELECT country_key, supplier_id, total_tco2e, country_rank FROM ("
    "SELECT country_key, supplier_id, total_tco2e, rank() OVER (PARTITION BY country_key "
    "ORDER BY total_tco2e) AS country_rank FROM footprint WHERE total_tco2e IS NOT NULL) "
    "WHERE country_rank <= 3")
COUNTRY_EMISSION_SUMMARY_SQL = MODEL_CTES + (
    "SELECT country_key, count(*) AS n_suppliers, sum(grid_kwh) AS grid_kwh, "
    "sum(total_tco2e) AS total_tco2e, sum(total_cost) AS total_cost, "
    "avg(co2e_score) AS mean_co2e_score FROM scored GROUP BY ROLLUP (country_key)")
PEER_COMPARISON_SQL = MODEL_CTES + (
    ", sized AS (SELECT supplier_id, total_tco2e, coalesce(grid_kwh, 0) + coalesce(waste_kwh, 0) + coalesce(solar_kwh, 0) "
    "+ coalesce(fossil_kwh, 0) AS total_kwh FROM footprint), "
    "emitting AS (SELECT * FROM sized WHERE total_tco2e IS NOT NULL AND total_kwh > 0) "
    "SELECT s.supplier_id, any_value(s.total_kwh) AS total_kwh, CASE WHEN any_value(s.total_kwh) > 0 THEN any_value(s.total_tco2e) * 1e6 "
    "/ any_value(s.total_kwh) END AS g_per_kwh, count(p.supplier_id) AS n_peers, sum(p.total_tco2e) * 1e6 / sum(p.total_kwh) "
    "AS peer_g_per_kwh FROM sized s LEFT JOIN emitting p ON s.total_tco2e IS NOT NULL AND s.total_kwh > 0 "
    "AND p.total_kwh BETWEEN s.total_kwh / 2 AND s.total_kwh * 2 GROUP BY s.supplier_id")
