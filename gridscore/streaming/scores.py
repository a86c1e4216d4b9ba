"""Scores that follow the stream of survey submissions.

Every score depends on the lowest and highest totals of all suppliers, so one
new extreme moves them all.  The scorecard sink therefore holds totals, not
scores: a batch writes the suppliers that reported in it, and reading works
out the bounds and the scores.

``supplier_score_changes`` tells for every month of submissions whose scores it
changed.  The stream files submissions under the month they were made in,
however late they arrive.  A supplier's totals then hold from one of its months
to the next, so bounds come from one row per pair of such months, and unchanged
suppliers take part only in months that moved the bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import utc_month
from ..functions.formulas import minmax_score
from ..operators.surveys import RECENCY, latest_per_supplier
from ..plans.inputs import FOOTPRINT_MEASURES, FOOTPRINT_TABLE_COLUMNS, GRID_STATS, SURVEY_KEY_COLUMNS, Inputs
from ..plans.model_sql import MODEL_CTES, keyed
from ..sources.scratch import fresh_folder, materialize
from ..sources.tables import table_path
from .surveys import read_survey_stream, update_current

# ---- the scorecard sink ---------------------------------------------------


def write_totals(inputs: Inputs, target: str) -> None:
    """Writes the footprint of the surveys in `inputs`, and a bare row for each
    supplier whose country has no factors, which takes it off the scorecard."""
    keys = ("supplier_id", *RECENCY)
    scored = inputs.footprint.select(*dict.fromkeys((*keys, *FOOTPRINT_TABLE_COLUMNS)), F.lit(True).alias("scored"))
    others = inputs.unmatched.select(*keys, F.lit(False).alias("scored"))
    scored.unionByName(others, allowMissingColumns=True).write.mode("overwrite").parquet(target)


def read_scorecard(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """The scorecard over every batch written to `folder`."""
    current = latest_per_supplier(spark.read.parquet(f"{folder}/totals").drop("batch"))
    return Inputs(spark, path, footprint=current.where("scored")).scorecard


def scorecard_stream(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Streams the surveys into stored totals and returns the scorecard over
    them.  With the `folder` of an earlier call it resumes there."""
    folder = folder or fresh_folder(spark, "scorecard-stream")
    update_current(spark, table_path(path, "energy_surveys"), folder,
                   lambda rows, batch_id: write_totals(Inputs(spark, path, surveys=rows),
                                                       f"{folder}/totals/batch={batch_id}"))
    return read_scorecard(spark, path, folder)


# ---- score changes by month -----------------------------------------------

BOUNDS = ("min_cost", "max_cost", "min_tco2e", "max_tco2e")


def file_by_month(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> None:
    """Copies submissions not yet seen at `source` to `folder`, by the UTC month they were made in."""
    columns = dict.fromkeys((*SURVEY_KEY_COLUMNS, *FOOTPRINT_MEASURES))
    rows = read_survey_stream(spark, source, max_files_per_trigger).selectExpr(
        *columns, f"{utc_month('submitted_at')} AS month")
    (rows.writeStream.format("parquet").partitionBy("month").option("path", f"{folder}/months")
     .option("checkpointLocation", f"{folder}/months-progress").trigger(availableNow=True).start().awaitTermination())


def totals_over_time(inputs: Inputs, by_month: DataFrame) -> DataFrame:
    """One row per supplier and month it reported in: its totals after that
    month (`cost`, `tco2e`), those before it, and its `next_month`, if any.

    Repeated and outdated submissions are combined before the window, which
    then sees at most one row per supplier and month.
    """
    newest = latest_per_supplier(by_month, ("supplier_id", "month"))
    order = ", ".join(RECENCY)
    rows = inputs.footprint_of(newest, "left").selectExpr(
        "supplier_id", "month", f"struct({order}, total_cost AS cost, total_tco2e AS tco2e) AS survey")
    months = Window.partitionBy("supplier_id").orderBy("month")
    return rows.select(
        "supplier_id", "month", F.lead("month").over(months).alias("next_month"),
        F.max("survey").over(months.rowsBetween(Window.unboundedPreceding, 0)).alias("now"),
        F.max("survey").over(months.rowsBetween(Window.unboundedPreceding, -1)).alias("was")).selectExpr(
        "supplier_id", "month", "next_month", "now.cost", "now.tco2e", "was.cost AS cost_before",
        "was.tco2e AS tco2e_before")


def monthly_bounds(totals: DataFrame) -> DataFrame:
    """The score bounds after every month, those before it, and whether they moved.

    Suppliers are first combined by the pair of months between which their
    totals hold, so that only such pairs are spread over the months between.
    """
    extremes = [F.expr(f"{b[:3]}({b[4:]}) AS {b}") for b in BOUNDS]
    last = totals.agg(F.max("month")).scalar()
    spans = totals.groupBy("month", "next_month").agg(*extremes).withColumn("last", last)
    months = spans.selectExpr(
        "explode(sequence(month, coalesce(add_months(next_month, -1), last), INTERVAL 1 MONTH)) AS month", *BOUNDS)
    bounds = months.groupBy("month").agg(*[F.expr(f"{b[:3]}({b}) AS {b}") for b in BOUNDS])
    before = "lag({0}) OVER (ORDER BY month) AS {0}_before"  # one row per calendar month
    moved = " AND ".join(f"{b} <=> {b}_before" for b in BOUNDS)
    return bounds.selectExpr("*", *[before.format(b) for b in BOUNDS]).selectExpr("*", f"NOT ({moved}) AS bounds_moved")


def score_changes(totals: DataFrame, bounds: DataFrame) -> DataFrame:
    """One row per month and supplier whose scores differ from those before the month."""
    # A calendar's worth of dates: the months in which also unchanged suppliers get new scores.
    moved = [f"DATE'{r.month}'" for r in bounds.where("bounds_moved").select("month").collect()]
    unchanged = f"filter(CAST(array({', '.join(moved)}) AS ARRAY<DATE>), m -> m > month AND (next_month IS NULL OR m < next_month))"
    own = totals.selectExpr("month AS batch_month", "supplier_id", "cost", "tco2e", "cost_before", "tco2e_before")
    others = totals.selectExpr(f"explode({unchanged}) AS batch_month", "supplier_id", "cost", "tco2e",
                               "cost AS cost_before", "tco2e AS tco2e_before")
    scores = {f"{name}_score{when}": minmax_score(f"{total}{before}", f"min_{total}{before}", f"max_{total}{before}")
              for name, total in (("cost", "cost"), ("co2e", "tco2e"))
              for when, before in (("_before", "_before"), ("_after", ""))}
    changed = " OR ".join(f"({s}_before IS NULL) != ({s}_after IS NULL) OR abs({s}_after - {s}_before) > 1e-9D"
                          for s in ("cost_score", "co2e_score"))
    rows = own.unionByName(others).join(F.broadcast(bounds.withColumnRenamed("month", "batch_month")), "batch_month")
    return rows.selectExpr("batch_month", "supplier_id", *[f"{sql} AS {name}" for name, sql in scores.items()],
                           "bounds_moved").where(changed)


def supplier_score_changes(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Whose scores each monthly batch of submissions changed, and by how much.

    The changes are written as a table by month and returned as written.  With
    the `folder` of an earlier call, only new files are read from the stream;
    late submissions then correct the months they belong to.
    """
    folder = folder or fresh_folder(spark, "score-changes")
    file_by_month(spark, table_path(path, "energy_surveys"), folder)
    inputs = Inputs(spark, path, stats=GRID_STATS)
    totals = materialize(totals_over_time(inputs, spark.read.parquet(f"{folder}/months")), "totals-over-time")
    bounds = materialize(monthly_bounds(totals), "monthly-bounds")
    changes = score_changes(totals, bounds)
    changes.write.mode("overwrite").partitionBy("batch_month").parquet(f"{folder}/changes")
    return spark.read.schema(changes.schema).parquet(f"{folder}/changes").select(*changes.columns)


# ---- result SQL (DuckDB) --------------------------------------------------

SCORECARD_STREAM_SQL = MODEL_CTES + "SELECT * FROM scorecard"
SUPPLIER_SCORE_CHANGES_SQL = MODEL_CTES + """
, months AS (SELECT DISTINCT CAST(date_trunc('month', submitted_at) AS DATE) AS month FROM energy_surveys),
states AS (
  SELECT m.month, s.* EXCLUDE (month), row_number() OVER (PARTITION BY m.month, s.supplier_id
    ORDER BY survey_year DESC, submitted_at DESC, submission_id DESC) AS newest
  FROM months m JOIN (SELECT *, date_trunc('month', submitted_at) AS month FROM energy_surveys) s ON s.month <= m.month),
totals AS (
  SELECT s.month, s.supplier_id, s.grid_kwh * c.lcoe_weight / 100 + coalesce(s.onsite_cost, 0) AS cost,
    s.grid_kwh * c.co2e_weight / 1e8 + coalesce(s.onsite_tco2e, 0) AS tco2e
  FROM """ + keyed("states") + """ s JOIN country_model c ON c.country_key = s.country_key WHERE newest = 1),
ranges AS (SELECT month, min(cost) AS c0, max(cost) AS c1, min(tco2e) AS t0, max(tco2e) AS t1 FROM totals GROUP BY month),
scores AS (
  SELECT month, supplier_id, CASE WHEN cost IS NOT NULL THEN CASE WHEN c1 = c0 THEN 1 ELSE 1 + 9 * (cost - c0) / (c1 - c0) END END AS cost,
    CASE WHEN tco2e IS NOT NULL THEN CASE WHEN t1 = t0 THEN 1 ELSE 1 + 9 * (tco2e - t0) / (t1 - t0) END END AS co2e
  FROM totals JOIN ranges USING (month)),
steps AS (
  SELECT month, lag(month) OVER (ORDER BY month) AS before, (c0, c1, t0, t1) IS DISTINCT FROM
    lag((c0, c1, t0, t1)) OVER (ORDER BY month) AND NOT (c0 IS NULL AND t0 IS NULL AND lag(c0) OVER (ORDER BY month) IS NULL
    AND lag(t0) OVER (ORDER BY month) IS NULL) AS moved
  FROM months LEFT JOIN ranges USING (month)),
pairs AS (
  SELECT s.month, a.supplier_id, NULL AS b_cost, NULL AS b_co2e, a.cost AS a_cost, a.co2e AS a_co2e, moved
  FROM steps s JOIN scores a ON a.month = s.month
  UNION ALL
  SELECT s.month, b.supplier_id, b.cost, b.co2e, NULL, NULL, moved FROM steps s JOIN scores b ON b.month = s.before),
compared AS (
  SELECT month, supplier_id, max(b_cost) AS b_cost, max(a_cost) AS a_cost, max(b_co2e) AS b_co2e, max(a_co2e) AS a_co2e, moved
  FROM pairs GROUP BY month, supplier_id, moved)
SELECT month AS batch_month, supplier_id, b_cost AS cost_score_before, a_cost AS cost_score_after,
  b_co2e AS co2e_score_before, a_co2e AS co2e_score_after, moved AS bounds_moved
FROM compared WHERE (a_cost IS NULL) <> (b_cost IS NULL) OR abs(a_cost - b_cost) > 1e-9
  OR (a_co2e IS NULL) <> (b_co2e IS NULL) OR abs(a_co2e - b_co2e) > 1e-9"""
