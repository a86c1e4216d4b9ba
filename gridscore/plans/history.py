"""Suppliers over time: the periods in which each survey was the current one,
uploads compared with them, and the scorecard brought up to date with uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import utc_month
from ..operators.surveys import RECENCY
from ..sources.schemas import SURVEY_COLUMNS
from ..sources.scratch import fresh_folder, materialize
from ..sources.tables import read_table
from .inputs import FOOTPRINT_MEASURES, GRID_AND_GREEN_STATS, Inputs
from .model_sql import keyed
from .validation import load_uploads


def survey_periods(surveys: DataFrame) -> DataFrame:
    """Each survey that was ever its supplier's current one, with `valid_from`
    (inclusive) and `valid_to` (exclusive, null if it still is).

    Copies, and submissions of the same moment but the newest, are combined
    before anything is sorted.  A survey starts a period if none submitted
    before it is newer.
    """
    others = [c for c in surveys.columns if c not in ("supplier_id", *RECENCY)]
    fields = ", ".join((*RECENCY, *others))
    at_once = surveys.groupBy("supplier_id", "submitted_at").agg(F.expr(f"max(struct({fields})) AS survey"))
    time = Window.partitionBy("supplier_id").orderBy("submitted_at")
    order = "struct({})".format(", ".join(f"survey.{c}" for c in RECENCY))
    newest = at_once.withColumn("order", F.expr(order)).withColumn(
        "newest", F.max("order").over(time.rowsBetween(Window.unboundedPreceding, 0)))
    return newest.where("order = newest").select("supplier_id", "survey", "submitted_at").select(
        *[F.col(c if c == "supplier_id" else f"survey.{c}").alias(c) for c in surveys.columns],
        F.col("submitted_at").alias("valid_from"), F.lead("submitted_at").over(time).alias("valid_to"))


def supplier_periods(spark: SparkSession, path: str) -> DataFrame:
    """Every supplier's surveys with the period in which each was the current
    one, so that any past state can be looked up.  The periods are written to
    the shared folder and returned as written."""
    inputs = Inputs(spark, path, stats=())
    periods = inputs.keyed(survey_periods(inputs.surveys), large=True)
    return materialize(periods.select(*SURVEY_COLUMNS, "country_key", "valid_from", "valid_to"), "supplier-periods")


def uploaded_records(spark: SparkSession, path: str) -> DataFrame:
    """The accepted records of all uploaded files, with `uploaded_at`; rejected ones are set aside with their text."""
    files = read_table(spark, path, "survey_uploads")
    loaded = load_uploads(files.select("upload_id", "file_format", "content"), fresh_folder(spark, "uploads"))
    return loaded.where("NOT rejected").join(files.select("upload_id", "uploaded_at"), "upload_id")


def uploads_against_history(spark: SparkSession, path: str) -> DataFrame:
    """Each uploaded record beside the survey that was its supplier's current one
    when the file arrived, to spot implausible jumps and moves."""
    inputs = Inputs(spark, path, stats=())
    records = inputs.keyed(uploaded_records(spark, path).select("upload_id", "uploaded_at", "supplier_id", "country", "grid_kwh"),
                           large=True)
    narrow = inputs.surveys.select("supplier_id", *RECENCY, "country", "grid_kwh")
    known = inputs.keyed(survey_periods(narrow), large=True).selectExpr(
        "supplier_id AS known_supplier", "submission_id", "grid_kwh AS known_grid_kwh", "country_key AS known_key",
        "valid_from", "valid_to")
    then = F.expr("supplier_id = known_supplier AND valid_from <= uploaded_at AND (valid_to IS NULL OR uploaded_at < valid_to)")
    return records.join(known, then, "left").selectExpr(
        "upload_id", "supplier_id", "grid_kwh", "submission_id", "known_grid_kwh",
        "CASE WHEN known_grid_kwh != 0 THEN grid_kwh / known_grid_kwh END AS usage_ratio",
        "country_key != known_key AS country_changed")


def merged_surveys(records: DataFrame, surveys: DataFrame) -> DataFrame:
    """Each supplier's current survey from both uploaded records and the survey table.

    A record counts as submitted when its file arrived and describes the
    calendar year before (UTC).  Of equal times, a record beats a survey, a
    greater upload or submission number a smaller one, and a later record of a
    file an earlier one.  Copies change nothing.
    """
    columns = ("country", *FOOTPRINT_MEASURES)
    both = records.selectExpr("supplier_id", f"year({utc_month('uploaded_at')}) - 1 AS survey_year", "uploaded_at AS submitted_at",
                              "upload_id AS submission_id", "place", "true AS uploaded", *columns).unionByName(
        surveys.selectExpr("supplier_id", *RECENCY, "0 AS place", "false AS uploaded", *columns))
    order = "survey_year, submitted_at, uploaded, submission_id, place"
    return both.groupBy("supplier_id").agg(F.expr(f"max(struct({order}, {', '.join(columns)})) AS s")).selectExpr(
        "supplier_id", "s.survey_year", "s.submitted_at", "s.submission_id", "s.uploaded",
        "CASE WHEN s.uploaded THEN s.submission_id END AS upload_id", *[f"s.{c}" for c in columns])


def refresh_scorecard(spark: SparkSession, path: str) -> DataFrame:
    """Brings the uploaded files into the survey data and scores every supplier anew.

    The merged current surveys and the scorecard are written to the shared
    folder, and rejected records with their text.
    """
    inputs = Inputs(spark, path, stats=GRID_AND_GREEN_STATS)
    current = materialize(merged_surveys(uploaded_records(spark, path), inputs.surveys), "merged-surveys")
    footprint = materialize(inputs.footprint_of(current), "footprint")
    scored = Inputs(spark, path, footprint=footprint).scored
    return materialize(scored.select("supplier_id", "upload_id", "country_key", "total_tco2e", "total_cost",
                                     "cost_score", "co2e_score", "best_tech", "saved_tco2e"), "scorecard")


# ---- result SQL (DuckDB, over the input tables as views) ---------------

SUPPLIER_PERIODS_SQL = f"""
WITH moments AS (SELECT DISTINCT supplier_id, submitted_at AS moment FROM energy_surveys),
then_current AS (
  SELECT moment, s.*, row_number() OVER (PARTITION BY s.supplier_id, moment
    ORDER BY survey_year DESC, submitted_at DESC, submission_id DESC) AS newest
  FROM moments m JOIN energy_surveys s ON s.supplier_id = m.supplier_id AND s.submitted_at <= m.moment),
periods AS (
  SELECT * EXCLUDE (moment, newest), min(moment) AS valid_from FROM then_current WHERE newest = 1 GROUP BY ALL)
SELECT {', '.join(SURVEY_COLUMNS)}, country_key, valid_from,
  lead(valid_from) OVER (PARTITION BY supplier_id ORDER BY valid_from) AS valid_to
FROM {keyed('periods')}"""
