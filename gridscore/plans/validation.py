"""Survey loading and validation: quarantine, de-duplication, consistency
checks, implied tariffs and country spellings that resolve to nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import surveys as ops
from ..operators.joins import maybe_broadcast
from ..sources.schemas import ENERGY_SURVEYS, SURVEY_CSV_COLUMNS
from ..sources.scratch import fresh_folder
from ..sources.tables import read_table
from ..sources.text import read_uploaded_surveys
from .inputs import Inputs
from .model_sql import MODEL_CTES, keyed


def distinct_surveys(inputs: Inputs) -> DataFrame:
    """Survey rows with exact repeats counted once (map-side combined)."""
    return inputs.surveys.distinct()


def survey_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Distinct survey rows rejected because a measure is negative, with the
    first offending column and its value."""
    return ops.split_rejected(distinct_surveys(Inputs(spark, path)))[1]


def ingest_surveys(surveys: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Writes the clean survey table and the quarantine table.

    Repeated rows are dropped; rows with a negative measure go to the
    quarantine with a reason, never to the clean table.
    """
    accepted, quarantined = ops.split_rejected(surveys.distinct())
    accepted.write.mode("overwrite").parquet(clean_path)
    quarantined.write.mode("overwrite").parquet(quarantine_path)


def survey_ingest(spark: SparkSession, path: str) -> DataFrame:
    """Loads the submissions with a fixed schema, quarantines rows with
    negative measures, drops repeats, writes the clean survey table to the
    shared folder and returns it as read back."""
    inputs = Inputs(spark, path)
    out = fresh_folder(spark, "survey-ingest")
    ingest_surveys(inputs.surveys, f"{out}/clean", f"{out}/quarantine")
    return spark.read.schema(ENERGY_SURVEYS).parquet(f"{out}/clean")


def load_uploads(files: DataFrame, folder: str) -> DataFrame:
    """Writes the records of uploaded files to `folder` and returns them as read back:
    survey rows under `rejected=false`, malformed records with their text under `rejected=true`."""
    loaded = read_uploaded_surveys(files)
    loaded.write.partitionBy("rejected").parquet(folder)
    return files.sparkSession.read.schema(loaded.schema).parquet(folder).select(
        "upload_id", "place", "rejected", "record", *SURVEY_CSV_COLUMNS)


def load_survey_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Loads the uploaded survey files of both layouts into typed rows, and
    sets malformed records aside with their text."""
    files = read_table(spark, path, "survey_uploads").select("upload_id", "file_format", "content")
    return load_uploads(files, fresh_folder(spark, "uploads")).drop("place", "record")


def survey_consistency_check(spark: SparkSession, path: str) -> DataFrame:
    """Every failed check of a reported total against the sum of its parts."""
    return ops.consistency_failures(distinct_surveys(Inputs(spark, path)))


def implied_tariffs(spark: SparkSession, path: str) -> DataFrame:
    """On-site tariff per country key and source implied by reported costs."""
    inputs = Inputs(spark, path, stats=())
    # Copies share their submission id, so distinct over the id and the
    # columns used equals distinct over whole rows, and the scan reads less.
    used = ["submission_id", "country"] + [f"{s}_{k}" for s in ("waste", "solar", "fossil")
                                           for k in ("kwh", "cost")]
    rows = inputs.surveys.select(*used).distinct()
    return ops.implied_tariffs(inputs.keyed(rows, large=True))


def unresolved_country_spellings(spark: SparkSession, path: str) -> DataFrame:
    """Raw survey spellings whose key has no factors row, with how many
    submissions and suppliers use each."""
    inputs = Inputs(spark, path, stats=())
    keyed = inputs.keyed(inputs.surveys.select("country", "submission_id", "supplier_id"),
                         large=True)
    keys = maybe_broadcast(inputs.country_values.select("country_key"), inputs.small_tables_fit)
    unresolved = keyed.join(keys, "country_key", "left_anti")
    return unresolved.groupBy("country", "country_key").agg(
        F.count_distinct("submission_id").alias("n_rows"),
        F.count_distinct("supplier_id").alias("n_suppliers"))


# ---- result SQL (DuckDB, over the input tables as views) ---------------

_MEASURES = ("total_kwh", "grid_kwh", "waste_kwh", "solar_kwh", "fossil_kwh", "waste_tco2e",
             "solar_tco2e", "fossil_tco2e", "onsite_tco2e", "waste_cost", "solar_cost",
             "fossil_cost", "onsite_cost")
_FIRST_NEGATIVE = "CASE " + " ".join(f"WHEN {m} < 0 THEN '{m}'" for m in _MEASURES) + " END"
_FIRST_NEGATIVE_VALUE = "CASE " + " ".join(f"WHEN {m} < 0 THEN {m}" for m in _MEASURES) + " END"
SURVEY_QUARANTINE_SQL = (
    f"SELECT submission_id, supplier_id, {_FIRST_NEGATIVE} AS reason, "
    f"{_FIRST_NEGATIVE_VALUE} AS value FROM (SELECT DISTINCT * FROM energy_surveys) "
    f"WHERE {_FIRST_NEGATIVE} IS NOT NULL")
SURVEY_INGEST_SQL = (
    f"SELECT * FROM (SELECT DISTINCT * FROM energy_surveys) WHERE {_FIRST_NEGATIVE} IS NULL")
SURVEY_CONSISTENCY_CHECK_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM energy_surveys), c AS ("
    "SELECT submission_id, supplier_id, 'total_kwh' AS check_name, total_kwh AS reported, "
    "coalesce(grid_kwh, 0) + coalesce(waste_kwh, 0) + coalesce(solar_kwh, 0) "
    "+ coalesce(fossil_kwh, 0) AS computed, 0.5 AS tol, true AS runs FROM d UNION ALL "
    "SELECT submission_id, supplier_id, 'onsite_tco2e', onsite_tco2e, coalesce(waste_tco2e, 0) "
    "+ coalesce(solar_tco2e, 0) + coalesce(fossil_tco2e, 0), 0.0015, true FROM d UNION ALL "
    "SELECT submission_id, supplier_id, 'onsite_cost', onsite_cost, coalesce(waste_cost, 0) "
    "+ coalesce(solar_cost, 0) + coalesce(fossil_cost, 0), 0.015, "
    "onsite_cost IS NOT NULL OR waste_cost IS NOT NULL OR solar_cost IS NOT NULL "
    "OR fossil_cost IS NOT NULL FROM d) "
    "SELECT submission_id, supplier_id, check_name, reported, computed FROM c "
    "WHERE runs AND (reported IS NULL OR abs(reported - computed) > tol)")
IMPLIED_TARIFFS_SQL = (
    f"WITH d AS (SELECT * FROM {keyed('(SELECT DISTINCT * FROM energy_surveys)')}), u AS ("
    + " UNION ALL ".join(f"SELECT country_key, '{s}' AS source, {s}_kwh AS kwh, {s}_cost AS cost "
                         f"FROM d" for s in ("waste", "solar", "fossil"))
    + ") SELECT country_key, source, count(*) AS n_rows, sum(cost) / sum(kwh) AS tariff FROM u "
    "WHERE country_key IS NOT NULL AND kwh > 0 AND cost IS NOT NULL AND cost >= 0 "
    "GROUP BY country_key, source")
UNRESOLVED_COUNTRY_SPELLINGS_SQL = MODEL_CTES + (
    "SELECT country, country_key, count(DISTINCT submission_id) AS n_rows, "
    f"count(DISTINCT supplier_id) AS n_suppliers FROM {keyed('energy_surveys')} s "
    "WHERE country_key IS NULL OR country_key NOT IN (SELECT country_key FROM scope) "
    "GROUP BY country, country_key")
