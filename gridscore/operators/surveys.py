"""Survey operators: merging submissions, validation and on-site figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.sql import ident
from ..sources.schemas import ONSITE_SOURCES, SURVEY_MEASURES

# Newest wins: greatest survey year, then latest submission time, then
# greatest submission id.
RECENCY = ("survey_year", "submitted_at", "submission_id")

# Per-source on-site emission factors implied by every survey, g CO2e/kWh.
ONSITE_G_PER_KWH = {"waste": 80.0, "solar": 48.0, "fossil": 1100.0}

# Consistency checks: reported column, its parts, tolerance.
CONSISTENCY_CHECKS = (
    ("total_kwh", ("grid_kwh", "waste_kwh", "solar_kwh", "fossil_kwh"), 0.5),
    ("onsite_tco2e", ("waste_tco2e", "solar_tco2e", "fossil_tco2e"), 0.0015),
    ("onsite_cost", ("waste_cost", "solar_cost", "fossil_cost"), 0.015),
)


def _sum_nulls_zero(cols) -> Column:
    parts = [F.coalesce(F.col(c), F.lit(0.0)) for c in cols]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def latest_per_supplier(surveys: DataFrame, keys: tuple[str, ...] = ("supplier_id",)) -> DataFrame:
    """One row per supplier_id (or other `keys`): the newest submission by RECENCY.

    A max over a struct led by the recency fields is an ordinary aggregate:
    Spark combines it map-side, so a supplier with many submissions (or many
    copies of one) sends one row per partition through the shuffle.  Arrival
    order does not matter, and applying the same rows twice changes nothing.
    """
    recency = [c for c in RECENCY if c not in keys]
    rest = [c for c in surveys.columns if c not in RECENCY and c not in keys]
    fields = ", ".join(ident(c) for c in (*recency, *rest))
    merged = surveys.groupBy(*keys).agg(F.expr(f"max(struct({fields})) AS _latest"))
    return merged.selectExpr(*[ident(c) if c in keys else f"_latest.{ident(c)} AS {ident(c)}"
                               for c in surveys.columns])


def first_negative_measure(measures=SURVEY_MEASURES) -> Column:
    """struct(reason, value) of the first measure below zero, or null."""
    branches = None
    for m in measures:
        hit = F.struct(F.lit(m).alias("reason"), F.col(m).alias("value"))
        branches = F.when(F.col(m) < 0, hit) if branches is None else branches.when(F.col(m) < 0, hit)
    return branches


def split_rejected(distinct_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined) rows: a row is rejected when any measure is
    below zero (null is not an error).  Quarantined rows carry reason and value."""
    flagged = distinct_rows.withColumn("_bad", first_negative_measure())
    accepted = flagged.where(F.col("_bad").isNull()).drop("_bad")
    quarantined = flagged.where(F.col("_bad").isNotNull()).select(
        "submission_id", "supplier_id", F.col("_bad.reason").alias("reason"),
        F.col("_bad.value").alias("value"))
    return accepted, quarantined


def consistency_failures(distinct_rows: DataFrame) -> DataFrame:
    """Every failed total check, one row per submission and check.

    Parts count null as 0.  A check fails when the reported value is null or
    differs from the sum of its parts by more than the tolerance.  The cost
    check runs only when one of the four cost columns is filled.
    """
    checks = []
    for name, parts, tol in CONSISTENCY_CHECKS:
        computed = _sum_nulls_zero(parts)
        reported = F.col(name)
        failed = reported.isNull() | (F.abs(reported - computed) > tol)
        if name == "onsite_cost":
            runs = (F.col(name).isNotNull() | F.col(parts[0]).isNotNull()
                    | F.col(parts[1]).isNotNull() | F.col(parts[2]).isNotNull())
            failed = runs & failed
        checks.append(F.when(failed, F.struct(F.lit(name).alias("check_name"),
                                              reported.alias("reported"),
                                              computed.alias("computed"))))
    return (distinct_rows
            .select("submission_id", "supplier_id", F.explode(F.array(*checks)).alias("c"))
            .where(F.col("c").isNotNull())
            .select("submission_id", "supplier_id", "c.check_name", "c.reported", "c.computed"))


def source_usage(distinct_rows: DataFrame) -> DataFrame:
    """(country_key, source, kwh, cost) for every on-site source of every row."""
    entries = F.array(*[F.struct(F.lit(s).alias("source"), F.col(f"{s}_kwh").alias("kwh"),
                                 F.col(f"{s}_cost").alias("cost")) for s in ONSITE_SOURCES])
    return distinct_rows.select("country_key", F.inline(entries))


def implied_tariffs(distinct_keyed: DataFrame) -> DataFrame:
    """Tariff per country key and source: sum of cost / sum of kWh over rows
    with kWh > 0 and a cost that is present and not negative."""
    usable = source_usage(distinct_keyed).where(
        F.col("country_key").isNotNull() & (F.col("kwh") > 0)
        & F.col("cost").isNotNull() & (F.col("cost") >= 0))
    return (usable.groupBy("country_key", "source")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 (F.sum("cost") / F.sum("kwh")).alias("tariff")))


def onsite_emissions(current: DataFrame) -> DataFrame:
    """On-site tonnes recomputed from kWh with fixed per-source factors."""
    cols = {f"{s}_tco2e": F.coalesce(F.col(f"{s}_kwh"), F.lit(0.0)) * F.lit(g) / F.lit(1e6)
            for s, g in ONSITE_G_PER_KWH.items()}
    out = current.select("supplier_id", *[v.alias(k) for k, v in cols.items()])
    return out.withColumn("onsite_tco2e", F.col("waste_tco2e") + F.col("solar_tco2e")
                          + F.col("fossil_tco2e"))


def onsite_costs(current_with_tariffs: DataFrame) -> DataFrame:
    """On-site cost per source: kWh x tariff when kWh is neither null nor 0
    (null when the tariff is null); onsite_cost sums them with null as 0."""
    cols = []
    for s in ONSITE_SOURCES:
        kwh, tariff = F.col(f"{s}_kwh"), F.col(f"{s}_tariff")
        cols.append(F.when(kwh.isNotNull() & (kwh != 0), kwh * tariff).alias(f"{s}_cost"))
    out = current_with_tariffs.select("supplier_id", *cols)
    return out.withColumn("onsite_cost", _sum_nulls_zero([f"{s}_cost" for s in ONSITE_SOURCES]))


def total_energy(current: DataFrame) -> DataFrame:
    """Grid plus on-site kWh, each null counted as 0."""
    return current.select("supplier_id", _sum_nulls_zero(
        ["grid_kwh", "waste_kwh", "solar_kwh", "fossil_kwh"]).alias("total_kwh"))


def fill_missing_usage(current: DataFrame) -> DataFrame:
    """Blank on-site kWh becomes 0; grid kWh and costs stay as they are."""
    filled = {f"{s}_kwh": F.coalesce(F.col(f"{s}_kwh"), F.lit(0.0)) for s in ONSITE_SOURCES}
    return current.withColumns(filled)

