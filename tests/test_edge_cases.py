"""Edge cases on the six-country case: no suppliers, one supplier, shares
above 100, a zero wind share, and missing statistics in both arithmetic modes."""

import math

import pytest

from gridscore.plans import country, suppliers
from gridscore.sources.schemas import TABLE_SCHEMAS
from tests import golden


def _save(spark, folder, name, rows):
    spark.createDataFrame(rows, TABLE_SCHEMAS[name]).coalesce(1) \
        .write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


@pytest.fixture
def case(spark, tmp_path):
    folder = str(tmp_path / "case")
    golden.write_tables(spark, folder)
    return folder


def test_no_suppliers(spark, case):
    _save(spark, case, "energy_surveys", [])
    assert suppliers.supplier_scorecard(spark, case).count() == 0
    bounds = suppliers.score_bounds(spark, case).collect()
    assert len(bounds) == 1 and all(v is None for v in bounds[0])


def test_one_supplier_scores_one(spark, case):
    row = next(iter(spark.read.parquet(f"{case}/energy_surveys.parquet").limit(1).collect()))
    _save(spark, case, "energy_surveys", [tuple(row)])
    (r,) = suppliers.supplier_scorecard(spark, case).collect()
    assert r["cost_score"] == 1.0 and r["co2e_score"] == 1.0


def test_shares_above_100_are_scaled(spark, case):
    mix = {r["country_key"]: r for r in country.grid_mix(spark, case).collect()}
    china = mix["China"]
    parts = china["mix_nuclear"] + china["mix_hydro"] + china["mix_wind"] + china["mix_solar"]
    assert parts == pytest.approx(100.0) and china["mix_fossil"] == 0.0


def test_zero_wind_share(spark, case):
    rows = [(c, "1", "-", "-", "1", "1", "0" if c == "Spain" else str(w[3]))
            for c, w in golden.WIND.items()]
    _save(spark, case, "wind_stats", rows)
    prof = {r["country_key"]: r for r in country.country_profile(spark, case).collect()}
    assert prof["Spain"]["total_capacity_mw"] is None and prof["Spain"]["hydro_share"] is None
    assert prof["Spain"]["mix_hydro"] == 0.0


def test_missing_nuclear_row_in_both_modes(spark, case):
    rows = [(c, "1", "1", str(n[0]), "1", "1", str(n[1]))
            for c, n in golden.NUCLEAR.items() if c != "Germany"]
    _save(spark, case, "nuclear_stats", rows)
    german = 12408579
    corrected = {r["supplier_id"]: r for r in suppliers.supplier_scorecard(spark, case).collect()}
    compat = {r["supplier_id"]: r for r in
              suppliers.supplier_scorecard_compat(spark, case).collect()}
    assert corrected[german]["nuclear_indicator"] == -1
    assert corrected[german]["grid_tco2e"] is not None and math.isfinite(corrected[german]["grid_tco2e"])
    assert compat[german]["nuclear_indicator"] is None
    assert compat[german]["grid_tco2e"] is None
