"""The scorecard against the original job's saved results (compat mode) and
against the corrected arithmetic worked by hand (default mode)."""

import math

import pytest

from gridscore.plans import country, suppliers
from tests import golden


@pytest.fixture(scope="module")
def golden_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    golden.write_tables(spark, folder)
    return folder


def test_country_indicators_and_capacity(spark, golden_folder):
    rows = {r["country_key"]: r for r in country.country_profile(spark, golden_folder).collect()}
    assert set(rows) == set(golden.COUNTRIES)
    names = ("solar_indicator", "wind_indicator", "hydro_indicator", "geo_indicator",
             "nuclear_indicator", "waste_indicator", "gas_indicator")
    for c, expected in golden.COUNTRY_EXPECTED.items():
        assert tuple(rows[c][n] for n in names) == expected[:7], c
        assert math.isclose(rows[c]["total_capacity_mw"], expected[7], rel_tol=1e-8)
        assert math.isclose(rows[c]["hydro_share"], expected[8], rel_tol=1e-8)


def test_compat_mode_reproduces_saved_results(spark, golden_folder):
    rows = {r["supplier_id"]: r
            for r in suppliers.supplier_scorecard_compat(spark, golden_folder).collect()}
    assert set(rows) == set(golden.COMPAT_EXPECTED)
    for sid, expected in golden.COMPAT_EXPECTED.items():
        for col, value in zip(golden.COMPAT_COLUMNS, expected):
            assert math.isclose(rows[sid][col], value, rel_tol=1e-7, abs_tol=1e-9), (sid, col)


def test_corrected_mode_matches_hand_arithmetic(spark, golden_folder):
    rows = {r["supplier_id"]: r
            for r in suppliers.supplier_scorecard(spark, golden_folder).collect()}
    assert set(rows) == set(golden.CORRECTED_EXPECTED)
    for sid, (tco2e, cost, cost_score, co2e_score, tech, saved) in golden.CORRECTED_EXPECTED.items():
        r = rows[sid]
        assert r["best_tech"] == tech
        for col, value in (("total_tco2e", tco2e), ("total_cost", cost),
                           ("cost_score", cost_score), ("co2e_score", co2e_score),
                           ("saved_tco2e", saved)):
            assert abs(r[col] - value) < 1e-4, (sid, col, r[col], value)
