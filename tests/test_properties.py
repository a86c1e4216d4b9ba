"""Laws the results must obey, and checks of the approximate jobs against
exact answers computed in DuckDB."""

import pytest

from gridscore.plans import country, planning, reports, suppliers
from tests.helpers import duck_views
from gridscore.plans.model_sql import MODEL_CTES


def test_scores_lie_in_range_and_follow_totals(spark, folders):
    rows = suppliers.supplier_scorecard(spark, folders["odd"]).collect()
    scored = [r for r in rows if r["co2e_score"] is not None]
    assert scored and all(1 - 1e-9 <= r["co2e_score"] <= 10 + 1e-9 for r in scored)
    ordered = sorted(scored, key=lambda r: r["total_tco2e"])
    assert ordered[0]["co2e_score"] == pytest.approx(1.0)
    assert ordered[-1]["co2e_score"] == pytest.approx(10.0)
    assert all(a["co2e_score"] <= b["co2e_score"] + 1e-12 for a, b in zip(ordered, ordered[1:]))


def test_grid_mix_sums_to_100(spark, folders):
    for r in country.grid_mix(spark, folders["odd"]).collect():
        total = r["mix_nuclear"] + r["mix_hydro"] + r["mix_wind"] + r["mix_solar"]
        if total >= 0:
            assert total + r["mix_fossil"] == pytest.approx(100.0)


def test_allocations_meet_demand(spark, folders):
    demand = {r["supplier_id"]: r["grid_kwh"] for r in suppliers.current_surveys(spark, folders["odd"]).collect()}
    by_supplier = {}
    for r in planning.cheapest_mix(spark, folders["odd"]).collect():
        by_supplier.setdefault(r["supplier_id"], []).append(r)
    assert by_supplier
    for sid, allocs in by_supplier.items():
        [unmet] = {a["unmet_kwh"] for a in allocs}
        assert unmet >= 0 and all(a["alloc_kwh"] >= 0 for a in allocs)
        assert sum(a["alloc_kwh"] for a in allocs) + unmet == pytest.approx(demand[sid])
        assert len({a["tech"] for a in allocs}) == len(allocs)


def test_extended_scorecard_sources_add_up(spark, folders):
    for r in suppliers.extended_scorecard(spark, folders["odd"]).collect():
        parts = sum(r[c] for c in ("all_solar_kwh", "all_fossil_kwh", "all_hydro_kwh",
                                   "all_nuclear_kwh", "all_wind_kwh", "all_waste_kwh"))
        whole = (r["grid_kwh"] or 0) + r["waste_kwh"] + r["solar_kwh"] + r["fossil_kwh"]
        assert parts == pytest.approx(whole, rel=1e-9, abs=1e-6)


def test_percentiles_are_actual_scores_within_rank_error(spark, folders):
    folder = folders["odd"]
    got = reports.score_percentiles_approx(spark, folder).collect()
    assert len(got) == 10
    con = duck_views(folder)
    for measure in ("co2e_score", "cost_score"):
        values = sorted(v for (v,) in con.execute(
            MODEL_CTES + f"SELECT {measure} FROM scored WHERE {measure} IS NOT NULL").fetchall())
        n = len(values)
        for r in (g for g in got if g["measure"] == measure):
            positions = [i + 1 for i, v in enumerate(values) if v == r["value"]]
            assert positions, "value must be an actual score"
            assert min(abs(p - r["p"] * n) for p in positions) <= 0.01 * n + 1


def test_approx_distinct_within_five_percent(spark, folders):
    folder = folders["sf0.01"]
    got = {r["country_key"]: r["n_suppliers"] for r in
           reports.approx_distinct_suppliers_by_country(spark, folder).collect()}
    con = duck_views(folder)
    from gridscore.plans.model_sql import keyed
    exact = dict(con.execute(f"SELECT country_key, count(DISTINCT supplier_id) FROM "
                             f"{keyed('energy_surveys')} GROUP BY country_key").fetchall())
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, k


def test_compat_scorecard_has_one_row_per_matched_supplier(spark, folders):
    folder = folders["sf0.001"]
    compat = suppliers.supplier_scorecard_compat(spark, folder)
    ids = [r["supplier_id"] for r in compat.select("supplier_id").collect()]
    matched = suppliers.attach_factors(spark, folder).count()
    assert len(ids) == len(set(ids)) == matched


def test_efficiency_forecast_ranks_every_country(spark, folders):
    rows = planning.predict_country_efficiency(spark, folders["sf0.001"]).collect()
    profile = country.country_profile(spark, folders["sf0.001"]).count()
    assert len(rows) == profile
    ranked = sorted((r for r in rows if r["projected_g_per_kwh"] is not None),
                    key=lambda r: r["efficiency_rank"])
    assert all(a["projected_g_per_kwh"] <= b["projected_g_per_kwh"]
               for a, b in zip(ranked, ranked[1:]))
