"""Jobs over time and size against plain searches."""

import bisect
import datetime as dt

from gridscore.plans import history, reports, suppliers, validation
from gridscore.plans.inputs import GRID_STATS, Inputs
from gridscore.sources.tables import read_table


def test_percentiles_are_actual_values_within_the_rank_error(spark, folders):
    folder = folders["sf0.01"]
    inputs = Inputs(spark, folder, stats=GRID_STATS)
    rows = inputs.footprint_of(inputs.surveys.distinct()).select("submitted_at", "total_tco2e", "total_cost").collect()
    got = reports.footprint_percentiles_by_period(spark, folder).collect()
    months = sorted({dt.date(r.submitted_at.year, r.submitted_at.month, 1) for r in rows})
    assert len(got) == len(months) * (len(months) + 1) // 2 * 2 * 5
    for measure in ("total_tco2e", "total_cost"):
        by_month = {}
        for r in rows:
            by_month.setdefault(dt.date(r.submitted_at.year, r.submitted_at.month, 1), []).append(r[measure])
        for first, last in ((months[0], months[-1]), (months[3], months[3]), (months[2], months[9])):
            values = sorted(v for m in months if first <= m <= last for v in by_month[m] if v is not None)
            for r in (r for r in got if (r.first_month, r.last_month, r.measure) == (first, last, measure)):
                assert r.n == len(values)
                low, high = bisect.bisect_left(values, r.value) + 1, bisect.bisect_right(values, r.value)
                assert low <= high and max(low - r.p * r.n, r.p * r.n - high, 0) <= 0.01 * r.n + 1


def test_uploads_meet_the_survey_of_their_time(spark, folders):
    folder = folders["odd"]
    known = {}
    for r in suppliers.harmonize_countries(spark, folder).distinct().collect():
        known[r.submission_id] = r.country_key
    surveys = {}
    for r in read_table(spark, folder, "energy_surveys").distinct().collect():
        surveys.setdefault(r.supplier_id, []).append(r)
    arrived = {r.upload_id: r.uploaded_at for r in read_table(spark, folder, "survey_uploads").select("upload_id", "uploaded_at").collect()}
    got = history.uploads_against_history(spark, folder).collect()
    loaded = [r for r in validation.load_survey_uploads(spark, folder).collect() if not r.rejected]
    assert sorted((r.upload_id, r.supplier_id, str(r.grid_kwh)) for r in got) == sorted(
        (r.upload_id, r.supplier_id, str(r.grid_kwh)) for r in loaded)
    for r in got:
        then = max(((s.survey_year, s.submitted_at, s.submission_id, s.grid_kwh) for s in surveys.get(r.supplier_id, [])
                    if s.submitted_at <= arrived[r.upload_id]), key=lambda s: s[:3], default=(None,) * 4)
        assert (r.submission_id, r.known_grid_kwh) == then[2:]
        assert r.usage_ratio == (r.grid_kwh / then[3] if r.grid_kwh is not None and then[3] else None)
        assert r.submission_id is not None or r.country_changed is None
    assert {r.country_changed for r in got} == {True, False, None}


def test_refreshed_scorecard(spark, folders, scratch):
    folder = folders["odd"]
    arrived = {r.upload_id: r.uploaded_at for r in read_table(spark, folder, "survey_uploads").select("upload_id", "uploaded_at").collect()}
    newest = {}
    for r in read_table(spark, folder, "energy_surveys").collect():
        newest[r.supplier_id] = max(newest.get(r.supplier_id, (0,)), (r.survey_year, r.submitted_at, False, r.submission_id))
    for r in validation.load_survey_uploads(spark, folder).collect():
        if not r.rejected:
            at = arrived[r.upload_id]
            newest[r.supplier_id] = max(newest.get(r.supplier_id, (0,)), (at.year - 1, at, True, r.upload_id))
    got = history.refresh_scorecard(spark, folder).collect()
    assert len(got) == len({r.supplier_id for r in got}) > 0
    assert all(r.upload_id == (newest[r.supplier_id][3] if newest[r.supplier_id][2] else None) for r in got)
    assert min(r.cost_score for r in got if r.cost_score) == 1 and max(r.cost_score for r in got if r.cost_score) == 10
    # Without uploads, the scores are those of the scorecard.
    surveys = Inputs(spark, folder).surveys
    none = history.uploaded_records(spark, folder).limit(0)
    current = history.merged_surveys(none, surveys)
    want = {r.supplier_id: r.total_cost for r in suppliers.footprint_totals(spark, folder).collect()}
    inputs = Inputs(spark, folder, stats=GRID_STATS)
    assert {r.supplier_id: r.total_cost for r in inputs.footprint_of(current).collect()} == want


def test_a_repeated_key_in_a_table_that_is_not_read_stops_no_job(spark, folders, scratch):
    import os

    from gridscore.plans import country, planning
    for name in os.listdir(folders["odd"]):
        if name != "gas_stats.parquet":
            os.symlink(os.path.join(folders["odd"], name), f"{scratch}/{name}")
    gas = read_table(spark, folders["odd"], "gas_stats")
    gas.union(gas).write.parquet(f"{scratch}/gas_stats.parquet")
    for job in (reports.rank_suppliers, reports.rank_suppliers_by_country, reports.score_percentiles_approx,
                reports.country_emission_summary, suppliers.investment_savings, suppliers.investment_benefit_curve,
                planning.green_opportunities, planning.relocation_options, planning.predict_country_efficiency,
                country.country_outlook):
        assert job(spark, scratch).count() > 0
