"""Trade-off curves against all mixes a supplier could choose, and the budget against a plain sale of tonnes."""

import random
from itertools import permutations

import pytest

from gridscore.plans import planning, tradeoffs

OPTION = "struct<tech: string, max_kwh: double, lcoe: double, co2e: double>"


def _filled(options, demand):
    cost = tonnes = 0.0
    for _, most, lcoe, co2e in options:
        kwh = min(most, demand)
        demand -= kwh
        cost, tonnes = cost + kwh * lcoe, tonnes + kwh * co2e / 1e6
    return cost, tonnes


def _hull(options, demand):
    """Every order of filling gives a corner of what is possible; keep the lower left ones."""
    mixes = sorted({tuple(round(x, 9) for x in _filled(p, demand)) for p in permutations(options)})
    at, hull = mixes[0], [mixes[0]]
    while better := [m for m in mixes if m[1] < at[1] - 1e-8]:
        slope = min((m[0] - at[0]) / (at[1] - m[1]) for m in better)
        at = min((m for m in better if (m[0] - at[0]) / (at[1] - m[1]) <= slope * (1 + 1e-6) + 1e-9), key=lambda m: m[1])
        hull.append(at)
    return hull


def _suppliers(seed):
    rng = random.Random(seed)
    for supplier in range(120):
        options = [(t, rng.choice([0.0, 10.0, 40.0, 500.0]) * 1000, rng.choice([0.04, 0.05, 0.1, 0.2]), rng.choice([5.0, 12.0, 50.0, 900.0]))
                   for t in rng.sample(["solar", "wind", "hydro", "geo", "coal"], rng.randint(0, 5))]
        yield supplier, "here", rng.choice([1e3, 6e4, 1e6]), options or None


def test_curves_are_the_lower_hull_of_all_mixes(spark):
    rows = list(_suppliers(1))
    demand = spark.createDataFrame(rows, f"supplier_id long, country_key string, demand_kwh double, options array<{OPTION}>")
    got = {}
    for r in sorted(tradeoffs.tradeoff_curves(demand).collect(), key=lambda r: (r.supplier_id, r.point)):
        got.setdefault(r.supplier_id, []).append(r)
    assert got.keys() == {s for s, _, _, options in rows if options}
    for supplier, _, kwh, options in rows:
        if options:
            points = got[supplier]
            assert [p.point for p in points] == list(range(1, len(points) + 1))
            want = _hull(options, kwh)
            assert len(points) == len(want)
            for p, (cost, tonnes) in zip(points, want):
                assert (p.cost, p.tco2e) == (pytest.approx(cost, abs=1e-6), pytest.approx(tonnes, abs=1e-6))
            for a, b in zip(points, points[1:]):
                assert b.step_price * 1e6 == pytest.approx((b.cost - a.cost) / (a.tco2e - b.tco2e), rel=1e-6)


def test_ends_are_the_cheapest_and_the_greenest_mix(spark, folders):
    curve = tradeoffs.mix_tradeoff_curve(spark, folders["odd"]).collect()
    for job, end in ((planning.cheapest_mix, min), (planning.greenest_mix, max)):
        mixes = {}
        for r in job(spark, folders["odd"]).collect():
            if r.tech:
                cost, tonnes = mixes.get(r.supplier_id, (0.0, 0.0))
                mixes[r.supplier_id] = cost + r.cost, tonnes + r.tco2e
        last = {s: end(((r.point, r.cost, r.tco2e) for r in curve if r.supplier_id == s)) for s in list(mixes)[:200]}
        assert {r.supplier_id for r in curve} == mixes.keys()
        for supplier, (_, cost, tonnes) in last.items():
            assert (cost, tonnes) == (pytest.approx(mixes[supplier][0]), pytest.approx(mixes[supplier][1]))


def test_budget_buys_the_cheapest_tonnes(spark):
    demand = spark.createDataFrame(_suppliers(2), f"supplier_id long, country_key string, demand_kwh double, options array<{OPTION}>")
    curves = tradeoffs.tradeoff_curves(demand).cache()
    got = {r.supplier_id: r for r in tradeoffs.spend_budget(curves, 0.3).collect()}
    rows = curves.collect()
    assert got.keys() == {r.supplier_id for r in rows}
    steps = [(r.step_price, r.cost - r.cost_before, r.tco2e_before - r.tco2e, r.supplier_id) for r in rows if r.step_price]
    left = budget = 0.3 * sum(s[1] for s in steps)
    avoided = dict.fromkeys(got, 0.0)
    for price in sorted({round(s[0], 12) for s in steps}):
        here = [s for s in steps if round(s[0], 12) == price]
        part = min(1.0, left / sum(s[1] for s in here))
        left -= part * sum(s[1] for s in here)
        for _, _, tonnes, supplier in here:
            avoided[supplier] += part * tonnes
    assert sum(r.extra_cost for r in got.values()) == pytest.approx(budget)
    for supplier, r in got.items():
        assert r.avoided_tco2e == pytest.approx(avoided[supplier], abs=1e-9)
        start = next(x for x in rows if x.supplier_id == supplier and x.point == 1)
        assert (r.cost, r.tco2e) == (pytest.approx(start.cost + r.extra_cost), pytest.approx(start.tco2e - r.avoided_tco2e))
