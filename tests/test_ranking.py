"""Distributed ranks against brute force on skewed input: one value held by
a third of all rows, one group holding most rows, nulls and ties."""

import random

from gridscore.operators.ranking import lowest_k_per_group, overall_rank


def _rows():
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        if i % 3 == 0:
            v = 42.0                       # a third of all rows share one value
        elif i % 50 == 1:
            v = None
        else:
            v = float(rnd.randint(0, 400))  # many ties
        group = "hot" if i % 5 else f"g{i % 7}"
        rows.append((i, group, v))
    return rows


def test_overall_rank_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id int, grp string, v double")
    got = overall_rank(df, "v", "rank").collect()
    assert sorted(r["id"] for r in got) == [i for i, _, _ in rows]
    values = [v for _, _, v in rows if v is not None]
    rank = {v: 1 + sum(1 for x in values if x < v) for v in set(values)}
    assert all(r["rank"] == rank.get(r["v"]) for r in got)


def test_lowest_k_per_group_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id int, grp string, v double")
    got = {(r["id"], r["rank"]) for r in lowest_k_per_group(df, "grp", "v", 3, "rank").collect()}
    want = set()
    for i, g, v in rows:
        if v is None:
            continue
        rank = 1 + sum(1 for _, g2, v2 in rows if g2 == g and v2 is not None and v2 < v)
        if rank <= 3:
            want.add((i, rank))
    assert got == want


def test_greedy_fill_with_demand_above_potential(spark):
    from gridscore.operators.allocation import greedy_fill
    suppliers = spark.createDataFrame(
        [(1, 100.0, [("wind", 30.0, 0.10, 12.0), ("hydro", 50.0, 0.05, 0.1), ("solar", 10.0, 0.10, 50.0)]),
         (2, 80.0, [("wind", 500.0, 0.10, 12.0)]), (3, 40.0, None)],
        "supplier_id long, demand_kwh double, "
        "options array<struct<tech: string, max_kwh: double, lcoe: double, co2e: double>>")
    rows = greedy_fill(suppliers, ["lcoe", "co2e", "tech"]).collect()
    got = {(r["supplier_id"], r["tech"]): (r["fill_order"], r["alloc_kwh"], r["unmet_kwh"])
           for r in rows}
    assert got == {
        (1, "hydro"): (1, 50.0, 10.0), (1, "wind"): (2, 30.0, 10.0), (1, "solar"): (3, 10.0, 10.0),
        (2, "wind"): (1, 80.0, 0.0), (3, None): (None, 0.0, 40.0)}
