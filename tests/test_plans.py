"""Physical plans: no Python in the hot path, pruned scans, broadcast
country tables, and no supplier-level work funnelled into one partition."""

import re

from gridscore.operators.ranking import lowest_values_per_group
from gridscore.plans import suppliers
from gridscore.plans.inputs import Inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scorecard_runs_without_python_udfs(spark, folders):
    plan = _plan(Inputs(spark, folders["sf0.001"]).footprint)
    assert "HashAggregate" in plan or "SortAggregate" in plan
    assert "EvalPython" not in plan and "Arrow" not in plan


def test_survey_scan_reads_only_needed_columns(spark, folders):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = _plan(suppliers.grid_emissions(spark, folders["sf0.001"]))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    [scan] = [line for line in plan.splitlines() if "energy_surveys" in line]
    read = re.search(r"ReadSchema: struct<(.*?)>", scan)[1]
    assert {c.split(":")[0] for c in read.split(",")} == {
        "supplier_id", "submission_id", "country", "survey_year", "submitted_at", "grid_kwh", "onsite_tco2e", "onsite_cost"}


def test_rank_by_country_has_no_window_over_a_whole_country(spark):
    rows = spark.range(1000).selectExpr("'one' AS g", "CAST(id AS DOUBLE) AS v")
    plan = lowest_values_per_group(rows, "g", "v", 3, "rank")._jdf.queryExecution().optimizedPlan().toString()
    windows = re.findall(r"Window \[(row_number|coalesce|sum).*?\], \[(.*?)\]", plan)
    # The window per group comes on top of the one per group and salt, which keeps k values each.
    assert ["_salt" in keys for _, keys in windows] == [False, True], plan
    assert re.search(r"_pos#\d+ <= 3", plan)


def test_footprint_shuffles_survey_rows_once(spark, folders):
    fp = Inputs(spark, folders["sf0.001"]).footprint
    fp.write.format("noop").mode("overwrite").save()
    plan = _plan(fp)
    assert plan.count("hashpartitioning(supplier_id") == 1, plan
    assert "SinglePartition" not in plan
    assert plan.count("BroadcastHashJoin") >= 2
