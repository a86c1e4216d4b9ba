"""Streams: stop and resume on the same folders, late rows, rows seen twice."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridscore.plans import suppliers
from gridscore.sources.schemas import ENERGY_SURVEYS, SURVEY_COLUMNS
from gridscore.sources.tables import read_table
from gridscore.streaming import scores, surveys
from tests.helpers import compare_rows, duck_views

STREAMS = {
    "survey_stream_current": (surveys.survey_stream_current, surveys.SURVEY_STREAM_CURRENT_SQL),
    "country_usage_stream": (surveys.country_usage_stream, surveys.COUNTRY_USAGE_STREAM_SQL),
    "scorecard_stream": (scores.scorecard_stream, scores.SCORECARD_STREAM_SQL),
    "supplier_score_changes": (scores.supplier_score_changes, scores.SUPPLIER_SCORE_CHANGES_SQL),
}


def _folder_with_growing_surveys(folders, scratch):
    """A table folder whose surveys are an empty folder yet; the other tables are those of sf0.001."""
    here = f"{scratch}/tables"
    os.makedirs(f"{here}/energy_surveys.parquet")
    for name in os.listdir(folders["sf0.001"]):
        if name != "energy_surveys.parquet":
            os.symlink(os.path.join(folders["sf0.001"], name), f"{here}/{name}")
    return here


def _add_part(spark, folders, here, number, parts=3):
    """Adds every third survey as one more file, the latest third first."""
    rows = read_table(spark, folders["sf0.001"], "energy_surveys").coalesce(1).withColumn(
        "_at", F.monotonically_increasing_id())
    n = rows.count()
    part = rows.where(F.floor(F.col("_at") * parts / n) == parts - 1 - number).drop("_at")
    part.write.mode("append").parquet(f"{here}/energy_surveys.parquet")


@pytest.mark.parametrize("name", STREAMS)
def test_stream_resumes_in_its_folder(spark, folders, scratch, name):
    job, sql = STREAMS[name]
    here = _folder_with_growing_surveys(folders, scratch)
    for number in range(3):
        _add_part(spark, folders, here, number)
        result = job(spark, here, f"{scratch}/state")
        got = result.collect()
    res = duck_views(folders["sf0.001"]).execute(sql)
    assert [d[0] for d in res.description] == result.columns
    assert compare_rows(got, res.fetchall(), result.columns, rel=1e-7) == []
    again = job(spark, here, f"{scratch}/state").collect()
    assert compare_rows(again, got, result.columns) == []


def test_a_batch_writes_only_suppliers_that_reported(spark, folders, scratch):
    rows = read_table(spark, folders["sf0.001"], "energy_surveys").coalesce(1)
    source, folder = f"{scratch}/source", f"{scratch}/state"
    rows.write.parquet(source)
    surveys.update_current(spark, source, folder)
    few = rows.limit(5).cache()
    few.write.mode("append").parquet(source)  # rows seen before
    surveys.update_current(spark, source, folder)
    second = spark.read.schema(ENERGY_SURVEYS).parquet(f"{folder}/current/batch=1")
    assert second.count() == few.select("supplier_id").distinct().count()
    want = suppliers.current_surveys(spark, folders["sf0.001"]).select(*SURVEY_COLUMNS).collect()
    assert compare_rows(surveys.read_current(spark, folder).collect(), want, SURVEY_COLUMNS) == []


def test_usage_takes_back_what_a_supplier_replaced(spark, scratch):
    def survey(supplier, submission, country, kwh):
        row = dict.fromkeys(SURVEY_COLUMNS) | {
            "supplier_id": supplier, "submission_id": submission, "country": country, "grid_kwh": kwh,
            "survey_year": 2016, "source_format": "csv"}
        return tuple(row.values())

    aliases = spark.createDataFrame([("Holland", "Netherlands")], "alias string, canonical string")
    no_rows = spark.createDataFrame([], "country string")
    inputs = surveys.Inputs(spark, "frames", stats=(), tables={
        "country_aliases": aliases, "country_factors": no_rows, "onsite_tariffs": no_rows})
    source, folder = f"{scratch}/source", f"{scratch}/state"
    for batch in ([survey(1, 1, "Holland", 10.0), survey(2, 2, "France", 5.0)],
                  [survey(1, 3, "France", 7.0), survey(2, 1, "Holland", 99.0)]):
        spark.createDataFrame(batch, ENERGY_SURVEYS).withColumn(
            "submitted_at", F.expr("timestamp_seconds(submission_id)")).write.mode("append").parquet(source)
        surveys.update_current(spark, source, folder)
        surveys.update_country_usage(inputs, folder)
    assert [tuple(r) for r in surveys.read_country_usage(spark, folder).collect()] == [("France", 2, 12.0, None)]


def test_no_stream_setting_is_left_behind(spark):
    before = {name: spark.conf.get(name, None) for name in surveys.STATE_STORE}
    with surveys.rocksdb_state(spark):
        assert spark.conf.get("spark.sql.streaming.stateStore.providerClass").endswith("RocksDBStateStoreProvider")
    assert {name: spark.conf.get(name, None) for name in surveys.STATE_STORE} == before


class Store(dict):
    calls = 0

    def getMapState(self, name, key, value):
        return self

    def getValue(self, key):
        self.calls += 1
        return self.get(key)

    def containsKey(self, key):
        self.calls += 1
        return key in self

    def updateValue(self, key, value):
        self.calls += 1
        self[key] = value


def reported(year, content):
    return pd.DataFrame({"block": [n % 4 for n in range(1000)], "supplier_id": range(1000), "survey_year": year,
                         "submitted": 1, "submission_id": 1, "content": content})


def test_suppliers_of_a_block_are_stored_together():
    store, processor = Store(), surveys.ReplacedRows()
    processor.init(store)
    batches = [reported(2016, "a"), reported(2017, "b"), reported(2015, "late")]
    changes = pd.concat(processor.handleInputRows(("0",), iter(batches), None))
    assert changes.groupby(["content", "sign"]).size().to_dict() == {("a", -1): 1000, ("a", 1): 1000, ("b", 1): 1000}
    assert store.calls <= 3 * 4 * 2


def test_a_block_is_stored_once_however_many_batches_its_rows_take():
    store, processor = Store(), surveys.ReplacedRows()
    processor.init(store)
    years = range(2000, 2020)
    changes = pd.concat(processor.handleInputRows(("0",), (reported(year, str(year)) for year in years), None))
    assert changes.groupby("sign").size().to_dict() == {-1: 19_000, 1: 20_000}
    assert store.calls <= 2 * 4
    later = pd.concat(processor.handleInputRows(("0",), iter([reported(2020, "later")]), None))
    assert later.groupby(["content", "sign"]).size().to_dict() == {("2019", -1): 1000, ("later", 1): 1000}
