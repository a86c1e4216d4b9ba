"""Streaming survey submissions into the current supplier table and
per-country usage.

The newest submission per supplier is a streaming aggregate: Spark keeps one
row per supplier in its state store (RocksDB, on the executors' disks, backed
up in the checkpoint folder) and hands each micro-batch the rows of the
suppliers that reported in it.  These are upserted into the current table: each batch writes
its own folder, which a replay overwrites, and readers take each supplier's
newest row.  No batch reads the stored table.

Per-country usage follows the current table as a second stream.  Its state is
what each supplier last contributed, so a newer row takes that back and adds
its own share; only these differences are summed and stored.

Every job takes an optional `folder`.  Given the same folder again, it resumes
after the last committed batch and picks up new files only.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from ..operators.surveys import latest_per_supplier
from ..plans.inputs import Inputs
from ..plans.model_sql import MODEL_CTES
from ..sources.schemas import ENERGY_SURVEYS, SURVEY_COLUMNS
from ..sources.scratch import fresh_folder
from ..sources.tables import table_path

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Groups of suppliers that usage changes are worked out in: the most tasks that
# can share the work.  The stored state is kept by group, so a folder must keep
# the number it began with.
SUPPLIER_GROUPS = 4096
# Blocks of each group, whose suppliers are read and stored together.
BLOCKS = 16


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams that start within this block keep their state in RocksDB."""
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def stream_source_folder(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """(folder, file-name filter) for streaming a table stored at `path`.

    A stream reads a folder; a table that is a single file is read through its
    parent folder with a filter on its name.
    """
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(target) and files.getFileStatus(target).isFile():
        return target.getParent().toString(), target.getName()
    return path, None


def read_survey_stream(spark: SparkSession, source: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Survey submissions as a stream, in file order, with the fixed schema."""
    folder, name = stream_source_folder(spark, source)
    reader = spark.readStream.schema(ENERGY_SURVEYS)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def update_current(spark: SparkSession, source: str, folder: str,
                   after_batch: Callable[[DataFrame, int], None] | None = None,
                   max_files_per_trigger: int | None = None) -> None:
    """Upserts every submission not yet seen at `source` into the current table
    in `folder`, then stops.

    `after_batch(rows, batch_id)` receives the current rows of the suppliers
    that reported in the batch.  It may get a batch twice after a crash, with
    the same rows and number.
    """
    def upsert(reported: DataFrame, batch_id: int) -> None:
        written = f"{folder}/current/batch={batch_id}"
        reported.write.mode("overwrite").parquet(written)
        if after_batch is not None:
            after_batch(spark.read.schema(ENERGY_SURVEYS).parquet(written), batch_id)

    newest = latest_per_supplier(read_survey_stream(spark, source, max_files_per_trigger))
    with rocksdb_state(spark):
        (newest.writeStream.outputMode("update").foreachBatch(upsert)
         .option("checkpointLocation", f"{folder}/current-progress")
         .trigger(availableNow=True).start().awaitTermination())


def read_current(spark: SparkSession, folder: str) -> DataFrame:
    """The newest row of every supplier in the current table."""
    rows = spark.read.schema(ENERGY_SURVEYS).parquet(f"{folder}/current")
    return latest_per_supplier(rows.select(*SURVEY_COLUMNS))


class ReplacedRows(StatefulProcessor):
    """Tells for each newer row of a supplier what it replaces.

    Takes (block, supplier_id, survey_year, submitted, submission_id, content)
    and gives `content` with sign +1, and with sign -1 what the supplier had
    before.  Rows that are not newer than the last give nothing.  Suppliers are
    stored by block, since a call to the state store takes far longer than a row,
    and a block as one JSON text, since Spark converts structured values field by
    field.  A block is read and stored once, however many rows are reported.
    """

    CHANGES = "content string, sign int"

    def init(self, handle) -> None:
        self.last = handle.getMapState("last", "block int", "suppliers string")

    def handleInputRows(self, key, rows, timerValues):
        blocks, changed = {}, set()
        for batch in rows:
            changes = []
            columns = batch[["block", "supplier_id", "survey_year", "submitted", "submission_id", "content"]]
            for block, *row in columns.itertuples(index=False, name=None):
                if block not in blocks:
                    stored = self.last.getValue((block,))
                    blocks[block] = {known[0]: known for known in json.loads(stored[0])} if stored else {}
                known = blocks[block].get(row[0])
                if known is None or row[1:4] > known[1:4]:
                    if known is not None:
                        changes.append((known[4], -1))
                    changes.append((row[4], 1))
                    blocks[block][row[0]] = row
                    changed.add(block)
            yield pd.DataFrame(changes, columns=["content", "sign"])
        for block in changed:
            self.last.updateValue((block,), (json.dumps(list(blocks[block].values())),))

    def close(self) -> None:
        pass


USAGE_FIELDS = "country string, grid_kwh double, onsite_tco2e double"


def update_country_usage(inputs: Inputs, folder: str) -> None:
    """Adds what changed in the current table of `folder` since the last call
    to the per-country usage kept there."""
    spark = inputs.spark

    def add(changes: DataFrame, batch_id: int) -> None:
        rows = changes.select("sign", F.from_json("content", USAGE_FIELDS).alias("r")).select("sign", "r.*")
        inputs.keyed(rows, large=True).groupBy("country_key").agg(
            F.expr("sum(sign) AS n_suppliers"),
            F.expr("sum(sign * grid_kwh) AS grid_kwh"),
            F.expr("sum(CASE WHEN grid_kwh IS NOT NULL THEN sign ELSE 0 END) AS grid_rows"),
            F.expr("sum(sign * onsite_tco2e) AS onsite_tco2e"),
            F.expr("sum(CASE WHEN onsite_tco2e IS NOT NULL THEN sign ELSE 0 END) AS onsite_rows")
        ).write.mode("overwrite").parquet(f"{folder}/usage/batch={batch_id}")

    rows = spark.readStream.schema(ENERGY_SURVEYS).parquet(f"{folder}/current").selectExpr(
        f"pmod(xxhash64(supplier_id), {SUPPLIER_GROUPS}) AS suppliers",
        f"CAST(pmod(shiftright(xxhash64(supplier_id), 32), {BLOCKS}) AS INT) AS block", "supplier_id", "survey_year",
        "unix_micros(submitted_at) AS submitted", "submission_id",
        "to_json(struct(country, grid_kwh, onsite_tco2e)) AS content")
    changes = rows.groupBy("suppliers").transformWithStateInPandas(
        ReplacedRows(), ReplacedRows.CHANGES, outputMode="Update", timeMode="None")
    with rocksdb_state(spark):
        (changes.writeStream.outputMode("update").foreachBatch(add)
         .option("checkpointLocation", f"{folder}/usage-progress")
         .trigger(availableNow=True).start().awaitTermination())


def read_country_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Usage per country key: every batch holds at most one row per country."""
    return spark.read.parquet(f"{folder}/usage").groupBy("country_key").agg(
        F.expr("sum(n_suppliers) AS n_suppliers"),
        F.expr("CASE WHEN sum(grid_rows) > 0 THEN sum(grid_kwh) END AS grid_kwh"),
        F.expr("CASE WHEN sum(onsite_rows) > 0 THEN sum(onsite_tco2e) END AS onsite_tco2e")).where("n_suppliers > 0")


def survey_stream_current(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Streams the survey table into the current supplier table and returns
    that table with country keys."""
    folder = folder or fresh_folder(spark, "survey-stream")
    update_current(spark, table_path(path, "energy_surveys"), folder)
    inputs = Inputs(spark, path, stats=())
    return inputs.keyed(read_current(spark, folder), large=True).select(*SURVEY_COLUMNS, "country_key")


def country_usage_stream(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Streams the surveys and keeps per-country usage of current suppliers up
    to date from what each batch changed."""
    folder = folder or fresh_folder(spark, "usage-stream")
    update_current(spark, table_path(path, "energy_surveys"), folder)
    update_country_usage(Inputs(spark, path, stats=()), folder)
    return read_country_usage(spark, folder)


# ---- result SQL (DuckDB): the stream ends where the batch jobs are ------

SURVEY_STREAM_CURRENT_SQL = MODEL_CTES + f"SELECT {', '.join(SURVEY_COLUMNS)}, country_key FROM cur"
COUNTRY_USAGE_STREAM_SQL = MODEL_CTES + (
    "SELECT country_key, count(*) AS n_suppliers, sum(grid_kwh) AS grid_kwh, "
    "sum(onsite_tco2e) AS onsite_tco2e FROM cur GROUP BY country_key")
