"""Document lengths in flat token files, which hold ids and nothing else.

Documents follow each other, each ended by a separator id.  Files are read in
blocks, any of them by any task, and each block is searched for separators at
once.  A document may run over block ends: a running maximum over the blocks
of a file gives the last separator before each, and a running sum numbers
the documents.  Both need one small row per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridscore.llm.files import MAX_TASKS, located
from gridscore.sources.scratch import materialize

BLOCK_BYTES = 16 << 20


def document_lengths(files: DataFrame, separator: int, token_bytes: int = 2,
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document in the token `files` (`path`, `bytes`): its `path`, its
    `position` in the file from 0, its `first_token`, and `n_tokens` without the separator.

    Ids are little-endian unsigned numbers of `token_bytes` bytes.  Tokens
    after a file's last separator are a document too.  Empty files have no
    documents; a file that ends within an id fails the job.  A file listed
    twice is read once.
    """
    block = block_bytes // token_bytes * token_bytes
    kind = np.dtype(f"<u{token_bytes}")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                system, place = located(row["path"])
                if row["bytes"] % token_bytes:
                    raise ValueError(f"{row['path']} ends within a token")
                with system.open_input_file(place) as file:
                    data = file.read_at(min(block, row["bytes"] - row["start"]), row["start"])
                tokens = np.frombuffer(data, kind)
                ends = np.flatnonzero(tokens == separator)
                if row["start"] + len(data) == row["bytes"] and tokens[-1] != separator:
                    ends = np.append(ends, len(tokens))
                ends += row["start"] // token_bytes
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["path"]]), pa.array([row["start"]], pa.int64()), pa.array([ends.tolist()], pa.list_(pa.int64()))],
                    ["path", "start", "ends"])

    blocks = files.where("bytes > 0").dropDuplicates(["path"]).select("path", F.col("bytes").cast("long"), F.explode(
        F.expr(f"sequence(0L, bytes - 1L, {block}L)")).alias("start"))
    found = materialize(blocks.repartition(min(max(1, blocks.count()), MAX_TASKS), "path", "start").mapInArrow(
        search, "path string, start bigint, ends array<bigint>"), "token-separators")
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    counts = found.select("path", "start", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    carried = counts.select("path", "start", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
                            F.coalesce(F.max("last").over(before), F.lit(-1)).alias("last_end"))
    return found.where("size(ends) > 0").join(carried, ["path", "start"]).select(
        "path", "earlier", F.posexplode(F.expr(
            "transform(ends, (e, i) -> struct(IF(i = 0, last_end, ends[i - 1]) + 1 AS first_token, e AS stop))"))).select(
        "path", (F.col("earlier") + F.col("pos")).alias("position"), "col.first_token",
        (F.col("col.stop") - F.col("col.first_token")).alias("n_tokens"))
