"""Merges conversations that begin alike into a tree of shared prefixes.

Every distinct sequence of first turns is a node.  What a node costs on its own
comes from counting conversations; sums over its subtree come from centroid
decomposition.  A component of the tree is cut at the node below which about
half of its turns lie.  The total below the cut belongs to every node on the
path from there to the top, and the parts that remain are components of their
own.  Halves of halves are soon small, so however deep or lopsided the tree,
no node is on many of these paths.

Spark cuts components that are too large for one task; smaller ones are
finished where they lie.  How many turns lie below a node is known beforehand
without any tree: each conversation tells how many turns it has left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridscore.sources.scratch import materialize

# Most nodes of a component that one task finishes.
COMPONENT_NODES = 10_000
BATCH_ROWS = 10_000
ROOT = hashlib.blake2b(digest_size=16).digest()

_STEP = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()),
                   ("tokens", pa.int64()), ("turns_below", pa.int64())])


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes that each conversation passes, from the root on."""
    rows = []
    for batch in batches:
        for conversation in batch.to_pylist():
            node, turns = ROOT, conversation["turns"] or []
            rows.append((node, None, conversation["conv_id"], 0, 0, len(turns) + 1))
            for depth, turn in enumerate(turns, 1):
                turn = turn or {"role": None, "text": None}
                role, text = ((turn[part] or "").encode() for part in ("role", "text"))
                parent, node = node, hashlib.blake2b(b"%b%d %b%b" % (node, len(role), role, text), digest_size=16).digest()
                rows.append((node, parent, conversation["conv_id"], depth, len(text.split()), len(turns) + 1 - depth))
            if len(rows) >= BATCH_ROWS:
                yield _batch(rows, _STEP)
                rows = []
    yield _batch(rows, _STEP)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids at each node, from rows sorted by node and id, none of them held."""
    schema = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])
    node, digest, rows = None, None, []
    for batch in batches:
        for at, conv_id in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
            if at != node:
                if node is not None:
                    rows.append((node, digest.hexdigest()))
                node, digest = at, hashlib.sha256(b"%d" % conv_id)
            else:
                digest.update(b",%d" % conv_id)
        yield _batch(rows, schema)
        rows = []
    if node is not None:
        yield _batch([(node, digest.hexdigest())], schema)


def tree_nodes(steps: DataFrame) -> DataFrame:
    """One row per node with what conversations alone tell of it."""
    nodes = steps.groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
        F.count("*").alias("n_convs"), F.min("tokens").alias("tokens"), F.sum("turns_below").alias("turns_below"))
    children = nodes.groupBy("parent").agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "node")
    ends = steps.where("turns_below = 1").select("node", "conv_id").repartition("node").sortWithinPartitions(
        "node", "conv_id").mapInArrow(_end_digests, "node binary, ends_sha256 string")
    return nodes.join(children, "node", "left").join(ends, "node", "left").selectExpr(
        "node", "parent", "conv_id", "depth", "n_convs", "turns_below", "coalesce(n_children, 0) AS n_children",
        "coalesce(ends_sha256, sha2('', 256)) AS ends_sha256", "CAST(n_children IS NULL AS BIGINT) AS leaf",
        "(n_convs - 1) * tokens AS saved")


def subtree_sums(parents: list[int], values: list[tuple[int, ...]]) -> list[list[int]]:
    """Sums of `values` over the subtree of every node; `parents` are places in the list, -1 for a top."""
    children: list[list[int]] = [[] for _ in parents]
    tops = []
    for node, parent in enumerate(parents):
        (children[parent] if parent >= 0 else tops).append(node)
    sums = [[0] * len(v) for v in values]
    cut = [False] * len(parents)
    size = [1] * len(parents)
    while tops:
        top = tops.pop()
        component = [top]
        for node in component:
            component += [child for child in children[node] if not cut[child]]
        for node in component:
            size[node] = 1
        for node in reversed(component[1:]):
            size[parents[node]] += size[node]
        centroid = top
        while heavy := [c for c in children[centroid] if not cut[c] and 2 * size[c] > len(component)]:
            centroid = heavy[0]
        below = [centroid]
        for node in below:
            below += [child for child in children[node] if not cut[child]]
        total = [sum(column) for column in zip(*(values[node] for node in below))]
        node = centroid
        while True:
            sums[node] = [a + b for a, b in zip(sums[node], total)]
            if node == top:
                break
            node = parents[node]
        cut[centroid] = True
        tops += [child for child in children[centroid] if not cut[child]]
        if centroid != top:
            tops.append(top)
    return sums


_DONE = "node binary, parent binary, conv_id bigint, depth bigint, n_convs bigint, n_children bigint, ends_sha256 string, n_leaves bigint, saved_tokens bigint"
_DONE_SCHEMA = pa.schema([(c.split()[0], {"binary": pa.binary(), "bigint": pa.int64(), "string": pa.string()}[c.split()[1]])
                          for c in _DONE.split(", ")])


def _finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Subtree sums of whole components, from rows sorted by component."""
    rows = (row for batch in batches for row in batch.to_pylist())
    done = []
    for _, component in groupby(rows, key=lambda row: row["component"]):
        component = list(component)
        place = {row["node"]: n for n, row in enumerate(component)}
        sums = subtree_sums([place.get(row["parent"], -1) for row in component],
                            [(row["leaf"], row["saved"]) for row in component])
        done += [(*(row[f.name] for f in list(_DONE_SCHEMA)[:-2]), leaves + row["leaves_below"], saved + row["saved_below"])
                 for row, (leaves, saved) in zip(component, sums)]
        if len(done) >= BATCH_ROWS:
            yield _batch(done, _DONE_SCHEMA)
            done = []
    yield _batch(done, _DONE_SCHEMA)


def _centroids(nodes: DataFrame, most: int) -> DataFrame:
    """Where to cut the components of more than `most` nodes.

    The nodes with over half of a component's turns below them are the path
    from its top to its centroid.
    """
    large = nodes.where("NOT cut").groupBy("component").agg(
        F.count("*").alias("size"), F.max("turns_below").alias("turns")).where(F.col("size") > most).drop("size")
    return nodes.where("NOT cut").join(large, "component").where("2 * turns_below > turns").groupBy("component").agg(
        F.max("turns").alias("turns"), F.max(F.struct("depth", "node", "turns_below")).alias("centroid"))


def _cut(nodes: DataFrame, steps: DataFrame, centroids: DataFrame) -> DataFrame:
    """`nodes` with their components cut at the `centroids`.

    A node lies below a centroid if its first conversation passes there, which
    also tells the branch, its component from now on.
    """
    branches = steps.join(centroids.selectExpr("component AS cut_at", "centroid.node AS parent"), "parent").selectExpr(
        "cut_at", "conv_id AS passing", "node AS branch")
    placed = nodes.join(centroids, "component", "left").join(
        branches, (F.col("component") == F.col("cut_at")) & (F.col("conv_id") == F.col("passing")), "left").selectExpr(
        *nodes.columns, "centroid.turns_below AS turns_cut", "branch",
        "NOT cut AND centroid IS NOT NULL AND branch IS NOT NULL AND depth > centroid.depth AS below",
        "NOT cut AND centroid IS NOT NULL AND node = centroid.node AS here",
        "NOT cut AND centroid IS NOT NULL AND 2 * turns_below > turns AS on_path")
    totals = materialize(placed.where("below OR here").groupBy("component").agg(
        F.sum("leaf").alias("leaves"), F.sum("saved").alias("saving")), "subtree-totals")
    return placed.join(totals, "component", "left").selectExpr(
        "node", "parent", "conv_id", "depth", "n_convs", "n_children", "ends_sha256", "leaf", "saved",
        "CASE WHEN below THEN branch ELSE component END AS component", "cut OR here AS cut",
        "turns_below - CASE WHEN on_path AND NOT here THEN turns_cut ELSE 0 END AS turns_below",
        "leaves_below + CASE WHEN on_path THEN leaves ELSE 0 END AS leaves_below",
        "saved_below + CASE WHEN on_path THEN saving ELSE 0 END AS saved_below")


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """The tree of shared beginnings of (`conv_id`, `turns`) rows, `turns` being an array of (role, text).

    One row per node: `conv_id`, the smallest of its conversations, and `depth`,
    its number of turns, which together name it; `parent_conv_id`; `n_convs`
    that begin with it; `n_children`; `n_leaves` of its subtree; `saved_tokens`,
    the words of its subtree that need no second reading if every node is read
    once; and `ends_sha256` of the comma-joined ids of conversations that end here.

    Null roles, texts and turns count as empty; a conversation without turns
    ends at the root.  Rows without a conv_id are left out, and other columns
    ignored.  Without conversations there is no node.
    """
    steps = materialize(conversations.where("conv_id IS NOT NULL").selectExpr("CAST(conv_id AS BIGINT) AS conv_id", "turns").mapInArrow(
        _steps, "node binary, parent binary, conv_id bigint, depth bigint, tokens bigint, turns_below bigint"), "conversation-steps")
    nodes = materialize(tree_nodes(steps).withColumns({
        "component": F.lit(ROOT), "cut": F.lit(False), "leaves_below": F.lit(0).cast("bigint"),
        "saved_below": F.lit(0).cast("bigint")}), "tree-nodes")
    while not (centroids := materialize(_centroids(nodes, COMPONENT_NODES), "centroids")).isEmpty():
        nodes = materialize(_cut(nodes, steps, centroids), "tree-nodes")
    rest = nodes.where("NOT cut").repartition("component").sortWithinPartitions("component").mapInArrow(_finished, _DONE)
    done = rest.unionByName(nodes.where("cut").withColumnsRenamed(
        {"leaves_below": "n_leaves", "saved_below": "saved_tokens"}).select(*rest.columns))
    parents = nodes.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    return done.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
