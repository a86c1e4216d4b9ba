"""Rankings that stay distributed.

``Window.orderBy`` without a partition moves every row into one task, and a
window per country puts a country holding a third of all suppliers into one
task.  The operators here collapse equal values map-side first (ties share a
rank, so only distinct values and their counts matter), then:

* overall rank, medians: sort the distinct values by range over as many tasks
  as they need, count within each range, and add the rows of earlier ranges
  (one row per range, broadcast);
* lowest k per group: salt each group, keep the k smallest distinct values
  per salt, and rank the at most k x salts survivors per group.

Ranks follow SQL ``rank()``: 1 + the number of rows with a strictly smaller
value; null values get no rank and are not counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.scratch import materialize

# Salt buckets per group for the lowest-k selection.
GROUP_SALTS = 32


def _distinct_counts(df: DataFrame, value: str, keys=()) -> DataFrame:
    return (df.where(F.col(value).isNotNull())
            .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n")))


def running_totals(df: DataFrame, order_by: list[str], sums: list[str]) -> DataFrame:
    """`df` with `before_<c>` for each column in `sums`: its sum over all rows that come earlier in `order_by`.

    Rows are sorted by range, summed within each range, and the totals of
    earlier ranges, one row each, are sent to all.  Spark chooses the ranges
    and their number by the data.  They are written once, since another
    evaluation could draw them differently.  Rows that are equal in `order_by`
    should be combined first: they lie in one range.
    """
    ranges = materialize(df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.groupBy("_range").agg(*[F.sum(c).alias(c) for c in sums]).select(
        "_range", *[F.sum(c).over(before).alias(f"_earlier_{c}") for c in sums])
    in_range = Window.partitionBy("_range").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    totals = {f"before_{c}": F.coalesce(F.sum(c).over(in_range), F.lit(0)) + F.coalesce(f"_earlier_{c}", F.lit(0)) for c in sums}
    return ranges.join(F.broadcast(offsets), "_range").select(*df.columns, *[t.alias(name) for name, t in totals.items()])


def overall_rank(df: DataFrame, value: str, out: str) -> DataFrame:
    """`df` with `out` (bigint) = 1 + the number of its rows with a smaller `value`.

    Rows without a value take no part in the join, where they would all meet
    in one task.
    """
    ranks = running_totals(_distinct_counts(df, value), [value], ["_n"]).select(
        value, (F.col("before__n") + 1).cast("long").alias(out))
    ranked = df.where(F.col(value).isNotNull()).join(ranks, value).select(*df.columns, out)
    return ranked.unionByName(df.where(F.col(value).isNull()).withColumn(out, F.lit(None).cast("long")))


def medians(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """The exact median of `value` per `group` (null is a group), as (`group`, `out`).

    All groups are sorted together, so one that holds most rows is spread over
    many tasks.  Of an even number of values, it is the mean of the middle two.
    """
    counts = running_totals(_distinct_counts(df, value, (group,)), [group, value], ["_n"])
    groups = counts.groupBy(group).agg(F.min("before__n").alias("_start"), F.sum("_n").alias("_size"))
    key = groups.withColumnRenamed(group, "_group")
    placed = counts.join(key, F.col(group).eqNullSafe(F.col("_group"))).withColumn("_at", F.col("before__n") - F.col("_start"))
    middle = [f"max(CASE WHEN _at <= {place} AND {place} < _at + _n THEN {value} END)"
              for place in ("((_size - 1) DIV 2)", "(_size DIV 2)")]
    return placed.groupBy(group).agg(F.expr(f"({' + '.join(middle)}) / 2").alias(out))


def lowest_values_per_group(df: DataFrame, group: str, value: str, k: int, out: str,
                            salts: int = GROUP_SALTS) -> DataFrame:
    """The values whose rank within their group is at most k, with `out`, their
    rank (bigint): 1 + the number of rows of the group with a smaller value."""
    counts = _distinct_counts(df, value, keys=(group,))
    salted = counts.withColumn("_salt", F.pmod(F.xxhash64(value), F.lit(salts)))
    per_salt = Window.partitionBy(group, "_salt").orderBy(value)
    candidates = (salted.withColumn("_pos", F.row_number().over(per_salt))
                  .where(F.col("_pos") <= k).drop("_pos", "_salt"))
    before = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return (candidates.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
            .where(F.col("_before") <= k - 1)
            .select(group, value, (F.col("_before") + 1).cast("long").alias(out)))


def lowest_k_per_group(df: DataFrame, group: str, value: str, k: int, out: str) -> DataFrame:
    """Rows whose rank within their group is at most k, ties included, with `out`, that rank.

    Rows with a null value are left out.  The selected values, at most k per
    group, are written first, so that Spark knows their size and sends them to
    the rows only if they are few.
    """
    return df.join(materialize(lowest_values_per_group(df, group, value, k, out), "lowest"), [group, value])
