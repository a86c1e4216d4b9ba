"""Joins against country-level tables, with checked broadcasts and key guards.

Country tables (factors, statistics, aliases, tariffs, the derived profile)
hold one row per country, so they are tiny next to the surveys.  They are
broadcast only after their row counts have been checked against a bound;
beyond the bound the join is left to Spark's shuffle join and adaptive
execution.  Broadcasting them also keeps a country that holds a large share
of all suppliers from skewing a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest country-level table that is broadcast (rows).  The world has a few
# hundred countries; the bound leaves room for sub-national keys.
MAX_BROADCAST_ROWS = 100_000


def row_counts(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of several tables in one Spark job (Parquet answers a count
    from its footers).  Only the counts come back to the driver, never rows."""
    tagged = reduce(DataFrame.unionByName,
                    [df.select(F.lit(name).alias("t")) for name, df in tables.items()])
    rows = tagged.groupBy("t").agg(F.count(F.lit(1)).alias("n")).collect()
    counts = {name: 0 for name in tables}
    counts.update({r["t"]: r["n"] for r in rows})
    return counts


def maybe_broadcast(df: DataFrame, fits: bool) -> DataFrame:
    """Broadcast hint only when the size check passed."""
    return F.broadcast(df) if fits else df


def require_unique_key(df: DataFrame, key: str, label: str) -> DataFrame:
    """One row per non-null key, failing the job when a key repeats.

    A repeated key would multiply the rows of every join on it, so the job
    raises instead.  Rows with a null key never join and are dropped here.
    The check is an aggregate inside the plan: no extra job, no collect.
    """
    others = [c for c in df.columns if c != key]
    counted = (df.where(F.col(key).isNotNull())
               .groupBy(key)
               .agg(F.count(F.lit(1)).alias("_rows"), *[F.first(c).alias(c) for c in others]))
    message = F.concat(F.lit(f"{key} held by more than one row of {label}: "), F.col(key))
    guarded: Column = F.when(F.col("_rows") > 1, F.raise_error(message)).otherwise(F.col(key))
    return counted.select(guarded.alias(key), *others)
