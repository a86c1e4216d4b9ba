"""Columns that operators add: unused names, and figures of a row's group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def unused_name(df: DataFrame, name: str) -> str:
    """`name`, with as many underscores added as it takes to differ from every column of `df`."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_group_figure(df: DataFrame, keys: list[str], figure: Column) -> DataFrame:
    """`df` with a figure of all rows that share its `keys`; rows with a null key are left out.

    Unlike a window, this combines each group where its rows lie.  Spark then
    sends the figures to the rows if they are few, and else splits large groups.
    """
    return df.join(df.groupBy(*keys).agg(figure), keys)
