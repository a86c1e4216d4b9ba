"""Cleaning of country tables and country-key mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.countries import key_sql, trimmed_sql
from ..functions.formulas import FACTOR_TECHS
from ..functions.numbers import parse_count_sql, parse_number_sql, unparseable_sql
from ..functions.sql import ident, quote
from ..sources.schemas import GAS_JUNK_COLUMNS, NUCLEAR_COUNT_COLUMNS, STATS_COLUMNS
from .joins import maybe_broadcast


def with_country_key(df: DataFrame, aliases: DataFrame, column: str = "country",
                     out: str = "country_key", broadcast_aliases: bool = True) -> DataFrame:
    """Adds the country key of `column`.

    Trim white space; a spelling equal to an alias (exactly: case, accents
    and inner spaces matter) takes the alias's canonical name, any other
    spelling is its own key; null or blank gives a null key.  Against a large
    input the alias table is joined as a broadcast, so a country holding many
    rows causes no skew.
    """
    a = maybe_broadcast(aliases.selectExpr("alias AS _alias", "canonical AS _canonical"),
                        broadcast_aliases)
    keyed = df.withColumn("_trimmed", F.expr(trimmed_sql(column))) \
        .join(a, F.col("_trimmed") == F.col("_alias"), "left")
    return keyed.selectExpr(*[ident(c) for c in df.columns],
                            f"{key_sql('_trimmed', '_canonical')} AS {ident(out)}")


def stats_value_sql(table: str, column: str) -> str:
    """Parsed value of one raw statistics column (counts as int)."""
    if table == "nuclear_stats" and column in NUCLEAR_COUNT_COLUMNS:
        return parse_count_sql(column)
    return parse_number_sql(column)


def stats_value_columns(table: str) -> list[str]:
    """The statistics columns of a table; the unnamed gas columns are junk."""
    return [c for c in STATS_COLUMNS[table] if c not in GAS_JUNK_COLUMNS]


def clean_stats(raw: DataFrame, table: str, aliases: DataFrame) -> DataFrame:
    """A raw statistics table as typed numbers, one row per source row.

    Counts of the nuclear table become ints (whole numbers only); the
    unnamed trailing gas columns are dropped whatever they hold.
    """
    cols = stats_value_columns(table)
    keyed = with_country_key(raw.select("country", *cols), aliases, broadcast_aliases=False)
    return keyed.selectExpr("country", "country_key",
                            *[f"{stats_value_sql(table, c)} AS {c}" for c in cols])


def clean_factors(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Factors with a negative (unavailable, -1) or null cost as null.

    Emission factors are kept as given.
    """
    cols = []
    for t in FACTOR_TECHS:
        cols += [f"CASE WHEN {t}_lcoe >= 0 THEN {t}_lcoe END AS {t}_lcoe", f"{t}_co2e"]
    keyed = with_country_key(raw, aliases, broadcast_aliases=False)
    return keyed.selectExpr("country", "country_key", *cols)


def factors_long_sql() -> str:
    """inline(...) of (tech, lcoe, co2e) for every factor technology."""
    entries = ", ".join(f"named_struct('tech', '{t}', 'lcoe', {t}_lcoe, 'co2e', {t}_co2e)"
                        for t in FACTOR_TECHS)
    return f"inline(array({entries}))"


def factors_long(clean: DataFrame) -> DataFrame:
    """One row per country and technology: (country, country_key, tech, lcoe, co2e)."""
    return clean.selectExpr("country", "country_key", factors_long_sql())


def stats_cells(raw: DataFrame, table: str) -> DataFrame:
    """Raw statistics as (table_name, country, column_name, raw_value) cells.

    The trailing unnamed gas columns are not statistics and are left out.
    """
    entries = ", ".join(f"named_struct('column_name', {quote(c)}, 'raw_value', {ident(c)})"
                        for c in stats_value_columns(table))
    return raw.selectExpr(f"{quote(table)} AS table_name", "country", f"inline(array({entries}))")


def unparseable_cells(cells: DataFrame) -> DataFrame:
    """Cells whose text is neither a number nor a no-data mark."""
    return cells.where(unparseable_sql("raw_value"))


def key_conflicts(keyed: DataFrame, table: str) -> DataFrame:
    """Country keys (null included) held by two or more rows of one table."""
    return (keyed.groupBy("country_key")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.array_sort(F.collect_set("country")).alias("spellings"))
            .where(F.col("n_rows") >= 2)
            .selectExpr(f"{quote(table)} AS table_name", "country_key", "n_rows", "spellings"))


def project_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Selects and renames columns whose source names hold dots, slashes,
    brackets or edge spaces (`{"Solar.LCoE": "solar_lcoe", ...}`)."""
    return df.selectExpr(*[f"{ident(src)} AS {ident(dst)}" for src, dst in mapping.items()])


def clean_numeric(df: DataFrame, columns) -> DataFrame:
    """Parses raw text columns into doubles in one pass (no-data marks,
    '%', inner spaces handled as in the statistics tables); other columns
    are kept as they are."""
    targets = set(columns)
    return df.selectExpr(*[f"{parse_number_sql(c)} AS {ident(c)}" if c in targets else ident(c)
                           for c in df.columns])
