"""Country-key expressions.

Sources spell countries differently ('USA', 'United States of America',
' China  ').  The country key of a spelling is found by trimming white space
and looking the result up in the alias table; unknown spellings are their
own key, and a missing or blank spelling has no key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .sql import ident, quote

# Leading or trailing white space.
EDGE_SPACE = r"^\s+|\s+$"


def trimmed_sql(column: str) -> str:
    """Leading and trailing white space removed; inner spaces and case kept."""
    return f"regexp_replace({ident(column)}, {quote(EDGE_SPACE)}, '')"


def trimmed(column: str) -> Column:
    return F.expr(trimmed_sql(column))


def key_sql(trimmed_value: str, canonical: str) -> str:
    """Country key from a trimmed spelling and its alias match (null if none)."""
    return f"CASE WHEN {trimmed_value} <> '' THEN coalesce({canonical}, {trimmed_value}) END"
