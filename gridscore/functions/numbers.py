"""Parsing of raw statistics text into numbers.

Country statistics arrive as text: '-' or an empty cell for no data, '%'
after shares, spaces between thousands ('7 676') and around values.  The
rule: delete every '%' and white-space character; what is left must be a
plain decimal number (optional sign, digits, optional '.' and digits),
otherwise the value is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .sql import ident, quote

# Characters deleted before parsing: percent signs and any white space.
STRIPPED_CHARACTERS = r"[%\s]"
# A plain decimal number: optional sign, digits, optional '.' and digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Cell texts that mean "no data" once stripped.
NO_DATA_MARKS = ("", "-")

_INT_MAX = 2147483647


def stripped_sql(column: str) -> str:
    """The cell text with every '%' and white-space character removed."""
    return f"regexp_replace({ident(column)}, {quote(STRIPPED_CHARACTERS)}, '')"


def parse_number_sql(column: str) -> str:
    """Raw text to double; null for no-data marks and non-numeric text."""
    s = stripped_sql(column)
    return f"CASE WHEN {s} RLIKE {quote(DECIMAL_PATTERN)} THEN CAST({s} AS DOUBLE) END"


def parse_count_sql(column: str) -> str:
    """Raw text to int when it parses to a whole number, else null."""
    v = parse_number_sql(column)
    return (f"CASE WHEN ({v}) = floor({v}) AND abs({v}) <= {_INT_MAX} "
            f"THEN CAST({v} AS INT) END")


def unparseable_sql(column: str) -> str:
    """True for a cell holding text that is neither a number nor a no-data mark."""
    s = stripped_sql(column)
    marks = ", ".join(quote(m) for m in NO_DATA_MARKS)
    return (f"({ident(column)} IS NOT NULL AND {s} NOT IN ({marks}) "
            f"AND NOT ({s} RLIKE {quote(DECIMAL_PATTERN)}))")


def parse_number(column: str) -> Column:
    return F.expr(parse_number_sql(column))


def parse_count(column: str) -> Column:
    return F.expr(parse_count_sql(column))


def is_unparseable(column: str) -> Column:
    return F.expr(unparseable_sql(column))
