"""Helpers for writing Spark SQL expression text.

Expressions are built as SQL text and handed to Spark in one call
(``F.expr`` / ``selectExpr``); Spark parses them into the same Catalyst
expressions as the Column API, at a fraction of the client-side cost.
"""

from __future__ import annotations


def quote(text: str) -> str:
    """A Spark SQL string literal for `text`."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    """A back-quoted column name (column names may hold dots or spaces)."""
    return "`" + name.replace("`", "``") + "`"


def num(value: float) -> str:
    """A double literal."""
    return f"{float(value)!r}D"


def add(*terms: str) -> str:
    """Left-to-right sum of SQL terms."""
    return "(" + " + ".join(terms) + ")"
