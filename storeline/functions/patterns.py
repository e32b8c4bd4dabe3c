"""Search patterns: case-insensitive substring match with live % and _ wildcards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_pattern(term: Column) -> Column:
    """LIKE pattern that finds ``term`` anywhere in a text.

    ``%`` and ``_`` in the term stay wildcards; every other character is
    literal, so the escape character itself is escaped.
    """
    escaped = F.regexp_replace(term, r"\\", r"\\\\")
    return F.concat(F.lit("%"), escaped, F.lit("%"))


def matches(text: Column, term: Column) -> Column:
    """Case-insensitive (not accent-insensitive) substring match of ``term`` in ``text``."""
    return F.ilike(text, contains_pattern(term))


def matches_column(text: Column, term: Column) -> Column:
    """``matches`` for a per-row term.

    A LIKE pattern that is not a constant is compiled to a regex for every
    row, so terms without wildcards use a plain containment test on the
    lower-cased strings, which is the same match.
    """
    plain = F.instr(F.lower(text), F.lower(term)) > 0
    return F.when(term.rlike("[%_]"), matches(text, term)).otherwise(plain)
