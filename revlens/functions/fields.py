"""Column helpers for the ``key: value`` review record layout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The separator between a key and its value inside a record line.
FIELD_SEPARATOR = ": "

# A line ends at a line feed; a carriage return right before it belongs to the break.
LINE_BREAK = r"\r?\n"


def split_lines(body: Column) -> Column:
    """Array of the record's lines (trailing empty lines kept)."""
    return F.split(body, LINE_BREAK, -1)


def field_value(line: Column, truncate: bool = True) -> Column:
    """The value of a ``key: value`` line.

    With ``truncate`` the value stops at its own first ``": "`` (so
    ``text: Verdict: great`` gives ``Verdict``); this is the default because
    titles, training texts and deduplication of the clean table are defined
    on it.  Without it the whole remainder is kept.
    A line without the separator gives null; callers reject such records.
    """
    found = F.instr(line, FIELD_SEPARATOR)
    if truncate:
        value = F.substring_index(F.substring_index(line, FIELD_SEPARATOR, 2), FIELD_SEPARATOR, -1)
    else:
        value = F.substr(line, found + len(FIELD_SEPARATOR))
    return F.when(found > 0, value)


def evaluated_once(df):
    """``df`` behind a generator, so later filters cannot be pushed into its projection.

    Catalyst pushes a filter below a projection by substituting the projected
    expressions into the condition; for an expensive expression (splitting a
    whole record) referenced by several conditions that means evaluating it
    once per reference.  A one-element ``inline`` keeps the values computed once.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))
