"""Tokenisation of received text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(value: Column | str = "value") -> Column:
    """Array of the line's tokens, cut at every space character (U+0020).

    Empty pieces at the end are dropped, except that the empty line alone
    yields one empty token; a line of only spaces yields none.  Leading and
    interior empty pieces stay ('a  b' gives 'a', '', 'b').  Tabs, carriage
    returns and punctuation stay inside tokens; nothing is case-folded.
    ``rtrim`` removes only U+0020, which is exactly the trailing-empty rule.
    """
    v = F.col(value) if isinstance(value, str) else value
    trimmed = F.rtrim(v)
    return (
        F.when(v == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )
