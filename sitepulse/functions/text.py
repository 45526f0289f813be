"""Tokenising text lines the way the word-count job does."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_single_spaces(line: Column) -> Column:
    """Split at every U+0020; keep leading and inner empty tokens, drop trailing ones.

    An empty line gives one empty token and a line of only spaces gives none.
    Tabs and other whitespace stay inside tokens. ``rtrim`` removes only
    U+0020, which is exactly the set of trailing separators.
    """
    trimmed = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )
