"""Tokenising lines of text into words.

A line is right-trimmed of spaces (U+0020 only) and split on single spaces.
Every piece is a token, including empty pieces between doubled or leading
spaces; a line of only spaces has no tokens and an empty line has one empty
token.  Tabs and every other character belong to tokens, and nothing is
normalised: tokens compare exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(line) -> Column:
    """Array of the tokens of a line."""
    line = F.col(line) if isinstance(line, str) else line
    trimmed = F.rtrim(line)
    return F.when((F.length(line) > 0) & (F.length(trimmed) == 0), F.array().cast("array<string>")) \
            .otherwise(F.split(trimmed, " "))
