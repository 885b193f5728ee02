"""Words and lines of a text column, as column expressions.

A word is a run of characters other than the six ASCII white-space
characters; case folding touches A to Z only, so results do not depend on a
locale or a Unicode version.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def fold(text: Column) -> Column:
    """``text`` with A to Z in lower case; null stays null."""
    return F.translate(text, UPPER, UPPER.lower())


def words(text: Column) -> Column:
    """Array of the words of ``text``; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")
