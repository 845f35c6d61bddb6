"""Column expressions that cut text into words and tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_words(text: Column) -> Column:
    """Pieces of the text between single U+0020 spaces, empty pieces removed.

    Tabs and other characters stay inside words; case and punctuation are kept.
    """
    return F.filter(F.split(text, " ", -1), lambda w: w != "")


def hashtags(text: Column) -> Column:
    """Words that start with '#', kept exactly (a lone '#' included)."""
    return F.filter(space_words(text), lambda w: w.startswith("#"))


def lower_words(text: Column) -> Column:
    """Lower-cased words split on any run of white space."""
    return F.filter(F.split(F.lower(text), r"\s+", -1), lambda w: w != "")
