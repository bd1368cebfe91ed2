"""Shared column helpers: internal names that never clash, word counts, payload text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """One column name per entry of `names` that `df` does not have, whatever its letter case."""
    taken = {c.lower() for c in df.columns}
    fresh = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        fresh.append(name)
    return fresh


def text_or_empty(text: Column) -> Column:
    """The text, null counting as empty."""
    return F.coalesce(text.cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    """Words in the whole text, split at ASCII white space; null has none."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD_PATTERN)).cast("long")
