"""Phrase matching on titles and descriptions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The company phrase the mentions table tracks (precomposed capital E acute).
COMPANY_PHRASE = "Vila Ébano"


def escape_like(phrase: str) -> str:
    """Escape LIKE wildcards so '%', '_' and backslash match themselves."""
    return phrase.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")


def contains_phrase(col: Column | str, phrase: str) -> Column:
    """True when the text holds ``phrase`` as an exact substring.

    Case, accents, Unicode form and spaces all count; NULL text gives NULL,
    which a filter drops. Written as LIKE '%...%' so Parquet scans receive it
    as a pushed ``StringContains`` filter.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.like(f"%{escape_like(phrase)}%")


def fold_text(s: str | None) -> str | None:
    """Decompose (NFD), drop combining marks and lower-case."""
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFD", s)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower()


@F.pandas_udf(T.StringType())
def fold(texts: pd.Series) -> pd.Series:
    """Accent- and case-insensitive form of a text column (Arrow-batched)."""
    return texts.map(fold_text, na_action="ignore")


def contains_folded(col: Column | str, phrase: str) -> Column:
    """True when the folded text holds the folded phrase; NULL text is false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.instr(fold(c), fold_text(phrase)) > 0, F.lit(False))
