"""Unicode forms of text, for which Spark has no function of its own."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _without_marks(text: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c) and unicodedata.category(c)[0] != "M")


@F.pandas_udf(T.StringType())
def tidy(text: pd.Series) -> pd.Series:
    """Composed form (NFC), without white space at the ends and with single spaces inside."""
    return text.map(lambda t: unicodedata.normalize("NFC", " ".join(t.split())), na_action="ignore")


@F.pandas_udf(T.StringType())
def plain(text: pd.Series) -> pd.Series:
    """Tidy text without case and accents; equal for all spellings of a name."""
    return text.map(lambda t: _without_marks(_without_marks(" ".join(t.split())).lower()), na_action="ignore")


@F.pandas_udf(T.StringType())
def composed_lower(text: pd.Series) -> pd.Series:
    """Lower case in composed form (NFC)."""
    return text.map(lambda t: unicodedata.normalize("NFC", unicodedata.normalize("NFC", t).lower()), na_action="ignore")
