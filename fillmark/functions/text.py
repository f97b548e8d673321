"""Token-symbol normalisation.

Look-alike tokens carry symbols that differ from a listed token's only by
case, surrounding white space or compatibility forms (full-width letters).
Spark has no Unicode normalisation function, so NFKC runs in a vectorised
pandas UDF; callers apply it to distinct symbols, not to every row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from fillmark.functions.shipping import ship_by_value
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def normalize_symbol_text(s: str | None) -> str | None:
    """NFKC form, surrounding white space removed, upper-cased; other scripts stay distinct."""
    if s is None:
        return None
    return unicodedata.normalize("NFKC", s).strip().upper()


def normalize_pair_text(pair: str | None) -> str | None:
    """Both sides of a pair spelling (split at the first '-') normalised, sorted and joined by '-'."""
    if pair is None:
        return None
    parts = [normalize_symbol_text(p) for p in pair.split("-", 1)]
    return "-".join(sorted(parts))


ship_by_value(__name__)


@pandas_udf(StringType())
def normalize_symbol(s: pd.Series) -> pd.Series:
    return s.map(normalize_symbol_text, na_action="ignore")


@pandas_udf(StringType())
def normalize_pair(s: pd.Series) -> pd.Series:
    return s.map(normalize_pair_text, na_action="ignore")


def unordered_pair(a, b):
    """(smaller, larger) of two text columns, so a pair's direction does not matter."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.least(a, b), F.greatest(a, b)
