"""Collapsing repeated rows.

Both helpers aggregate instead of ranking with a window: ``max_by`` and
``first`` combine partially on the map side, so repeats shrink before the
shuffle and no key's rows need sorting in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str, drop_null_keys: bool = True) -> DataFrame:
    """One row per key: the values of the row with the largest ``order_col``.

    Rows tied on ``order_col`` must be copies; any of them is returned.
    """
    cols = df.columns
    if drop_null_keys:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    row = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order_col))
    return df.groupBy(*keys).agg(row.alias("_row")).select("_row.*")


def distinct_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One arbitrary row per key, for tables whose rows equal in ``keys`` are copies."""
    return df.dropDuplicates(list(keys))
