"""Pick one row per key by an explicit ordering.

Both helpers are aggregations over a struct whose leading fields are the ordering
columns, so Spark combines rows map-side before the shuffle: exact copies of a hot key
collapse in their own task instead of all travelling to one reducer. Ties on the
ordering fall through to the remaining columns, which keeps the choice deterministic
whatever the input order or file split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], largest: bool) -> DataFrame:
    keys = list(keys)
    order = [c for c in order if c not in keys]
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*order, *rest)
    agg = F.max(packed) if largest else F.min(packed)
    out = df.groupBy(*keys).agg(agg.alias("__row")).select(*keys, "__row.*")
    return out.select(*df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the greatest ``order`` tuple per key (NULL sorts lowest)."""
    return _pick(df, keys, order, largest=True)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the smallest ``order`` tuple per key (NULL sorts first)."""
    return _pick(df, keys, order, largest=False)
