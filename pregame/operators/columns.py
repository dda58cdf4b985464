"""Schema conforming: checks and projections decided from ``df.schema`` alone.

These run on the driver while the plan is built and launch no Spark job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MissingColumnsError(ValueError):
    """Tables lack columns that a job needs; ``missing`` names every table and column."""

    def __init__(self, missing: Mapping[str, Sequence[str]]):
        self.missing = {table: list(columns) for table, columns in missing.items()}
        super().__init__("; ".join(f"{table} is missing required columns: {columns}" for table, columns in self.missing.items()))


def missing_columns(df: DataFrame, required: Iterable[str], alternatives: Mapping[str, Sequence[str]] | None = None) -> list[str]:
    """Required names absent from ``df``, in the order given.

    ``alternatives`` lets a required name count as present under another name
    (for example a team key given as ``team_abbr``).
    """
    alternatives = alternatives or {}
    have = set(df.columns)
    return [c for c in required if c not in have and not any(a in have for a in alternatives.get(c, ()))]


def require_columns(
    df: DataFrame,
    required: Iterable[str],
    table_name: str,
    alternatives: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Return ``df`` unchanged, or raise naming the table and all missing columns."""
    missing = missing_columns(df, required, alternatives)
    if missing:
        raise MissingColumnsError({table_name: missing})
    return df


def drop_duplicate_labels(df: DataFrame) -> DataFrame:
    """Keep the first of any columns that share a name (by position)."""
    names = df.columns
    if len(set(names)) == len(names):
        return df
    seen: set[str] = set()
    keep = []
    for i, name in enumerate(names):
        if name not in seen:
            seen.add(name)
            keep.append(i)
    tmp = [f"__c{i}" for i in range(len(names))]
    return df.toDF(*tmp).select([F.col(tmp[i]).alias(names[i]) for i in keep])


def rename_synonyms(df: DataFrame, synonyms: Mapping[str, Sequence[str]]) -> DataFrame:
    """Rename the first synonym found to its canonical name.

    A canonical name that is already present wins and its synonyms are left alone.
    """
    have = set(df.columns)
    renames: dict[str, str] = {}
    for canonical, options in synonyms.items():
        if canonical in have:
            continue
        for option in options:
            if option in have and option not in renames:
                renames[option] = canonical
                break
    return df.withColumnsRenamed(renames) if renames else df


def select_optional(df: DataFrame, core: Sequence[str], optional: Sequence[str] = ()) -> DataFrame:
    """Core columns, then the optional ones that exist, in list order."""
    have = set(df.columns)
    return df.select(*core, *[c for c in optional if c in have and c not in core])


def derive_if_present(
    df: DataFrame,
    name: str,
    inputs: Sequence[str],
    expr: Callable[..., Column],
    cast: str = "double",
) -> DataFrame:
    """Add ``name`` from ``expr(*inputs)`` when every input exists, else an all-NULL column."""
    have = set(df.columns)
    if all(c in have for c in inputs):
        value = expr(*[F.col(c) for c in inputs])
    else:
        value = F.lit(None)
    return df.withColumn(name, value.cast(cast))
