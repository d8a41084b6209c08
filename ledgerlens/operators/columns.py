"""Column-level operators: naming, renaming, dropping, picking and deriving columns.

Each is a plain ``DataFrame -> DataFrame`` function meant for ``DataFrame.transform``.
They only add projections to the plan, which Catalyst merges into one.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame


def quote(name: str) -> str:
    """Backtick-quote a column name so that dots and blanks are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Replace every blank in every column name with ``_`` (no trimming, no case change).

    Two columns that would end up with the same name are an error, naming both.
    """
    new_names = [name.replace(" ", "_") for name in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, new_names):
        if new in seen:
            raise ValueError(
                f"columns {seen[new]!r} and {old!r} would both be named {new!r}")
        seen[new] = old
    return df.toDF(*new_names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by their literal names (dots allowed); absent names are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns by literal name; absent names are ignored."""
    return df.drop(*names)


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep the named columns in the given order; ``*`` keeps every column."""
    cols = list(columns)
    if cols == ["*"]:
        return df
    return df.select(*[quote(c) for c in cols])


def derive_columns(df: DataFrame, mapping: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns: an existing name is replaced in place, a new one appended."""
    return df.withColumns(dict(mapping))
