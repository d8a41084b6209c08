"""Text transforms on columns.

:func:`capitalize_words` and :func:`uppercase` are built-in Spark expressions.
:func:`apply_text_function` runs a caller's per-value Python function as an Arrow-batched
pandas UDF, for transforms Spark has no expression for.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.session import ship_by_value


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def capitalize_words(text: Column | str, trailing_space: bool = True) -> Column:
    """Upper-case the first character of each word, leaving the rest of it alone.

    Words are separated by single spaces only (two spaces make an empty word; tabs stay
    inside words). Each word is followed by one space, the last one included, unless
    ``trailing_space`` is False. The first character is upper-cased by the full Unicode
    mapping (``ß`` gives ``SS``); nothing is lower-cased. NULL gives NULL.
    """
    words = F.split(_col(text), " ", -1)
    capitalized = F.transform(
        words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, F.lit(2), F.length(w))))
    joined = F.array_join(capitalized, " ")
    return F.concat(joined, F.lit(" ")) if trailing_space else joined


def uppercase(text: Column | str) -> Column:
    """The whole text upper-cased by the full Unicode mapping."""
    return F.upper(_col(text))


def normalize_name(value: str) -> str:
    """Collapse runs of white space to one space, trim, and lower-case (full mapping)."""
    return " ".join(value.split()).lower()


def apply_text_function(fn: Callable[[str], str], text: Column | str) -> Column:
    """Apply a per-value ``str -> str`` function to a text column.

    The function runs in Python workers on Arrow batches; NULL values are passed through
    without calling it. The function is shipped by value, so workers need not be able to
    import the module that defines it and every worker runs the same code.
    """
    module = getattr(fn, "__module__", "") or ""
    if module not in ("builtins", "__main__"):
        ship_by_value(module)
    ship_by_value(__name__)

    def run(values: pd.Series) -> pd.Series:
        return values.map(fn, na_action="ignore")

    return F.pandas_udf(run, "string")(_col(text))
