"""Name formatting queries over the ``person_names`` table of ``data_dir``.

The ``*_SQL`` constants state in DuckDB SQL what the query beside them returns; the
tests run both and compare. DuckDB upper-cases ``ß`` to ``ẞ`` where the full Unicode
mapping (and Spark) gives ``SS``, so the SQL spells that one mapping out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.text import apply_text_function, capitalize_words, normalize_name, uppercase
from ledgerlens.sources.tables import person_names

CAPITALIZED_NAMES_SQL = """
SELECT Seqno,
       list_reduce(list_transform(string_split(Name, ' '),
                                  lambda w: CASE WHEN w[1:1] = 'ß' THEN 'SS'
                                                   ELSE upper(w[1:1]) END || w[2:]) || [''],
                   lambda a, b: a || ' ' || b) AS Name
FROM person_names"""


def capitalized_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names with the first letter of each space-separated word upper-cased and a space
    after every word; the other letters are left alone."""
    return person_names(spark, data_dir).select("Seqno", capitalize_words("Name").alias("Name"))


def name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller's per-value function applied to every name; here the name-normalizing
    one: white space collapsed and trimmed, then lower-cased."""
    return person_names(spark, data_dir).select(
        "Seqno", apply_text_function(normalize_name, "Name").alias("name_key"))


# The Unicode mapping of ß to SS is spelled out, as for the capitalized names.
UPPERCASE_NAMES_SQL = """SELECT Seqno, Name, upper(replace(Name, 'ß', 'SS')) AS "Uppercase Name" FROM person_names"""


def uppercase_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names as typed and, beside them, with every letter upper-cased."""
    return person_names(spark, data_dir).select("Seqno", "Name", uppercase("Name").alias("Uppercase Name"))
