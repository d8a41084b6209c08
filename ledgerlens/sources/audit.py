"""Auditing a CSV export against its declared schema, in one distributed pass.

The export is read with every column as text. One aggregation then counts, per column,
the empty cells, the cells that do not fit the declared type, and the cells that rule
out each candidate type of inference. The nine result rows are built from that single
aggregated row; nothing is collected to the driver.

Inference follows the usual order: a column is ``int`` when every non-empty cell is a
32-bit integer literal, else ``bigint`` for 64-bit literals, else ``double`` for decimal
numbers, else ``date`` when every cell is an exact ``yyyy-MM-dd`` day, else ``string``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.ledger import parse_day
from ledgerlens.sources.statement_csv import CSV_READ_OPTIONS

# An optionally signed run of digits.
INTEGER_LITERAL = r"^[+-]?[0-9]+\z"
# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), and an optional exponent, as Spark writes large doubles (1.2E7).
DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_INFERENCE_ORDER = ["int", "bigint", "double", "date"]


def _fits(cell: Column, type_name: str) -> Column:
    if type_name == "int":
        return cell.rlike(INTEGER_LITERAL) & cell.try_cast("int").isNotNull()
    if type_name == "bigint":
        return cell.rlike(INTEGER_LITERAL) & cell.try_cast("bigint").isNotNull()
    if type_name == "double":
        return cell.rlike(DECIMAL_LITERAL)
    if type_name == "date":
        return parse_day(cell).isNotNull()
    if type_name == "string":
        return F.lit(True)
    raise ValueError(f"no cell check for type {type_name!r}")


def _type_name(data_type: T.DataType) -> str:
    return {T.IntegerType(): "int", T.LongType(): "bigint", T.DoubleType(): "double",
            T.DateType(): "date", T.StringType(): "string"}.get(data_type,
                                                                 data_type.simpleString())


def schema_audit(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Per declared column: declared and inferred type, empty cells and bad cells.

    Columns are matched by position, as the declared schema applies by position.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema])
    # quoted texts may hold line breaks
    cells = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", "true").schema(as_text).csv(path)

    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, field in enumerate(schema.fields):
        cell = F.col(f"`{field.name}`")
        present = cell.isNotNull()
        declared = _type_name(field.dataType)
        aggs.append(F.count_if(~present).alias(f"n{i}"))
        aggs.append(F.count_if(present & ~_fits(cell, declared)).alias(f"b{i}"))
        for t in _INFERENCE_ORDER:
            aggs.append(F.count_if(present & ~_fits(cell, t)).alias(f"m{i}_{t}"))
    counts = cells.agg(*aggs)

    rows = []
    for i, field in enumerate(schema.fields):
        inferred = F.lit("string")
        for t in reversed(_INFERENCE_ORDER):
            inferred = F.when(F.col(f"m{i}_{t}") == 0, F.lit(t)).otherwise(inferred)
        # a column without any non-empty cell has nothing to infer from
        inferred = F.when(F.col(f"n{i}") == F.col("_rows"), F.lit("string")).otherwise(inferred)
        rows.append(F.struct(F.lit(field.name).alias("column_name"),
                             F.lit(_type_name(field.dataType)).alias("declared_type"),
                             inferred.alias("inferred_type"),
                             F.col(f"n{i}").alias("null_cells"),
                             F.col(f"b{i}").alias("bad_cells")))
    return counts.select(F.inline(F.array(*rows)))
