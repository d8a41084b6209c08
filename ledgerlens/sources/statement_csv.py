"""Raw statement exports in CSV: the declared schema and the three ways of reading them.

The export has nine columns. Their header names contain blanks and dots, which
:func:`ledgerlens.operators.columns.normalize_column_names` turns into the plain names
used everywhere else. The declared schema applies by position, so it works on either
header form.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from operator import xor

from pyspark import RDD
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The nine columns of the statement export, in file order, with their declared types.
STATEMENT_SCHEMA = T.StructType([
    T.StructField("Account_No", T.StringType(), True),
    T.StructField("DATE", T.StringType(), True),
    T.StructField("TRANSACTION_DETAILS", T.StringType(), True),
    T.StructField("CHQ_NO", T.StringType(), True),
    T.StructField("VALUE_DATE", T.StringType(), True),
    T.StructField("WITHDRAWAL_AMT", T.DoubleType(), True),
    T.StructField("DEPOSIT_AMT", T.DoubleType(), True),
    T.StructField("BALANCE_AMT", T.DoubleType(), True),
    T.StructField("EXPORT_FLAG", T.IntegerType(), True),
])

# Options shared by every CSV read of statement lines: a header row, values kept exactly
# as written (no trimming), and a bad cell read as NULL instead of failing the read.
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}
SPLIT_BYTES = 64 << 20


def _reader(spark: SparkSession, multiline: bool):
    # Quoted cells may hold line breaks, so a file is read by one task. An export known
    # to hold none can be split across many tasks with multiline=False.
    return spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multiline).lower())


def read_csv_declared(spark: SparkSession, path: str,
                      schema: T.StructType = STATEMENT_SCHEMA,
                      multiline: bool = True) -> DataFrame:
    """Read CSV (a file or a folder of parts, each with its own header) against a
    declared schema, by position. A cell that does not parse as its type becomes NULL."""
    return _reader(spark, multiline).schema(schema).csv(path)


def read_csv_inferred(spark: SparkSession, path: str, multiline: bool = True, splittable: bool = False) -> DataFrame:
    """Read CSV with a header row, inferring each column's type from its cells.

    Inference scans the whole input once before the job runs; jobs that read the same
    export repeatedly should declare the schema instead.

    ``splittable`` states that every cell with a quote or line break is quoted, as in the
    files of :func:`ledgerlens.sources.sinks.write_csv`. Many tasks then share a large
    file, also if cells hold line breaks.
    """
    def reader(**options: str) -> DataFrameReader:
        return _reader(spark, multiline).option("dateFormat", "yyyy-MM-dd").options(**options)

    names = reader().csv(path).columns if splittable else []
    if len(names) < 2:  # a blank line can be a row of a single column, which a split file would lose
        return reader().schema(_inferred_schema(reader(), path)).csv(path)
    if _lines_are_rows(spark, path):
        lines = {"multiLine": "false", "lineSep": "\n"}
        return reader(**lines).schema(_inferred_schema(reader(**lines), path)).csv(path)
    rows, row = _whole_rows(spark, path), {"multiLine": "true", "lineSep": "\n", "header": "false"}
    # Inference takes the number of columns from the first row, so that is one of empty cells.
    empty = spark.sparkContext.parallelize(["," * (len(names) - 1)], 1)
    found = _inferred_schema(reader(**row), empty.union(rows))
    return reader(**row).schema(T.StructType([T.StructField(n, f.dataType) for n, f in zip(names, found)])).csv(rows)


def _inferred_schema(reader: DataFrameReader, source: str | RDD[str]) -> T.StructType:
    found = reader.options(inferSchema="true", preferDate="true").csv(source).schema
    # Days mixed with times of day are text, as a column is a date only if every cell is a day.
    return T.StructType([
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))
                      else f.dataType) for f in found])


def _lines_are_rows(spark: SparkSession, path: str) -> bool:
    """Whether no cell holds a line break: one would leave a line with an odd number of quotes."""
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    broken = (quotes % 2 == 1) | line.contains("\r")
    return not spark.read.option("lineSep", "\n").text(path).agg(F.bool_or(broken)).first()[0]


def _whole_rows(spark: SparkSession, path: str) -> RDD[str]:
    """The text of each row, without the headers, however many lines it takes.

    A line with an odd number of quotes begins or ends a quoted cell that goes on over lines.
    So the quotes of the splits before tell whether a split begins within a cell. The row is
    then completed by the task that has its first line.
    """
    context = spark.sparkContext
    lines = context.newAPIHadoopFile(
        path, "org.apache.hadoop.mapreduce.lib.input.TextInputFormat", "org.apache.hadoop.io.LongWritable",
        "org.apache.hadoop.io.Text", conf={"textinputformat.record.delimiter": "\n",
                                           "mapreduce.input.fileinputformat.split.maxsize": str(SPLIT_BYTES)})

    def odd_quotes(split: Iterator[tuple[int, str]]) -> Iterator[int]:
        yield sum(text.count('"') for _, text in split) % 2

    def first_row_end(split: Iterator[tuple[int, str]]) -> Iterator[tuple[list[str], bool]]:
        held, ended = [], False
        for _, text in split:
            held.append(text)
            ended = text.count('"') % 2 == 1
            if ended:
                break
        yield held, ended

    within = list(accumulate(lines.mapPartitions(odd_quotes).collect(), xor, initial=0))[:-1]
    begun = [k for k, inside in enumerate(within) if inside]
    ends = dict(zip(begun, context.runJob(lines, first_row_end, begun))) if begun else {}

    def rows(k: int, split: Iterator[tuple[int, str]]) -> Iterator[str]:
        if k in ends:
            for _, text in split:
                if text.count('"') % 2:
                    break
        held, inside, header = [], 0, False
        for at, text in split:
            header = header or at == 0
            held.append(text)
            inside ^= text.count('"') % 2
            if not inside:
                if not header:
                    yield "\n".join(held).removesuffix("\r")
                held, header = [], False
        while held and k + 1 in ends:
            k += 1
            held += ends[k][0]
            if ends[k][1]:
                break
        if held and not header:
            yield "\n".join(held).removesuffix("\r")

    return lines.mapPartitionsWithIndex(rows)


def read_csv_directory(spark: SparkSession, folder: str,
                       schema: T.StructType = STATEMENT_SCHEMA,
                       multiline: bool = True) -> DataFrame:
    """Read every CSV part file of a folder as one table; each part's header is skipped."""
    return read_csv_declared(spark, folder, schema, multiline)
