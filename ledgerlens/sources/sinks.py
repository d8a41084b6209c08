"""Writing results: CSV and Parquet, always replacing earlier output.

Writes run in parallel, one file per task, by default. ``single_file`` produces exactly
one data file. Two of its forms are meant for small reports only:

* ``"coalesce"`` merges the partitions without a shuffle, so the stage that produces the
  rows also runs as one task. Use it when that stage is cheap (a final aggregate).
* ``"repartition"`` adds one shuffle, so all earlier work stays parallel and only the
  write itself runs as one task.

``"join"``, for CSV of any size, writes parts in parallel, and tasks then copy them side by
side into one file. That needs a folder on a disk that all machines mount; other stores
can't write into the middle of a file, so there it works like ``"coalesce"``.
"""

from __future__ import annotations

import os
import shutil
import tempfile
from itertools import accumulate
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_PART_ROWS = 1_000_000


def _one_file(df: DataFrame, single_file: str | None) -> DataFrame:
    if single_file is None:
        return df
    if single_file == "coalesce":
        return df.coalesce(1)
    if single_file == "repartition":
        return df.repartition(1)
    raise ValueError(f"single_file must be None, 'coalesce', 'repartition' or, for CSV, 'join': {single_file!r}")


def write_csv(df: DataFrame, path: str, single_file: str | None = None) -> None:
    """Write CSV parts, each starting with a header row, replacing earlier output.

    A cell may hold line breaks, so a part is read back by one task; unless one file is
    asked for, parts are kept to CSV_PART_ROWS rows so that reading stays parallel.
    """
    if single_file == "join":
        _write_joined_csv(df, path)
        return
    (_one_file(df, single_file).write.mode("overwrite")
     .option("maxRecordsPerFile", 0 if single_file else CSV_PART_ROWS)
     .options(**CSV_WRITE_OPTIONS).csv(path))


def _write_joined_csv(df: DataFrame, path: str) -> None:
    spark = df.sparkSession
    # A file with the header alone, which the whole one replaces in one step.
    write_csv(spark.createDataFrame([], df.schema), path, single_file="coalesce")
    (header,) = spark.read.text(path).inputFiles()
    if urlsplit(header).scheme != "file":
        write_csv(df, path, single_file="coalesce")
        return
    header = unquote(urlsplit(header).path)
    folder, name = os.path.split(header)
    with tempfile.TemporaryDirectory(prefix="_parts-", dir=folder) as scratch:
        parts, joined = os.path.join(scratch, "parts"), os.path.join(scratch, "joined")
        (df.write.option("maxRecordsPerFile", CSV_PART_ROWS).options(**CSV_WRITE_OPTIONS)
         .option("header", "false").csv(f"file:{parts}"))
        sources = [header, *(os.path.join(parts, p) for p in sorted(os.listdir(parts)) if p.startswith("part-"))]
        starts = accumulate(map(os.path.getsize, sources), initial=0)
        open(joined, "wb").close()

        def copy(part: tuple[str, int]) -> None:
            with open(part[0], "rb") as source, open(joined, "r+b") as target:
                target.seek(part[1])
                shutil.copyfileobj(source, target, 1 << 20)

        spark.sparkContext.parallelize(list(zip(sources, starts)), len(sources)).foreach(copy)
        # Spark's checksum of the header alone doesn't fit the whole file.
        checksum = os.path.join(folder, f".{name}.crc")
        if os.path.exists(checksum):
            os.remove(checksum)
        os.replace(joined, header)


def write_parquet(df: DataFrame, path: str, single_file: str | None = None) -> None:
    """Write Parquet, replacing earlier output."""
    _one_file(df, single_file).write.mode("overwrite").parquet(path)


def read_csv_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` with the schema it was written with."""
    return (spark.read.options(**CSV_WRITE_OPTIONS).option("mode", "PERMISSIVE")
            .option("multiLine", "true").option("lineSep", "\n")
            .schema(schema).csv(path))
