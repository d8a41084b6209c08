"""Running this subpackage's code in Python workers, and cutting long plans by stored tables."""

from __future__ import annotations

import ctypes
import os
import tempfile
import zipfile
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import output_dir

_shipped: set[str] = set()


#: Arrow batches are kept small, as a worker holds several copies of one while it works.
BATCH_BYTES = 8 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Send this package to the executors once per application, like ``--py-files``.

    Also lowers the session's Arrow batches to BATCH_BYTES, so long texts fit in a worker.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if int(spark.conf.get(key).removesuffix("b")) > BATCH_BYTES:
        spark.conf.set(key, f"{BATCH_BYTES}b")
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    root = os.path.dirname(package)
    if os.path.isdir(package):
        archive = os.path.join(tempfile.mkdtemp(prefix="ledgerlens-"), "ledgerlens.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
            for folder, _, names in os.walk(package):
                for name in sorted(names):
                    if name.endswith(".py"):
                        path = os.path.join(folder, name)
                        out.write(path, os.path.relpath(path, root))
        context.addPyFile(archive)
    _shipped.add(context.applicationId)


def return_memory() -> None:
    """Give memory that a task has freed back to the machine.

    A worker process goes on to other tasks, also of other jobs, and would keep it otherwise.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def unused_name(name: str, taken: Iterable[str]) -> str:
    """``name``, lengthened until no column among ``taken`` has it; case doesn't tell names apart."""
    lower = {c.lower() for c in taken}
    while name.lower() in lower:
        name += "_"
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the cluster's shared folder and read it again.

    Later steps then read the table instead of repeating the work, and they can do so
    after executors were lost.
    """
    path = output_dir(df.sparkSession, name, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
