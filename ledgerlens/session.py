"""Session helpers: building a session and finding shared storage for job outputs.

Jobs that write files (exports, reports, stream sinks and checkpoints) put them under
the folder the cluster names in ``spark.checkpoint.dir``. On a cluster that folder is on
shared storage (HDFS, S3, ...) so that every executor and a restarted driver see the same
files. A machine-local temporary folder is only ever chosen for a ``local[...]`` master
when no checkpoint folder is configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # per-key state of streams is kept on disk rather than in executor memory
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # counting the rows of that state would look up every key once more
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and a UTC session clock."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a private one only for local masters.

    On a cluster the folder must be configured (``spark.checkpoint.dir``), because a
    folder local to the driver machine is invisible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write outputs or checkpoints "
            "need a folder on shared storage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-"))
    return sc.getCheckpointDir()


def output_dir(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """Folder for one named output of this application, under the checkpoint root.

    Outputs of one application share a subfolder named after its application id, so
    two applications never overwrite each other. ``fresh`` adds a unique suffix, for
    state (stream checkpoints, stored tables) that one call must own alone.
    """
    app = spark.sparkContext.applicationId
    leaf = f"{name}-{uuid.uuid4().hex[:12]}" if fresh else name
    return "/".join([checkpoint_root(spark).rstrip("/"), f"outputs-{app}", leaf])


def ship_by_value(module_name: str) -> None:
    """Send a module's functions to Python workers by value rather than by import path.

    Functions that run in Python workers (pandas UDFs, stateful group functions) are
    normally pickled as references to their module, which then must be importable on
    every executor. Shipping by value makes the workers run exactly the driver's code
    without installing the package there.
    """
    import sys

    from pyspark import cloudpickle

    module = sys.modules.get(module_name)
    if module is not None:
        cloudpickle.register_pickle_by_value(module)
