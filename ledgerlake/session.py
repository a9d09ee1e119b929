"""Session defaults and the shared work folder.

Jobs that write tables (refreshes, snapshots, streams) place their output under the
cluster's shared checkpoint folder, `spark.checkpoint.dir`, never on a machine-local path.
"""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


# Suggested settings for a large cluster reading on the order of 100 TB: many initial shuffle
# partitions that adaptive execution coalesces to about 256 MB each, 512 MB scan splits,
# skew splitting at 5x the median partition, and RocksDB for streaming state.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "ledgerlake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with adaptive execution and skew-join splitting on.

    Shuffle partition counts, memory and the checkpoint folder come from the caller or the
    cluster's defaults; only settings that the library's semantics rely on are fixed here.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, as named by `spark.checkpoint.dir`.

    When the session names none and runs in local mode (tests, a laptop), a fresh folder
    is created and registered; on a cluster a missing setting is an error, because a
    machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        folder = tempfile.mkdtemp(prefix="ledgerlake-")
        sc.setCheckpointDir(folder)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of `job` under the shared folder."""
    return f"{shared_folder(spark)}/ledgerlake-runs/{job}-{uuid.uuid4().hex}"


def _results(spark: SparkSession, job: str, source: str) -> str:
    return f"{shared_folder(spark)}/ledgerlake-results/{job}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


_RESULT = "folder string, published bigint, version string"


def publish_run(spark: SparkSession, job: str, source: str, folder: str, version: str | None = None) -> None:
    """Make `folder` the current result of `job` over the tables in `source`, in place of earlier ones.

    Call it when all tables of the run are written: readers then see the earlier result or the
    whole new one, never a mix. Nothing is deleted, so queries that still read an earlier run go on.
    `version` names the contents of the tables that the result was made from.
    """
    row = spark.createDataFrame([(folder, time.time_ns(), version)], _RESULT)
    row.coalesce(1).write.mode("append").parquet(_results(spark, job, source))


def latest_run(spark: SparkSession, job: str, source: str, version: str | None = None,
               max_age: float | None = None) -> str | None:
    """The folder that `publish_run` named last for `job` and `source`, None if there is none.

    It is also None if that result was made from another `version` of the tables, or more than
    `max_age` seconds ago, where these are given.
    """
    path = _results(spark, job, source)
    if not path_exists(spark, path):
        return None
    last = spark.read.schema(_RESULT).parquet(path).orderBy("published", ascending=False).first()
    if last is None or version not in (None, last["version"]):
        return None
    if max_age is not None and time.time_ns() - last["published"] > max_age * 1e9:
        return None
    return last["folder"]


def resumed_run(spark: SparkSession, job: str, source: str, inputs: DataFrame) -> str:
    """The folder where a stream keeps its progress and result: that of its last run, or a new one.

    `inputs` lists the files it reads (path, length, modified). A file stream skips every path it
    has taken before and keeps what it made of files that are gone, so once one of these files was
    rewritten or removed the stream starts anew.
    """
    folder = latest_run(spark, job, source)
    if folder:
        known = spark.read.schema(inputs.schema).parquet(f"{folder}/inputs")
        if known.exceptAll(inputs).isEmpty():
            inputs.join(known, "path", "left_anti").write.mode("append").parquet(f"{folder}/inputs")
            return folder
    folder = run_folder(spark, job)
    inputs.write.parquet(f"{folder}/inputs")
    publish_run(spark, job, source, folder)
    return folder


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists on its (Hadoop-compatible) filesystem; runs on the driver."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether `path` names an existing file (not a folder); runs on the driver."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()
