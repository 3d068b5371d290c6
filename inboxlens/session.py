"""Spark session defaults and durable scratch locations.

The library never picks a machine-local folder on its own: durable writes
(checkpoints, snapshots, streaming progress) go under the folder the cluster
names in ``spark.checkpoint.dir``. Only when that setting is absent, as in a
local test run, a fresh temporary folder is created and registered.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings that matter for the plans in this library: adaptive execution
# re-plans joins at runtime (broadcast only when the measured side is small),
# splits skewed shuffle partitions and coalesces tiny ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "inboxlens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared durable folder for this session.

    Reads ``spark.checkpoint.dir``. When it is unset, a local session (as in
    tests) gets a new temporary folder; any other session fails, because a
    machine-local folder does not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="inboxlens-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the durable root, one per call."""
    return f"{checkpoint_root(spark)}/inboxlens/{purpose}-{uuid.uuid4().hex}"


def job_path(spark: SparkSession, job: str, source: str) -> str:
    """The durable folder of a job over a Parquet source, the same on every run.

    A rerun or restart finds there what earlier runs did. Where ``spark.inboxlens.jobs.dir``
    names a folder for jobs, it depends on the job and the source's address alone, so that the
    source's files may be compacted or expire. Otherwise it lies in the checkpoint folder, and
    a source whose oldest file was replaced counts as a new one.
    """
    root, key = spark.conf.get("spark.inboxlens.jobs.dir", None), (source,)
    if not root:
        root = f"{checkpoint_root(spark)}/inboxlens"
        # Only names, times and sizes are read here, not the files.
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source)
        key = (source, files.agg(F.min(F.struct("modificationTime", "path", "length"))).first()[0])
    name = hashlib.sha256(repr(key).encode()).hexdigest()[:32]
    return f"{root.rstrip('/')}/{job}-{name}"
