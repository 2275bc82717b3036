"""Spark session settings and the shared work folder of a run."""

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for; a cluster's own spark-defaults still apply.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "cellscope", master=None, conf=None) -> SparkSession:
    """A session with the defaults above, plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    Only a local-mode session without either setting gets a fresh folder of
    its own; on a cluster a missing setting is an error, because a machine-
    local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output")
        root = tempfile.mkdtemp(prefix="cellscope-")
        spark.sparkContext.setCheckpointDir(root)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder; return it."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(work_root(spark), "rdd-checkpoints"))
    return spark.sparkContext.getCheckpointDir()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work root."""
    path = os.path.join(work_root(spark), "cellscope-runs", f"{job}-{uuid.uuid4().hex[:12]}")
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` into the shared work folder and read it back, for results that several steps use."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Jobs that run Python inside tasks (the name normaliser, the re-send
    filter's state function) need ``cellscope`` on the workers' path; the
    package is zipped once per application and added with ``addPyFile``,
    which copies it to each executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="cellscope-pkg-")
    archive = shutil.make_archive(
        os.path.join(staging, "cellscope"), "zip",
        root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir),
    )
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
