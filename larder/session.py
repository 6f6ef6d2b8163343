"""Session settings and the storage locations jobs write to.

Jobs never pick a machine-local temporary folder: written tables live under
the output root (``spark.larder.output.dir`` or, when unset, a ``larder``
folder in the session's ``spark.sql.warehouse.dir``), and lineage is cut with
reliable checkpoints in the folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.larder.output.dir"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Settings a job relies on; applied to an existing session where they are not
# fixed at start-up.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.orc.compression.codec": "snappy",
}


def build_session(master: str = "local[*]", app_name: str = "larder", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``shuffle_partitions`` defaults to 8 on a local master; on a cluster the session's own setting stands.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions or master.startswith("local"):
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or 8))
    for key, value in {**RUNTIME_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings jobs depend on to an existing session."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def output_root(spark: SparkSession) -> str:
    """Root folder for written tables, results and job state.

    On a cluster, driver and executors must share it. A ``file:`` path can be such a folder, mounted on every machine.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/larder"
    return root.rstrip("/")


def source_store(spark: SparkSession, source_dir: str) -> str:
    """Folder under the output root that belongs to one set of source tables.

    Results and stored marks of different source snapshots never mix.
    """
    clean = source_dir.rstrip("/")
    tag = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(clean)) or "source"
    digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:10]
    return f"{output_root(spark)}/{tag}-{digest}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder, set under the output root if the session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{output_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


@contextmanager
def shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query planned in this block when the query ends."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the reliable checkpoint folder and drop its lineage.

    Its shuffle files go as well, so the steps of a job do not add up on disk.
    """
    checkpoint_dir(df.sparkSession)
    with shuffle_cleanup(df.sparkSession):
        return df.select("*").checkpoint(eager=True)  # planned anew, as the setting is read when a query is planned
