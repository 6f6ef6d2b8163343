"""Path-based table store with versions.

Each write of a table makes a new version folder that never changes afterwards; a version counts once its writer has
finished and left its success marker. Readers take the newest complete version, so a result stays readable whatever is
written later, and a stopped write leaves the table as it was. Fact tables are replaced month by month: a version holds
the months it was written for, and each month is read from the newest version that has it. Old versions are not deleted
here; a clean-up job may drop those that no reader needs.

Writes go through Spark's writers on the executors; nothing passes through the Spark
driver. A table that must exist even when empty is created with its schema.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.session import shuffle_cleanup


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = (),
                dynamic: bool = False) -> None:
    """Overwrite ``path`` with ``df``.

    With ``dynamic`` and ``partition_by`` set, only the partitions present in
    ``df`` are replaced and every other partition is left as it was.

    Spark removes the write's shuffle files when the table is there, so a job that writes many tables needs no more disk
    than its largest write.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "orc":
        writer = writer.option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        writer = writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    with shuffle_cleanup(df.sparkSession):
        writer.save(path)


def _folders(spark: SparkSession, path: str) -> list[str]:
    """Sub-folders of ``path`` on any Hadoop file system, in order of their names; none if there is no such path."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(str(s.getPath()) for s in fs.listStatus(hadoop_path) if s.isDirectory()) if fs.exists(hadoop_path) else []


def new_version(path: str) -> str:
    """A fresh version folder of the table at ``path``; names sort by time."""
    return f"{path}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def complete_versions(spark: SparkSession, path: str) -> list[str]:
    """Version folders whose write has finished, newest first."""
    return [v for v in reversed(_folders(spark, path)) if table_exists(spark, f"{v}/_SUCCESS")]


def write_months(df: DataFrame, path: str, fmt: str = "orc", touched: DataFrame | None = None) -> None:
    """Write a version that replaces the months (columns year and month) present in ``df`` and no others.

    Months in ``touched`` are replaced even if no row is left for them: each gets a row with nothing but its year and
    month, which readers leave out by the table's key.
    """
    if touched is not None:
        df = df.unionByName(touched.select("year", "month"), allowMissingColumns=True)
    months = df.withColumn("in_year", F.col("year")).withColumn("in_month", F.col("month"))
    write_table(months.hint("rebalance", "year", "month"), new_version(path), fmt, ("in_year", "in_month"))


def month_folders(spark: SparkSession, path: str) -> dict[tuple[str, str], str]:
    """The folder that holds each (year, month): that of the newest version that has it."""
    newest: dict[tuple[str, str], str] = {}
    for version in complete_versions(spark, path):
        for folder in [m for year in _folders(spark, version) for m in _folders(spark, year)]:
            year, month = (part.split("=")[1] for part in folder.rsplit("/", 2)[1:])
            newest.setdefault((year, month), folder)
    return newest


def read_months(spark: SparkSession, path: str, schema, fmt: str = "orc") -> DataFrame:
    """Read each month from the newest version that has it."""
    folders = month_folders(spark, path)
    return spark.read.format(fmt).schema(schema).load(sorted(folders.values())) if folders else spark.createDataFrame([], schema)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists at ``path`` (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Read a table; pass ``schema`` for tables that may still be empty (nothing to infer from)."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def ensure_table(spark: SparkSession, path: str, schema, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> None:
    """Create an empty table with ``schema`` at ``path`` if there is none."""
    if not table_exists(spark, path):
        write_table(spark.createDataFrame([], schema), path, fmt, partition_by)
