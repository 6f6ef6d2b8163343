"""Shared state of one job run over one source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.session import configure, source_store
from larder.sources.canonical import Canonical
from larder.sources.raw import Sources
from larder.sources.store import complete_versions, new_version, read_table, write_table


class JobContext:
    """Raw and canonical tables of ``source_dir`` plus the folder results are written to."""

    def __init__(self, spark: SparkSession, source_dir: str, store: str | None = None):
        self.spark = configure(spark)
        self.source_dir = source_dir
        self.sources = Sources(spark, source_dir)
        self.canon = Canonical(self.sources)
        self.store = store or source_store(spark, source_dir)

    def raw(self, name: str) -> DataFrame:
        return self.sources[name]

    def path(self, name: str) -> str:
        return f"{self.store}/{name}"

    def write(self, df: DataFrame, name: str, fmt: str = "parquet") -> str:
        """Write ``df`` as a new version of table ``name`` and return its folder."""
        version = new_version(self.path(name))
        write_table(df, version, fmt)
        return version

    def publish(self, df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
        """Write ``df`` as a new version of table ``name`` and return that version."""
        return read_table(self.spark, self.write(df, name, fmt), fmt)

    def read(self, name: str, fmt: str = "parquet") -> DataFrame | None:
        """The newest complete version of table ``name``, or None if there is none."""
        versions = complete_versions(self.spark, self.path(name))
        return read_table(self.spark, versions[0], fmt) if versions else None
