"""Read raw source tables with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.schemas import RAW

FILES_PER_BATCH = 1000


def read_raw(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table ``{source_dir}/{name}.{fmt}`` with its declared schema."""
    path = f"{source_dir.rstrip('/')}/{name}.{fmt}"
    return spark.read.schema(RAW[name]).format(fmt).load(path)


def stream_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table as a stream of arriving files, whether it is a single file or a folder of them.

    The path is a pattern because a stream takes a single file only that way.
    """
    return (spark.readStream.schema(RAW[name]).option("maxFilesPerTrigger", FILES_PER_BATCH)
            .parquet(f"{source_dir.rstrip('/')}/{name}[.]parquet"))


class Sources:
    """Lazily read raw tables of one source folder; each table is read once per job."""

    def __init__(self, spark: SparkSession, source_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.source_dir = source_dir
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.source_dir, name, self.fmt)
        return self._cache[name]
