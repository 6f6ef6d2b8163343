"""What jobs that write many tables leave for their later steps."""

from __future__ import annotations

import re
import time

from pyspark.sql import functions as F

from larder.plans.context import JobContext
from larder.plans.quality_jobs import write_canonical
from larder.session import cut_lineage
from larder.sources.store import write_table


def shuffle_files(spark) -> set[str]:
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return set(re.findall(r"shuffle_\d+_\d+_\d+\.data", disk.getAllFiles().mkString(",")))


def test_later_steps_read_written_canonical_tables(spark, small):
    ctx = JobContext(spark, small)
    before = {name: sorted(map(str, df.collect())) for name, df in ctx.canon.tables.items()}
    rejected = ctx.canon.quarantine("orders").count()
    write_canonical(ctx)
    for name, df in ctx.canon.tables.items():
        assert all(f"/canonical/{name}/" in file for file in df.inputFiles())
        assert sorted(map(str, df.collect())) == before[name]
    assert ctx.canon.quarantine("orders").count() == rejected


def test_a_written_table_leaves_no_shuffle_files(spark, tmp_path):
    before = shuffle_files(spark)
    write_table(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count(), f"file:{tmp_path}/table")
    end = time.monotonic() + 20
    while shuffle_files(spark) - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert spark.read.parquet(f"file:{tmp_path}/table").count() == 10


def test_a_cut_lineage_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    counts = spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count()
    cut = cut_lineage(counts)
    end = time.monotonic() + 20
    while shuffle_files(spark) - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert sorted(cut.collect()) == sorted(counts.collect()) == [(k, 100) for k in range(10)]
