"""Data-quality suites: rows of ``(suite, check, observed, status)`` and their roll-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECK_SCHEMA = "suite string, check string, observed bigint, status string"
GRAPH_MINIMUMS = {"user": 5, "restaurant": 3, "product": 5, "order": 10, "zone": 3}
GRAPH_EDGE_TYPES = ["placed", "ordered_at", "contains", "belongs_to", "located_in", "connects"]


def _check(suite: str, name: str, observed, passed) -> DataFrame:
    """One check row from a one-row DataFrame of ``observed`` (column) and a pass condition."""
    return observed.select(F.lit(suite).alias("suite"), F.lit(name).alias("check"),
                           F.col("observed").cast("long").alias("observed"),
                           F.when(passed, F.lit("pass")).otherwise(F.lit("fail")).alias("status"))


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("observed"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_count_checks(required: dict[str, DataFrame], readable: dict[str, DataFrame | None]) -> DataFrame:
    """Required tables pass with at least one row; warehouse tables pass when they can be read."""
    parts = [_check("row_counts", name, _count(df), F.col("observed") > 0) for name, df in required.items()]
    spark = next(iter(required.values())).sparkSession
    for name, df in readable.items():
        if df is None:
            parts.append(spark.createDataFrame([("row_counts", name, 0, "fail")], CHECK_SCHEMA))
        else:
            parts.append(_check("row_counts", name, _count(df), F.lit(True)))
    return _union(parts)


def analytics_checks(trends: DataFrame, peaks: DataFrame, growth: DataFrame) -> DataFrame:
    """Rows present, several categories and hours, and some order growth in the analysis results."""
    s = "analytics"
    positive = F.col("observed") > 0
    return _union([
        _check(s, "consumption_rows", _count(trends), positive),
        _check(s, "categories", trends.agg(F.countDistinct("category").alias("observed")), F.col("observed") > 1),
        _check(s, "peak_rows", _count(peaks), positive),
        _check(s, "hours", peaks.agg(F.countDistinct("hour").alias("observed")), F.col("observed") > 1),
        _check(s, "growth_rows", _count(growth), positive),
        _check(s, "growth_values", growth.agg(F.count("orders_growth_pct").alias("observed")), positive),
    ])


def graph_checks(spark: SparkSession, census: DataFrame, vertices: DataFrame, queries: dict[str, DataFrame]) -> DataFrame:
    """Vertex minimums, edge types present, key graph queries non-empty and some home delivery."""
    s = "graph"
    wanted = [("vertex", label, minimum) for label, minimum in GRAPH_MINIMUMS.items()] + [
        ("edge", t, 1) for t in GRAPH_EDGE_TYPES]
    thresholds = spark.createDataFrame(wanted, "kind string, label string, minimum long")
    joined = thresholds.join(census, ["kind", "label"], "left").select(
        F.lit(s).alias("suite"), F.col("label").alias("check"), F.coalesce("n", F.lit(0)).cast("long").alias("observed"),
        F.when(F.coalesce("n", F.lit(0)) >= F.col("minimum"), F.lit("pass")).otherwise(F.lit("fail")).alias("status"))
    parts = [joined]
    for name, df in queries.items():
        parts.append(_check(s, name, _count(df), F.col("observed") > 0))
    deliveries = vertices.filter((F.col("label") == "order") & (F.col("delivery_type") == "delivery"))
    parts.append(_check(s, "home_delivery", _count(deliveries), F.col("observed") > 0))
    return _union(parts)


def check_summary(checks: DataFrame) -> DataFrame:
    """Per suite and overall ('all'): totals by status; a suite passes when nothing failed."""
    agg = checks.rollup("suite").agg(
        F.count(F.lit(1)).alias("total"), F.count(F.when(F.col("status") == "pass", 1)).alias("ok"),
        F.count(F.when(F.col("status") == "warn", 1)).alias("warned"),
        F.count(F.when(F.col("status") == "fail", 1)).alias("failed"))
    return agg.select(F.coalesce("suite", F.lit("all")).alias("suite"), "total", "ok", "warned", "failed",
                      (F.col("failed") == 0).alias("passed"))
