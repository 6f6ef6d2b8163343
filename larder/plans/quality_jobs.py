"""Data-quality suites and the nightly run that ties every step together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import analytics as A
from larder.operators import graph as G
from larder.operators import paths as P
from larder.operators import quality as Q
from larder.plans.context import JobContext
from larder.plans.graph_jobs import GraphBuild
from larder.plans.search_jobs import reindex_if_changed
from larder.plans.warehouse_jobs import (DASHBOARD_VIEWS, WAREHOUSE_TABLES, load_warehouse, materialize_views,
                                         read_warehouse)

CANONICAL = ["users", "restaurants", "dishes", "bookings", "orders"]
ANALYSES = ["consumption_trends", "peak_hours", "monthly_growth"]


def run_analyses(ctx: JobContext) -> dict[str, DataFrame]:
    """Write the three analysis results and return them as written."""
    c = ctx.canon
    results = {"consumption_trends": A.consumption_trends(c.orders, c.dishes),
               "peak_hours": A.peak_hours(c.orders, c.bookings),
               "monthly_growth": A.monthly_growth(c.orders)}
    return {name: ctx.publish(df.coalesce(1), f"results/{name}") for name, df in results.items()}


def write_canonical(ctx: JobContext) -> dict[str, DataFrame]:
    """Write canonical tables and quarantines; return the written canonical tables, which later steps of the job read."""
    out = {}
    for name in CANONICAL:
        bad = ctx.canon.quarantine(name)
        if bad is not None:
            ctx.write(bad, f"quarantine/{name}")
        out[name] = ctx.publish(getattr(ctx.canon, name), f"canonical/{name}")
        ctx.canon.read_from(name, out[name])
    return out


def row_count_suite(ctx: JobContext, canonical: dict[str, DataFrame], analyses: dict[str, DataFrame]) -> DataFrame:
    required = {f"canonical_{n}": df for n, df in canonical.items()}
    required.update(analyses)
    required.update({v: ctx.read(f"dashboard/{v}") for v in DASHBOARD_VIEWS})
    readable = {t: read_warehouse(ctx, t) for t in WAREHOUSE_TABLES}
    return Q.row_count_checks(required, readable)


def graph_suite(g: GraphBuild, vertices: DataFrame, edges: DataFrame) -> DataFrame:
    c = g.ctx.canon
    matrix = g.distance_matrix
    queries = {"co_purchases": G.co_purchases(g.contains, c.orders, c.dishes),
               "top_customers": G.top_customers(edges, c.users, c.orders),
               "zone_distance_matrix": matrix, "closest_zone_pair": P.closest_pair(matrix)}
    return Q.graph_checks(g.ctx.spark, G.graph_census(vertices, edges), vertices, queries)


def write_row_counts(ctx: JobContext) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Write all tables that the row-count suite covers; return the suite and the analysis results, both as written."""
    canonical = write_canonical(ctx)
    load_warehouse(ctx).count()
    analyses = run_analyses(ctx)
    materialize_views(ctx)
    return ctx.publish(row_count_suite(ctx, canonical, analyses).coalesce(1), "checks/row_counts"), analyses


def check_row_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row-count suite over canonical tables, analysis results, dashboard snapshots and the warehouse."""
    return write_row_counts(JobContext(spark, source_dir))[0]


def check_analytics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    c = JobContext(spark, source_dir).canon
    return Q.analytics_checks(A.consumption_trends(c.orders, c.dishes), A.peak_hours(c.orders, c.bookings),
                              A.monthly_growth(c.orders))


def check_graph_job(spark: SparkSession, source_dir: str) -> DataFrame:
    g = GraphBuild(JobContext(spark, source_dir))
    return graph_suite(g, g.vertices, g.edges)


def check_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll-up of the row-count, analytics and graph suites.

    The suites share the written canonical tables and analysis results. Each is written before the next one starts, so the
    Spark driver never plans all checks at once.
    """
    ctx = JobContext(spark, source_dir)
    row_counts, analyses = write_row_counts(ctx)
    analytics = ctx.publish(Q.analytics_checks(*(analyses[name] for name in ANALYSES)).coalesce(1), "checks/analytics")
    g = GraphBuild(ctx)
    vertices, edges = ctx.publish(g.vertices, "graph/vertices"), ctx.publish(g.edges, "graph/edges")
    graph = ctx.publish(graph_suite(g, vertices, edges).coalesce(1), "checks/graph")
    return Q.check_summary(row_counts.unionByName(analytics).unionByName(graph))


def nightly_refresh(ctx: JobContext) -> DataFrame:
    """The daily run in dependency order; returns the check summary of the run.

    Each step writes its tables before its dependants start; all writes are
    overwrites, so rerunning after a stop produces the same tables. The search
    mark is saved only after the new index is written.
    """
    canonical = write_canonical(ctx)
    load_warehouse(ctx).count()
    analyses = run_analyses(ctx)
    materialize_views(ctx)
    reindex_if_changed(ctx)
    g = GraphBuild(ctx)
    vertices = ctx.publish(g.vertices, "graph/vertices")
    edges = ctx.publish(g.edges, "graph/edges")
    checks = (row_count_suite(ctx, canonical, analyses)
              .unionByName(Q.analytics_checks(analyses["consumption_trends"], analyses["peak_hours"],
                                              analyses["monthly_growth"]))
              .unionByName(graph_suite(g, vertices, edges)))
    written = ctx.publish(checks.coalesce(1), "checks/results")
    return ctx.publish(Q.check_summary(written).coalesce(1), "checks/summary").orderBy(
        F.col("suite") == "all", "suite")


def nightly_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return nightly_refresh(JobContext(spark, source_dir))
