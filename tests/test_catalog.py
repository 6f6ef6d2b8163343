"""The warehouse by name: tables and views of the catalogue against the tables and reports they stand for."""

from __future__ import annotations

from larder.plans import report_jobs
from larder.plans.context import JobContext
from larder.plans.report_jobs import Star
from larder.plans.warehouse_jobs import declare_warehouse, load_warehouse, star_tables
from larder.sources.catalog import VIEWS


def rows(df):
    return sorted(map(str, df.collect()))


def test_names_give_what_their_queries_give(spark, small, tmp_path):
    ctx = JobContext(spark, small, str(tmp_path / "it's here"))
    schema = declare_warehouse(ctx)
    assert spark.table(f"{schema}.monthly_totals").collect() == []
    load_warehouse(ctx)
    assert declare_warehouse(ctx) == schema
    for name, table in star_tables(Star(ctx)).items():
        shown = spark.table(f"{schema}.{name}")
        assert shown.dtypes == table.dtypes and rows(shown) == rows(table), name
    for name in VIEWS:
        shown, want = spark.table(f"{schema}.{name}"), getattr(report_jobs, f"{name}_job")(spark, small)
        assert shown.dtypes == want.dtypes and rows(shown) == rows(want), name

    # A later load of fewer orders shows without a new declaration, and months without rows keep theirs.
    orders, before = ctx.canon.orders, spark.table(f"{schema}.monthly_totals").collect()
    ctx.canon._cache["orders"] = (orders.filter("year(created_at) = 2024 and month(created_at) = 1 and id % 2 = 0"), None)
    report = {(r["table_name"], r["year"], r["month"]) for r in load_warehouse(ctx).collect()}
    after = {(r["year"], r["month"]): r for r in spark.table(f"{schema}.monthly_totals").collect()}
    assert {m for m in report if m[0] == "fact_order_items"} == {("fact_order_items", 2024, 1)}
    for row in before:
        assert (after[row["year"], row["month"]] == row) == ((row["year"], row["month"]) != (2024, 1))
